-- uses: observations
SELECT row_number() OVER (ORDER BY channel_name, channel_id) AS channel_key, channel_id, channel_name
FROM (
    SELECT channel_id, first(channel_title ORDER BY date_key DESC, channel_title) AS channel_name
    FROM observations
    GROUP BY channel_id
)
