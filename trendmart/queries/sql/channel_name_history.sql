-- uses: observations
WITH daily AS (
    SELECT channel_id, date_key, min(channel_title) AS channel_name
    FROM observations
    WHERE channel_id <> 'unknown_channel' AND channel_title <> 'Unknown channel'
    GROUP BY channel_id, date_key
), renames AS (
    SELECT * FROM daily
    QUALIFY channel_name IS DISTINCT FROM lag(channel_name) OVER (PARTITION BY channel_id ORDER BY date_key)
)
SELECT channel_id, (row_number() OVER history)::INTEGER AS version_no, channel_name, date_key AS valid_from,
       lead(date_key) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM renames
WINDOW history AS (PARTITION BY channel_id ORDER BY date_key)
