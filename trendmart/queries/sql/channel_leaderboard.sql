-- uses: videos, dim_channel
SELECT topic_category, channel_id, channel_name, count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
       round((10 * sum(rate_micros) // count(*))::BIGINT * 0.0000001, 6)::DECIMAL(12,6) AS avg_engagement_rate,
       total_views / nullif(sum(sum(view_count)) OVER (PARTITION BY topic_category), 0) AS view_share,
       rank() OVER (PARTITION BY topic_category ORDER BY total_views DESC) AS channel_rank
FROM videos JOIN dim_channel USING (channel_id)
WHERE channel_id <> 'unknown_channel'
GROUP BY topic_category, channel_id, channel_name
QUALIFY channel_rank <= 10
