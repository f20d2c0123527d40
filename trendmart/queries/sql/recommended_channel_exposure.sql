-- uses: audience_top3_today, videos, dim_channel
SELECT channel_id, channel_name, count(*) AS picks, count(*) FILTER (pick_no = 1) AS first_picks,
       count(DISTINCT profile_id) AS viewers_reached
FROM audience_top3_today JOIN videos USING (video_id) JOIN dim_channel USING (channel_id)
GROUP BY channel_id, channel_name
