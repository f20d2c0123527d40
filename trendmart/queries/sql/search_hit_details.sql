-- uses: search_hits
SELECT response_id, hit_pos, topic, video_id, detail_id, snippet.title, snippet.channel_id,
       statistics.view_count AS view_count_text
FROM search_hits JOIN video_details USING (run_id, video_id)
QUALIFY row_number() OVER (PARTITION BY response_id, hit_pos ORDER BY fetched_at DESC, detail_id DESC) = 1
