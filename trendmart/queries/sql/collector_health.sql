-- uses: search_hits
WITH searches AS (
    SELECT DISTINCT response_id, collector_id, run_id, make_timestamp(epoch_us(run_at))::DATE AS run_date
    FROM search_responses
), answers AS (
    SELECT response_id, hit_pos,
           EXISTS (FROM video_details d WHERE d.run_id = h.run_id AND d.video_id = h.video_id) AS is_answered
    FROM search_hits h
)
SELECT collector_id, max(run_date) AS last_date, count(DISTINCT run_date) AS active_days,
       max(run_date) - min(run_date) + 1 - active_days AS skipped_days,
       count(DISTINCT (run_date, run_id)) - active_days AS reruns, count(DISTINCT response_id) AS searches,
       count(hit_pos) AS hits, count(*) FILTER (NOT is_answered) AS unanswered_hits
FROM searches LEFT JOIN answers USING (response_id)
GROUP BY collector_id
