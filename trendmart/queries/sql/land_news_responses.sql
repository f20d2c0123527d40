WITH replies AS (
    SELECT DISTINCT response_id, collector_id, make_timestamp(epoch_us(run_at)) AS started, started::DATE AS run_date,
           search_text, total_results, coalesce(len(articles), 0) AS article_count,
           status IS NOT DISTINCT FROM 'ok' AS is_accepted
    FROM news_responses
), landed AS (
    SELECT * FROM replies
    WHERE is_accepted
    QUALIFY row_number() OVER (PARTITION BY collector_id, run_date ORDER BY started DESC, response_id DESC) = 1
)
SELECT collector_id, run_date, search_text, strftime(started, '%Y-%m-%dT%H:%M:%S+00:00') AS run_timestamp_utc,
       total_results, article_count, refused_count
FROM (SELECT collector_id, run_date, count(*) FILTER (NOT is_accepted) AS refused_count FROM replies GROUP BY ALL)
LEFT JOIN landed USING (collector_id, run_date)
