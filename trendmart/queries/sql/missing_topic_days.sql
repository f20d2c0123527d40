-- uses: tracked, calendar, observations
WITH uncovered AS (
    SELECT topic_category, date_key FROM tracked, calendar
    EXCEPT
    SELECT topic_category, date_key FROM observations
), runs AS (
    SELECT *, date_key - row_number() OVER (PARTITION BY topic_category ORDER BY date_key)::INTEGER AS run
    FROM uncovered
)
SELECT topic_category, min(date_key) AS gap_start, max(date_key) AS gap_end, count(*)::INTEGER AS gap_days
FROM runs
GROUP BY topic_category, run
