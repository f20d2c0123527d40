-- uses: daily_totals
SELECT * EXCLUDE (mean), round(mean, 4)::DECIMAL(12,4) AS avg_engagement_rate
FROM daily_totals
ORDER BY date_key DESC
LIMIT 30
