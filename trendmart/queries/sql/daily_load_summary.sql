-- uses: daily_totals
SELECT * EXCLUDE (mean), round(mean, 10)::DECIMAL(16,10) AS avg_engagement_rate FROM daily_totals
