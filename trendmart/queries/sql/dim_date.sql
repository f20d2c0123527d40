-- uses: observations
SELECT DISTINCT date_key, year(date_key)::INTEGER AS year, month(date_key)::INTEGER AS month,
       day(date_key)::INTEGER AS day, dayname(date_key) AS day_of_week, isodow(date_key) > 5 AS is_weekend
FROM observations
