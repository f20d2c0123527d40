SELECT DATE '2026-02-02' + day_no::INTEGER AS date_key FROM range(42) days(day_no)
