-- The violations that input can cause. Keys, references and required values hold by construction.
-- uses: star_totals, negative_metrics, dim_user_profile, dim_video
SELECT (SELECT count(*) FROM star_totals WHERE row_count = 0)
     + (SELECT sum(violations) FROM negative_metrics)
     + (SELECT count(*) - count(DISTINCT profile_id) FROM dim_user_profile)
     + (SELECT count(*) FROM dim_user_profile WHERE available_time_minutes < 0)
     + (SELECT count(*) FROM dim_video WHERE duration_seconds < 0) AS faults
