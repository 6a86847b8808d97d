-- Each run's target report date.
SELECT run_id, logical_date, CAST(coalesce(logical_date - 1, CAST(started_at AS DATE)) AS DATE) AS target_date,
       attempt, state
FROM daily_runs
