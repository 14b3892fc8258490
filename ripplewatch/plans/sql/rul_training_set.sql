SELECT * EXCLUDE (logged_at), max(cycle_id) OVER (PARTITION BY life_id) - cycle_id AS rul
FROM aged_samples
