-- The deployed regressor's error on every cycle that has all four features.
SELECT life_id, rul, rul_prediction - rul AS error
FROM cycle_estimates JOIN cycle_buffers USING (unit, seq)
