-- Cycles in the shape of buffers, so that the regressor can score them.
SELECT life_id AS unit, cycle_id AS seq, * FROM cycle_features
