SELECT life_id AS unit, * FROM rul_training_set
