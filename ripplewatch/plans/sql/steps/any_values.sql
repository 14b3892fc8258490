-- Feature rows in long form.
UNPIVOT (SELECT unit, seq, unnest(features) FROM any_frames)
ON COLUMNS(* EXCLUDE (unit, seq)) INTO NAME feature_name VALUE value
