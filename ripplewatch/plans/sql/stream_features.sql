SELECT
    device_id, seq, n_buffered, is_ready, feature_seq, unnest(features),
    CASE WHEN is_ready THEN COLUMNS('^.*_(mean|std)$') END AS '\0'
FROM live_inputs
