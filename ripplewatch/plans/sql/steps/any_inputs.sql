-- Every buffer with its newest feature row, if it is warm and that row's frame lies within it.
SELECT
    buffer.*,
    coalesce(n_buffered >= 11 AND buffer.place - frame.place <= 10, false) AS is_ready,
    if(is_ready, frame.seq, NULL) AS feature_seq,
    if(is_ready, frame.features, NULL) AS features
FROM any_buffers AS buffer
ASOF LEFT JOIN any_frames AS frame ON buffer.unit = frame.unit AND buffer.place >= frame.place
