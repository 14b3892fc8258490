-- Every line of every capture that is either loaded or rejected.
WITH files AS (
    SELECT *, regexp_split_to_array(coalesce(csv_text, ''), '\r?\n') AS lines FROM csv_files
), lines AS (
    SELECT
        file_id, device_id,
        lines[1] = 'timestamp,V_in,V_out,I_load,V_ripple_pkpk,Temp_heatsink,'
            || 'ESR_internal_truth,R_ds_internal_truth,fault_label' AS has_header,
        generate_subscripts(lines, 1) AS line_no,
        unnest(lines) AS raw_line
    FROM files
)
SELECT
    *,
    string_split(raw_line, ',') AS fields,
    CASE
        WHEN NOT has_header THEN 'bad_header'
        WHEN len(fields) != 9 THEN 'field_count'
        WHEN NOT list_bool_and([
            regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                OR regexp_full_match(field, '|[nN][aA][nN]|-?[iI][nN][fF]')
            FOR field IN fields[1:8]
        ]) THEN 'bad_number'
    END AS reason
FROM lines
WHERE if(has_header, line_no > 1 AND raw_line != '', line_no = 1)
