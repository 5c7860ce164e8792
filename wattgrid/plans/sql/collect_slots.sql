WITH layouts(type, ti, fi, ii, oi, di, sec, unit) AS (
    VALUES ('A5D', 1, 2, 3, 4, 9, false, 1000.0), ('B5D', 1, 2, 3, 4, 9, false, 1000.0),
           ('F5D', 1, 2, 3, 4, 9, false, 1000.0), ('RF5D', 1, 2, 3, 4, 9, false, 1000.0),
           ('P5D', 1, 2, 3, 4, NULL, false, 1000.0), ('F1', 2, 3, 4, 5, 12, true, 1.0),
           ('P1', 2, 3, 4, 6, 20, true, 1.0), ('P1D', 2, 3, 4, 6, 20, true, 1.0)
),
split_lines AS (
    SELECT l.file_name, l.line_no, l.line, y.*,
           string_split(trim(l.line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)), ';') AS fs
    FROM exchange_lines l
    JOIN layouts y ON y.type = split_part(l.file_name, '_', 1)
    WHERE regexp_full_match(l.file_name, '(A5D|B5D|F5D|P5D|RF5D|F1|P1|P1D)_.*\.[0-9]+')
),
raw_fields AS (
    SELECT file_name, line_no, line, type, sec, unit,
           len(fs) < oi + 1 AS is_short,
           fs[1] AS f_id, fs[ti + 1] AS f_time, trim(fs[fi + 1], ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS f_flag,
           trim(fs[ii + 1], ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS f_in, trim(fs[oi + 1], ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS f_out,
           CASE WHEN di IS NOT NULL THEN trim(fs[di + 1], ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) END AS f_dcm
    FROM split_lines
),
parsed_lines AS (
    SELECT *,
           CASE WHEN (NOT sec AND regexp_full_match(f_time, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}'))
                  OR (sec AND regexp_full_match(f_time, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]'))
                THEN try_strptime(substr(f_time, 1, 16), '%Y/%m/%d %H:%M') END AS wall,
           coalesce(f_in = '', true) OR coalesce(regexp_full_match(f_in, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS in_ok,
           coalesce(f_out = '', true) OR coalesce(regexp_full_match(f_out, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS out_ok,
           coalesce(f_dcm = '', true) OR coalesce(regexp_full_match(f_dcm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS dcm_ok
    FROM raw_fields
),
classified_lines AS (
    SELECT file_name, line_no, line, trim(f_id, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS id,
           CASE WHEN f_flag = '1' THEN wall - INTERVAL 1 HOUR ELSE wall END AS dt,
           TRY_CAST(f_flag AS INTEGER) AS fl, type,
           CASE WHEN regexp_full_match(f_in, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f_in AS DOUBLE) / unit END AS energy_in,
           CASE WHEN regexp_full_match(f_out, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f_out AS DOUBLE) END AS energy_out,
           CASE WHEN regexp_full_match(f_dcm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f_dcm AS DOUBLE) END AS dcm,
           CASE WHEN is_short THEN 'short'
                WHEN coalesce(trim(f_id, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) = '', true) THEN 'no_id'
                WHEN wall IS NULL THEN 'bad_time'
                WHEN NOT coalesce(f_flag IN ('0', '1'), false) THEN 'bad_flag'
                WHEN NOT (in_ok AND out_ok AND dcm_ok) THEN 'bad_number' END AS reason
    FROM parsed_lines
),
entries AS (
    SELECT file_name, line_no, id, dt, fl, type, energy_in, energy_out, dcm
    FROM classified_lines WHERE reason IS NULL
),
distinct_entries AS (
    SELECT id, dt, fl, type, energy_in, energy_out, dcm,
           min({'f': file_name, 'l': line_no}) AS first_copy, count(*) AS copies
    FROM entries
    GROUP BY id, dt, fl, type, energy_in, energy_out, dcm
),
slots AS (
    SELECT id, dt, fl, CAST(count(*) AS INTEGER) AS n,
           list({'type': type, 'energy_in': energy_in, 'energy_out': energy_out, 'dcm': dcm}
                ORDER BY first_copy.f, first_copy.l) AS entries
    FROM distinct_entries
    GROUP BY id, dt, fl
)
SELECT * FROM slots
