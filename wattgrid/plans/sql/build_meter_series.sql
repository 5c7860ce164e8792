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
),
typed_slots AS (
    SELECT *, list_filter(entries, lambda x: x.type = 'P5D') AS p5,
           list_filter(entries, lambda x: x.type = 'F5D') AS f5,
           list_filter(entries, lambda x: x.type = 'P1D') AS p1,
           list_filter(entries, lambda x: x.type = 'A5D') AS a5,
           entries[1].energy_in AS first_in
    FROM slots
),
picks AS (
    SELECT *, list_filter(f5, lambda x: x.dcm = list_min(list_transform(f5, lambda y: y.dcm)))[1].energy_in AS vf5, list_filter(p1, lambda x: x.dcm = list_min(list_transform(p1, lambda y: y.dcm)))[1].energy_in AS vp1,
           len(list_filter(entries, lambda x: x.energy_in IS NULL)) = 0
             AND len(list_filter(entries, lambda x: x.energy_in <> first_in)) = 0 AS all_equal
    FROM typed_slots
),
decided_slots AS (
    SELECT id, dt, fl, n,
           CASE WHEN n = 1 THEN first_in
                WHEN len(p5) = 1 THEN p5[1].energy_in
                WHEN len(p5) > 1 THEN CASE WHEN len(list_filter(p5, lambda x: x.energy_in IS NULL)) > 0 THEN NULL ELSE list_sum(list_transform(p5, lambda x: x.energy_in)) / len(p5) END
                WHEN len(f5) = 1 THEN f5[1].energy_in
                WHEN len(f5) > 1 THEN vf5
                WHEN len(p1) = 1 THEN p1[1].energy_in
                WHEN len(p1) > 1 THEN vp1
                WHEN len(a5) = 1 THEN a5[1].energy_in
                WHEN len(a5) > 1 THEN CASE WHEN len(list_filter(a5, lambda x: x.energy_in IS NULL)) > 0 THEN NULL ELSE list_sum(list_transform(a5, lambda x: x.energy_in)) / len(a5) END
                WHEN all_equal THEN first_in END AS kWh,
           CASE WHEN n = 1 THEN 'unique'
                WHEN len(p5) = 1 THEN 'p5d_wins'
                WHEN len(p5) > 1 THEN 'p5d_mean'
                WHEN len(f5) > 0 THEN CASE WHEN len(f5) = 1 THEN 'f5d_wins' WHEN vf5 IS NULL THEN 'error' WHEN len(list_filter(f5, lambda x: x.energy_in = vf5)) = 1 THEN 'f5d_min' ELSE 'f5d_mean' END
                WHEN len(p1) > 0 THEN CASE WHEN len(p1) = 1 THEN 'p1d_wins' WHEN vp1 IS NULL THEN 'error' WHEN len(list_filter(p1, lambda x: x.energy_in = vp1)) = 1 THEN 'p1d_min' ELSE 'p1d_mean' END
                WHEN len(a5) = 1 THEN 'a5d_wins'
                WHEN len(a5) > 1 THEN 'a5d_mean'
                WHEN all_equal THEN 'equal_in'
                ELSE 'skipped' END AS rule
    FROM picks
),
resolved AS (
    SELECT id, dt, fl, kWh, rule FROM decided_slots WHERE rule NOT IN ('skipped', 'error')
),
per_hour AS (
    SELECT id, dt, count(*) AS copies, count(DISTINCT kWh) AS n_values,
           min(kWh) AS min_kwh, max(kWh) AS max_kwh
    FROM resolved GROUP BY id, dt
),
survivors AS (
    SELECT id, dt, max_kwh AS kWh FROM per_hour WHERE n_values <= 1
),
bounds AS (
    SELECT id, min(dt) AS lo, max(dt) AS hi, avg(kWh) AS mean_kwh FROM survivors GROUP BY id
),
grid AS (
    SELECT id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS dt, mean_kwh FROM bounds
),
filled_grid AS (
    SELECT g.id, g.dt, s.kWh, g.mean_kwh, (isodow(g.dt) - 1) * 24 + hour(g.dt) AS how
    FROM grid g LEFT JOIN survivors s ON s.id = g.id AND s.dt = g.dt
),
neighbours AS (
    SELECT *,
           last_value(kWh IGNORE NULLS) OVER (PARTITION BY id, how ORDER BY dt
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p,
           first_value(kWh IGNORE NULLS) OVER (PARTITION BY id, how ORDER BY dt
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS f
    FROM filled_grid
),
imputed AS (
    SELECT id, dt,
           CAST(timezone('Europe/Madrid', timezone('UTC', dt - INTERVAL 1 HOUR)) <> dt AS INTEGER) AS fl,
           CASE WHEN kWh IS NOT NULL THEN kWh
                WHEN p IS NOT NULL AND f IS NOT NULL THEN round_even((p + f) / 2 * 1000, 0) / 1000
                WHEN p IS NOT NULL THEN p
                WHEN f IS NOT NULL THEN f
                ELSE round_even(mean_kwh * 1000, 0) / 1000 END AS kWh,
           CAST(kWh IS NULL AS INTEGER) AS imp
    FROM neighbours
)
SELECT * FROM imputed
