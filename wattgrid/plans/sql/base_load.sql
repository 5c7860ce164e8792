WITH contracts AS (
    SELECT DISTINCT cups AS id,
           CASE WHEN contains(fecha_alta, '/') THEN CASE WHEN regexp_full_match(fecha_alta, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(fecha_alta, '%d/%m/%Y') AS DATE) END WHEN contains(fecha_alta, '-') THEN CASE WHEN regexp_full_match(fecha_alta, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(fecha_alta, '%Y-%m-%d') AS DATE) END END AS start_date,
           CASE WHEN contains(fecha_baja, '/') THEN CASE WHEN regexp_full_match(fecha_baja, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(fecha_baja, '%d/%m/%Y') AS DATE) END WHEN contains(fecha_baja, '-') THEN CASE WHEN regexp_full_match(fecha_baja, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(fecha_baja, '%Y-%m-%d') AS DATE) END END AS end_date,
           CASE WHEN cnae = 'NA' THEN NULL ELSE cnae END AS cnae,
           CASE WHEN codigo_postal = 'NA' THEN NULL ELSE codigo_postal END AS postal_code,
           CASE WHEN regexp_full_match(p1_kw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(p1_kw AS DOUBLE) END AS p1_kw,
           CASE WHEN tarifa_atr = 'NA' THEN NULL ELSE tarifa_atr END AS tarriff
    FROM meter_metadata
),
household_rows AS (
    SELECT *, CAST(date_diff('day', greatest(coalesce(start_date, DATE '2021-06-01'), DATE '2021-06-01'), end_date) AS INTEGER) AS days_from_ref_to_end
    FROM contracts
    WHERE end_date BETWEEN DATE '2021-06-01' AND DATE '3020-03-01'
      AND cnae > '9699' AND cnae < '9900'
),
cohort_candidates AS (
    SELECT id, CASE WHEN start_date < DATE '2021-06-01' THEN DATE '2021-06-01' ELSE start_date END AS start_date,
           end_date, cnae, postal_code, p1_kw, tarriff, days_from_ref_to_end
    FROM household_rows WHERE days_from_ref_to_end >= 365
),
cohort AS (
    SELECT id, start_date, end_date, cnae, postal_code, p1_kw, tarriff, days_from_ref_to_end
    FROM (SELECT *, row_number() OVER (PARTITION BY id, cnae, postal_code, p1_kw, tarriff
                 ORDER BY days_from_ref_to_end DESC, start_date ASC NULLS LAST, end_date ASC NULLS LAST) AS rn
          FROM cohort_candidates)
    WHERE rn = 1
),
cohort_ids AS (SELECT DISTINCT id FROM cohort),
archive AS (
    SELECT split_part(regexp_extract(member, '([^/]*)$', 1), '.', 1) AS id,
           "index" AS timestamp, fl, CASE WHEN isnan(kWh) THEN NULL ELSE kWh END AS kWh, imp
    FROM archive_rows
    WHERE regexp_full_match(regexp_extract(member, '([^/]*)$', 1), '[^.]+\.csv')
),
cohort_readings AS (
    SELECT id, timestamp, kWh FROM archive
    WHERE id IN (SELECT id FROM cohort_ids)
      AND timestamp BETWEEN TIMESTAMP '2021-06-01 00:00:00' AND TIMESTAMP '3023-01-01 00:00:00'
),
daily AS (
    SELECT id, CAST(timestamp AS DATE) AS date, coalesce(sum(kWh), 0.0) AS kwh_day,
           coalesce(sum(CAST(kWh AS DECIMAL(38, 6))), 0) < 0.01 AS zero_day
    FROM cohort_readings GROUP BY id, CAST(timestamp AS DATE)
),
zero_islands AS (
    SELECT id, date, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS k
    FROM daily WHERE zero_day
),
runs AS (
    SELECT id, CAST(dense_rank() OVER (PARTITION BY id ORDER BY min(date)) AS INTEGER) AS run_id,
           min(date) AS run_start, max(date) AS run_end, CAST(count(*) AS INTEGER) AS run_len
    FROM zero_islands GROUP BY id, k
),
flagged AS (
    SELECT id, max(run_len) AS longest_run FROM runs WHERE run_len >= 2 GROUP BY id
),
feature_ids AS (
    SELECT DISTINCT id FROM cohort_readings WHERE id NOT IN (SELECT id FROM flagged)
),
feature_readings AS (
    SELECT * FROM cohort_readings WHERE id IN (SELECT id FROM feature_ids)
)
SELECT id, CAST(timestamp AS DATE) AS date, min(kWh) AS min_kwh, count(*) AS n
FROM feature_readings WHERE kWh IS NOT NULL GROUP BY ALL
