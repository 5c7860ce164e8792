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
)
SELECT days_from_ref_to_end, count(*) AS count FROM household_rows GROUP BY days_from_ref_to_end
