WITH contracts AS (
    SELECT DISTINCT cups AS id,
           CASE WHEN contains(fecha_alta, '/') THEN CASE WHEN regexp_full_match(fecha_alta, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(fecha_alta, '%d/%m/%Y') AS DATE) END WHEN contains(fecha_alta, '-') THEN CASE WHEN regexp_full_match(fecha_alta, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(fecha_alta, '%Y-%m-%d') AS DATE) END END AS start_date,
           CASE WHEN contains(fecha_baja, '/') THEN CASE WHEN regexp_full_match(fecha_baja, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(fecha_baja, '%d/%m/%Y') AS DATE) END WHEN contains(fecha_baja, '-') THEN CASE WHEN regexp_full_match(fecha_baja, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(fecha_baja, '%Y-%m-%d') AS DATE) END END AS end_date,
           CASE WHEN cnae = 'NA' THEN NULL ELSE cnae END AS cnae,
           CASE WHEN codigo_postal = 'NA' THEN NULL ELSE codigo_postal END AS postal_code,
           CASE WHEN regexp_full_match(p1_kw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(p1_kw AS DOUBLE) END AS p1_kw,
           CASE WHEN tarifa_atr = 'NA' THEN NULL ELSE tarifa_atr END AS tarriff
    FROM meter_metadata
)
SELECT a.id, a.start_date AS a_start, a.end_date AS a_end, a.tarriff AS a_tarriff,
       b.start_date AS b_start, b.end_date AS b_end, b.tarriff AS b_tarriff,
       CAST(date_diff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1 AS INTEGER) AS overlap_days
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_date, end_date, cnae NULLS LAST,
             postal_code NULLS LAST, p1_kw NULLS LAST, tarriff NULLS LAST) AS r
      FROM contracts WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date) a
JOIN (SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_date, end_date, cnae NULLS LAST,
             postal_code NULLS LAST, p1_kw NULLS LAST, tarriff NULLS LAST) AS r
      FROM contracts WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date) b
  ON a.id = b.id AND a.r < b.r AND a.start_date <= b.end_date AND b.start_date <= a.end_date
