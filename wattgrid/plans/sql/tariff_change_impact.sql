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
archive AS (
    SELECT split_part(regexp_extract(member, '([^/]*)$', 1), '.', 1) AS id,
           "index" AS timestamp, fl, CASE WHEN isnan(kWh) THEN NULL ELSE kWh END AS kWh, imp
    FROM archive_rows
    WHERE regexp_full_match(regexp_extract(member, '([^/]*)$', 1), '[^.]+\.csv')
)
, ordered AS (
    SELECT id, start_date AS change_date, tarriff AS tariff_after, p1_kw AS p1_after,
           lag(tarriff) OVER w AS tariff_before, lag(p1_kw) OVER w AS p1_before,
           lag(start_date) OVER w AS prev_start
    FROM contracts WHERE start_date IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY start_date, end_date NULLS LAST, tarriff NULLS LAST,
                 p1_kw NULLS LAST, cnae NULLS LAST, postal_code NULLS LAST)
),
changes AS (
    SELECT DISTINCT id, change_date, tariff_before, tariff_after, p1_before, p1_after
    FROM ordered
    WHERE prev_start IS NOT NULL
      AND (tariff_before IS DISTINCT FROM tariff_after OR p1_before IS DISTINCT FROM p1_after)
),
daily AS (
    SELECT id, CAST(timestamp AS DATE) AS date, coalesce(sum(kWh), 0.0) AS kwh FROM archive GROUP BY ALL
),
windows AS (
    SELECT c.*, o AS offset_days, c.change_date + CAST(o AS INTEGER) AS date
    FROM changes c, range(-30, 30) r(o)
)
SELECT w.id, w.change_date, w.tariff_before, w.tariff_after, w.p1_before, w.p1_after,
       count(*) FILTER (WHERE w.offset_days < 0 AND d.kwh IS NOT NULL) AS days_before,
       avg(d.kwh) FILTER (WHERE w.offset_days < 0) AS mean_daily_before,
       count(*) FILTER (WHERE w.offset_days >= 0 AND d.kwh IS NOT NULL) AS days_after,
       avg(d.kwh) FILTER (WHERE w.offset_days >= 0) AS mean_daily_after
FROM windows w LEFT JOIN daily d ON d.id = w.id AND d.date = w.date
GROUP BY w.id, w.change_date, w.tariff_before, w.tariff_after, w.p1_before, w.p1_after
