WITH archive AS (
    SELECT split_part(regexp_extract(member, '([^/]*)$', 1), '.', 1) AS id,
           "index" AS timestamp, fl, CASE WHEN isnan(kWh) THEN NULL ELSE kWh END AS kWh, imp
    FROM archive_rows
    WHERE regexp_full_match(regexp_extract(member, '([^/]*)$', 1), '[^.]+\.csv')
)
SELECT id, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS rows,
       coalesce(sum(kWh), 0.0) AS kwh, count(*) FILTER (WHERE kWh IS NULL) AS null_rows,
       count(*) FILTER (WHERE imp = 1) AS imputed_rows,
       (count(*) FILTER (WHERE imp = 1)) / count(*) AS imputed_share
FROM archive GROUP BY ALL
