SELECT id, min("index") AS first_ts, max("index") AS last_ts, count(*) AS n_rows,
       count(DISTINCT "index") AS n_hours,
       CAST(floor(date_diff('second', min("index"), max("index")) / 3600) AS BIGINT) + 1 AS expected,
       CAST(floor(date_diff('second', min("index"), max("index")) / 3600) AS BIGINT) + 1 - count(DISTINCT "index") AS missing,
       count(*) - count(DISTINCT "index") AS repeated,
       count(*) FILTER (WHERE kWh IS NULL OR isnan(kWh)) AS n_null,
       count(*) FILTER (WHERE imp = 1) AS n_imputed
FROM (SELECT split_part(regexp_extract(member, '([^/]*)$', 1), '.', 1) AS id, * FROM archive_rows
      WHERE regexp_full_match(regexp_extract(member, '([^/]*)$', 1), '[^.]+\.csv'))
GROUP BY id
