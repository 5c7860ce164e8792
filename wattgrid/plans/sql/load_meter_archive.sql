WITH archive AS (
    SELECT split_part(regexp_extract(member, '([^/]*)$', 1), '.', 1) AS id,
           "index" AS timestamp, fl, CASE WHEN isnan(kWh) THEN NULL ELSE kWh END AS kWh, imp
    FROM archive_rows
    WHERE regexp_full_match(regexp_extract(member, '([^/]*)$', 1), '[^.]+\.csv')
)
SELECT * FROM archive
