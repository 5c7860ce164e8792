SELECT id, prev + INTERVAL 1 HOUR AS gap_start, cur - INTERVAL 1 HOUR AS gap_end,
       CAST(floor(date_diff('second', prev, cur) / 3600) AS BIGINT) - 1 AS hours
FROM (SELECT id, "index" AS cur, lag("index") OVER (PARTITION BY id ORDER BY "index") AS prev
      FROM (SELECT DISTINCT split_part(regexp_extract(member, '([^/]*)$', 1), '.', 1) AS id, "index" FROM archive_rows
            WHERE regexp_full_match(regexp_extract(member, '([^/]*)$', 1), '[^.]+\.csv')))
WHERE prev IS NOT NULL AND floor(date_diff('second', prev, cur) / 3600) - 1 >= 1
