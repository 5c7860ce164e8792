SELECT member, "index", fl, expected_fl FROM (
  SELECT *, CAST(timezone('Europe/Madrid', timezone('UTC', "index" - INTERVAL 1 HOUR)) <> "index" AS INTEGER) AS expected_fl
  FROM archive_rows) WHERE fl IS DISTINCT FROM expected_fl
