"""Jobs: functions of (spark, tables_dir) that read the input tables, compose the
operators and, where the job's purpose is a stored table, write it."""
