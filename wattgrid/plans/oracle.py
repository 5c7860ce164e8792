"""Expected-result SQL for the queries, written for DuckDB over the input tables.

Each ``sql/<query>.sql`` file states, independently of the Spark plan, what the
query of that name returns when the four input tables (exchange_files,
exchange_lines, archive_rows, meter_metadata) are visible under their own names.
The test suite runs both and compares the results as multisets.
"""

from __future__ import annotations

from importlib import resources

INPUT_TABLES = ["exchange_files", "exchange_lines", "archive_rows", "meter_metadata"]


def expected_sql_names() -> list[str]:
    folder = resources.files("wattgrid.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    return (resources.files("wattgrid.plans") / "sql" / f"{name}.sql").read_text()
