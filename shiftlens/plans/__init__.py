"""Plans: the keyed merge writer and end-to-end jobs over a folder of tables."""

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def result_sql_names() -> list[str]:
    """Names of the jobs that carry a plain-SQL statement of their result."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def result_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect, tables as views under their names) stating a job's result.

    These statements are deliberately naive (correlated subqueries, full
    joins) and serve as independent checks of the Spark plans in tests.
    """
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
