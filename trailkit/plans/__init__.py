"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds ``<table>.parquet``
files, reads what it needs with explicit schemas, stores any outputs under the session's
shared checkpoint folder, and returns the result as a DataFrame.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def check_sql(name: str) -> str:
    """DuckDB SQL that states the result of job ``name`` over the same input tables.

    Used to test the Spark jobs against an independent formulation; the tables are
    expected as views under their own names.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
