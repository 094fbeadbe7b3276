"""SQL statements (DuckDB dialect) of what some reports return.

Each file is a self-contained query over views named after the tables. The
tests run them against the same Parquet files and compare with the Spark
results. Times are handled as UTC microseconds so that no session time
zone enters the results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of one SQL statement by name."""
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all packaged SQL statements."""
    return sorted(p.stem for p in HERE.glob("*.sql"))
