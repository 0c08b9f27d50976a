"""Jobs that bind the operators to the platform's tables, one function per query.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the Parquet
tables, and returns a lazy DataFrame. Some queries have a reference statement in plain
SQL beside their module (``<query>.sql``), stating what the query returns; tests run it
in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for every ``.sql`` file beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
