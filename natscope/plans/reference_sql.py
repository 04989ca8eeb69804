"""Reference SQL (DuckDB dialect) stating what the packaged jobs return.

Each entry reads the input tables registered as views under their own names
and uses the same default parameters as the packaged job. Tests run both and
compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
