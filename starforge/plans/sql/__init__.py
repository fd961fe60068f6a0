"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each ``<job>.sql`` file beside this module is one SELECT over views named
after the landed tables (``position_reports``, ``flight_details``,
``airline_codes``, ``airport_codes``, ``zones``). A file may use another as a
subquery by writing ``{{name}}``; ``load_sql`` inlines it. The tests run the
jobs on Spark and compare them with these queries.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """The SQL of ``name`` with every ``{{other}}`` replaced by that query."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: f"(\n{load_sql(m.group(1))}\n)", text)


def oracle_queries() -> dict[str, str]:
    """Every reference query whose file name does not start with an underscore
    (those are shared building blocks)."""
    return {p.stem: load_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
