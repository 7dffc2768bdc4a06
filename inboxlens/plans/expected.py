"""Plain-SQL statements of what some queries return.

Each ``<query>.sql`` file beside the plan modules restates one query's
result in ordinary SQL over the feeds, registered as views under their
feed names.  They serve as independent checks of the DataFrame plans: a
different formulation (window functions and QUALIFY instead of struct
maxima, correlated lookups instead of range joins) that must give the same
rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The SQL text that states the result of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def stated_queries() -> list[str]:
    """Names of all queries that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
