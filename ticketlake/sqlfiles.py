"""Access to the plain-SQL statements of a query kept beside its code (``<name>.sql``).

Each such file states in standard SQL what a query returns, over the ticket tables registered as
views under their table names. They serve as executable documentation and as test oracles.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def query_sql(name: str) -> str:
    """Text of ``<name>.sql`` from the package folder that holds it."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()
