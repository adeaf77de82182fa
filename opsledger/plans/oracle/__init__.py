"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named for what it computes and reads the landed tables as
views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
