"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<job>.sql`` file beside the job code is an independent statement of
the job's result over tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
