"""Independent SQL statements of what some jobs return.

A job may ship a `<job name>.sql` file beside its operator module: a DuckDB
query over the same tables, registered as views under their table names.
The test suite runs both and compares the results row by row.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "streaming")


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every `.sql` file beside a listing job."""
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted((_ROOT / folder).glob("*.sql"))}


def statement(name: str) -> str:
    return statements()[name]
