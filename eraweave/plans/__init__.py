"""Jobs over the landed archive: loads, merged series, reports, models."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of a reference SQL file kept beside the jobs (``<name>.sql``)."""
    return (_HERE / f"{name}.sql").read_text()
