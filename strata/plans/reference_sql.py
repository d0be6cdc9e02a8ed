"""Reference SQL for DuckDB, used to test the jobs against an independent engine.

``base.sql`` holds the shared steps (raw -> typed -> dimensions -> fact) as
common table expressions over the landing tables; each ``<job>.sql`` ends
the statement with the job's result.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != "base")


def statement(job: str) -> str:
    """The full DuckDB statement that computes ``job``'s result."""
    tail = (_DIR / f"{job}.sql").read_text()
    base = (_DIR / "base.sql").read_text()
    tail_body = "\n".join(l for l in tail.splitlines() if not l.startswith("--")).strip()
    return base.rstrip() + "\n" + tail_body
