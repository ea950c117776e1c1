"""DuckDB statements of what the batch jobs return, one file per job.

Each ``<job>.sql`` reads the input tables as views named after them
(``game_reviews``, ``review_docs``, ``board_state``, ``dag_runs``) and states the
job's result independently of Spark; the tests compare each job with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The statement stored for job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    """Every stored statement, by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
