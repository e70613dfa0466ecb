"""DuckDB SQL stating the expected result of the deterministic jobs.

Each ``<job>.sql`` file computes, over the landing tables registered as views
(``movie_docs``, ``movie_feed``, ``landing_json``), the rows the job of the
same name returns.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL for one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
