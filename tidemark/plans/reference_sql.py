"""Reference SQL: DuckDB statements stating what some jobs return.

Each ``<job>.sql`` file beside the job modules computes, over the raw tables
registered as views under their own names, the rows that job returns.  The
statements are independent restatements used to test the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Statement text per job name, for every ``.sql`` file in the sql folder."""
    folder = resources.files("tidemark.plans").joinpath("sql")
    out = {}
    if not folder.is_dir():
        return out
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
