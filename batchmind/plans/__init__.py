"""End-to-end jobs over the input tables.

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame. Where a job writes tables (clean tables,
quarantines, enriched results, archives) it writes them under a fresh folder
in the shared folder named by ``spark.checkpoint.dir`` and returns what it
wrote. SQL files beside the jobs state, for DuckDB, what some jobs compute;
the tests compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load_sql(name: str) -> str:
    """Text of the SQL file ``name`` (without extension) beside the jobs."""
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
