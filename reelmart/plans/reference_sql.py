"""DuckDB SQL stating what the jobs of :mod:`reelmart.plans.jobs` return.

One ``.sql`` file per job lives in ``reelmart/plans/sql``, named after the
job.  Each reads the raw tables as views named after them and uses the same
parameters as the job (parameters a job takes from the data are taken the
same way).  The tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
