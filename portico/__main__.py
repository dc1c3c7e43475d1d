"""Run one job over a folder of tables and print its result.

    python -m portico <job> <data_dir> [rows]

``<job>`` is any job of :mod:`portico.jobs` (for example hour_alerts, gold_daily,
etl_daily_run); ``<data_dir>`` holds the input tables as Parquet.
"""

from __future__ import annotations

import sys

from portico import jobs
from portico.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not hasattr(jobs, argv[0]):
        print(__doc__)
        return 2
    spark = build_session(f"portico-{argv[0]}")
    getattr(jobs, argv[0])(spark, argv[1]).show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
