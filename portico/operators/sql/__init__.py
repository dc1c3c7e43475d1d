"""Reference SQL (DuckDB dialect) for the reports, used by tests to check the Spark operators.

``layers.sql`` defines the layers as CTEs over the raw ``gate_log`` table; each
``<report>.sql`` holds the report's SELECT.  Files marked standalone read their tables
directly.  :func:`reference_sql` returns one runnable statement.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "layers")


def reference_sql(name: str) -> str:
    body = (HERE / f"{name}.sql").read_text()
    if body.splitlines()[0].rstrip().endswith("standalone."):
        return body
    layers = "\n".join(l for l in (HERE / "layers.sql").read_text().splitlines() if not l.startswith("--"))
    return "WITH " + layers + "\n" + body
