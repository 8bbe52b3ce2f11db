"""Plain SQL statements of what the feedback queries return.

They run on DuckDB over the landed tables registered as views under their
own names, and serve as independent checks of the Spark jobs. Each query
file is a final SELECT that reads the common table expressions of
``responses.sql`` (rules, lines, responses and clean responses).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """Full statement for ``name``: the shared responses CTEs, then the query."""
    prefix = (HERE / "responses.sql").read_text()
    body = (HERE / f"{name}.sql").read_text()
    head = prefix.rstrip().rstrip(",")
    if body.lstrip().upper().startswith("SELECT"):
        return head + "\n" + body
    return head + ",\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "responses")
