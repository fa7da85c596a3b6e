"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each file in ``sql/`` computes the same table as the job of that name from the
raw input tables, registered as views under their table names. The tests run
both and compare; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text; ``{{other}}`` stands for another file's query as a subquery."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + other + "}}", "(" + reference_sql(other) + ")")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
