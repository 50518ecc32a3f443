"""Reference SQL for the jobs whose result plain SQL can state.

Each file computes one job's result over the landed tables, registered as
views under their own names.  The tests run them on DuckDB and compare.
``{{name}}`` stands for the common table expressions in ``parts/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda part: (HERE / "parts" / f"{part[1]}.sql").read_text(), text)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
