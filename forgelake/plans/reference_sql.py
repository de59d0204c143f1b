"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes a job's result the plain way (per-key row
numbers, one join per snapshot date, exact quantiles) over views named after
the line tables.  ``{<job>}`` in a file stands for another job's SQL.  The test
suite runs them with DuckDB and compares results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every reference query shipped with the package."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return {name: re.sub(r"\{([a-z_]+)\}", lambda job: texts[job[1]], text) for name, text in texts.items()}
