"""DuckDB SQL stating the result of queries whose result SQL can express.

Each ``sql/<query>.sql`` file reads the input tables as views named after
them and returns the same rows and columns as the Spark job of that name.
``{query}`` in a file stands for the SQL of another one. Tests run both and
compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w*)\}", lambda other: f"(\n{sql_for(other[1])})", text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
