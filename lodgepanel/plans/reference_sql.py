"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file is one query over the survey tables registered as views
under their own names (reports, revisions, establishments, countries, areas). Queries
may refer to the stage tables ``clean`` (accepted report rows), ``panel`` (the merged
panel) and ``rolling`` (row-based rolling means); ``self_contained`` prepends their
definitions as common table expressions. The test suite runs these texts on DuckDB and
compares the result with the Spark job.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# Stage tables a query may use, in dependency order, with the file defining each.
_STAGES = (("clean", "clean_panel"), ("panel", "merged_panel"), ("rolling", "rolling_row_means"))


@cache
def sql_text(name: str) -> str:
    """The text of ``sql/<name>.sql`` without comment lines."""
    lines = (_DIR / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def self_contained(name: str) -> str:
    """The query ``name`` with every stage table it needs defined in front of it."""
    body = sql_text(name)
    needed: list[tuple[str, str]] = []

    def require(text: str) -> None:
        for alias, source in _STAGES:
            if source != name and re.search(rf"\b(FROM|JOIN)\s+{alias}\b", text) and (alias, source) not in needed:
                require(sql_text(source))
                needed.append((alias, source))

    require(body)
    if not needed:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{sql_text(source)}\n)" for alias, source in needed)
    return f"WITH {ctes}\n{body}"
