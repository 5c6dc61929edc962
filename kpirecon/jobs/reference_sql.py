"""Reference SQL for the jobs, as independent statements of what they compute.

Each ``sql/<job>.sql`` file is written for DuckDB over the extracts
registered as views under their table names, with the jobs' default
parameters (period 2024-10, run date 2024-11-14). The tests compare every job
that has a file with its statement. Files starting with ``_`` are shared
fragments, inserted where a statement names them in braces; ``{job:name}``
inserts another job's whole statement, ``{all_captures:name}`` that of a job
over captures with the older ones included, and ``{kind:col}`` the score-kind
expression for a column.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def _brand_rows(grain: str, time_range: str) -> str:
    return _fragment("brand_rows").replace("{grain}", grain).replace("{range}", time_range)


def reference_sql(job: str) -> str:
    """The DuckDB statement for ``job`` with its fragments filled in."""
    text = (SQL_DIR / f"{job}.sql").read_text()
    parts = {
        "{months}": lambda: _fragment("months"),
        "{latest_captures}": lambda: _fragment("latest_captures"),
        "{judge}": lambda: _fragment("judge"),
        "{safety_values}": lambda: _fragment("safety_values"),
        "{scoped_safety}": lambda: _fragment("scoped_safety"),
        "{launch_rows}": lambda: _fragment("launch_rows"),
        "{launch_rows_through_2024_11}": lambda: _fragment("launch_rows").replace("DATE '2024-11-01'", "DATE '2024-12-01'"),
        "{brand_rows_monthly}": lambda: _brand_rows("fm", "true"),
        "{brand_rows_ytd}": lambda: _brand_rows("'202410'", "plan_date >= DATE '2024-01-01'"),
    }
    for key, make in parts.items():
        if key in text:
            text = text.replace(key, make())
    for col in re.findall(r"\{kind:([a-z_]+)\}", text):
        text = text.replace("{kind:" + col + "}", "(" + _fragment("score_kinds").replace("{raw}", col) + ")")
    for other in re.findall(r"\{all_captures:([a-z_]+)\}", text):
        statement = (SQL_DIR / f"{other}.sql").read_text().replace("{latest_captures}", "latest AS (FROM scorecard_captures)")
        text = text.replace("{all_captures:" + other + "}", statement)
    for other in re.findall(r"\{job:([a-z_]+)\}", text):
        text = text.replace("{job:" + other + "}", reference_sql(other))
    return text


def reference_jobs() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
