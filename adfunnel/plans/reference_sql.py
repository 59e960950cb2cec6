"""DuckDB SQL that states independently what some jobs return.

Each statement reads the raw tables as views named after them and is used by
the tests to check the Spark jobs.  The text lives in .sql files beside the
job code; this module only composes them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def with_facts(report_sql: str) -> str:
    """A report query over a ``facts`` CTE built from the raw match tables."""
    return f"WITH facts AS (\n{_strip_comments(sql_text('match_facts'))}\n)\n{_strip_comments(report_sql)}"


def report_facts_sql() -> str:
    return _strip_comments(sql_text("match_facts"))


def page_views_sql() -> str:
    return _strip_comments(sql_text("page_views"))


def unique_visitors_sql() -> str:
    return _strip_comments(sql_text("unique_visitors"))


def registry_state_sql() -> str:
    return _strip_comments(sql_text("registry_state"))


def recent_acquisitions_sql() -> str:
    return with_facts(sql_text("recent_acquisitions"))


def facts_with_keys_sql() -> str:
    return with_facts(sql_text("facts_with_keys"))
