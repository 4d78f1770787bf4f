"""Reference SQL for the warehouse jobs, written independently of the Spark
plans, for checking them.

``sql/warehouse_views.sql`` derives the warehouse from the raw tables in
plain SQL (DuckDB dialect; the price lookup is the ordered-subquery form, not
an interval join). Each ``sql/<job>.sql`` is a SELECT over those views. The
raw tables are expected as views or tables under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
VIEWS = "warehouse_views"


def over_views(sql: str) -> str:
    """A statement over the derived warehouse: a SELECT, or further views after a comma and a SELECT."""
    return (SQL_DIR / f"{VIEWS}.sql").read_text() + "\n" + sql


def oracle_sql_for(name: str) -> str:
    return over_views((SQL_DIR / f"{name}.sql").read_text())


def oracle_queries() -> dict[str, str]:
    """Every job that has reference SQL, mapped to the full statement."""
    return {p.stem: oracle_sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != VIEWS}
