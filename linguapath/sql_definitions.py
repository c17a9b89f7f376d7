"""Reference SQL queries that define the expected output of the jobs in tests.

Each query is stored next to its job as ``NAME.sql``. The queries run on DuckDB over the source
tables and favour simplicity over scalability, so they share no logic with the Spark plans.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL query."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return a self-contained query equivalent to the job ``name`` with default parameters."""
    return render_cleaned_query(f"${name}")


def render_cleaned_query(query: str) -> str:
    """Render a query over the cleaned tables, replacing ``$NAME`` with the contents of NAME.sql."""
    return _expand_includes(f"$cleaned_tables\nSELECT * FROM (\n{query}\n)")


def _expand_includes(sql: str) -> str:
    template = Template(sql)
    names = template.get_identifiers()
    return template.substitute(
        {name: _expand_includes(_SQL_FILES[name].read_text("utf-8")) for name in names}
    )
