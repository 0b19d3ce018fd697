"""Load the DuckDB statements in `sql/`, which are reference implementations used to test the queries.

A file may select from any other by name, and may use the macros below for common expressions.
"""

import re
from functools import cache
from importlib import resources

_IS_NUMERIC_SQL = r"regexp_full_match(trim(@, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
_CLEAN_KEY_SQL = r"regexp_extract(@, '(?s)^[\pZ\t-\r\x1c-\x1f\x85]*(.*?)([.]0)?[\pZ\t-\r\x1c-\x1f\x85]*$', 1)"

# Each macro takes one column name, which replaces the @ placeholder.
SQL_MACROS = {
    "as_text": "trim(@, ' ')",
    "as_number": f"CASE WHEN {_IS_NUMERIC_SQL} AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END",
    "as_integer": f"CASE WHEN {_IS_NUMERIC_SQL} THEN try_cast(round(try_cast(@ AS DECIMAL(38, 18))) AS BIGINT) END",
    "as_date": """CASE WHEN regexp_full_match(@, ' *([0-9]{4}-[0-9]{2}-[0-9]{2}|([0-9]{1,2}/){2}[0-9]{4}) *')
                       THEN try_strptime(trim(@, ' '), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END""",
    "as_model_key": "lpad(trim(@, ' '), 6, '0')",
    "as_profile_key": f"repeat('0', 6 - length({_CLEAN_KEY_SQL})) || {_CLEAN_KEY_SQL}",
    # Use before rounding a double to match Spark, which rounds the decimal string representation.
    "as_printed": "@::VARCHAR::DECIMAL(38, 20)",
}


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dir = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def list_statements() -> set[str]:
    """Return the names of all statements."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Return the named statement as self-contained SQL over the raw tables."""
    return inline_model_dependencies(_load_sql_files()[name])


def inline_model_dependencies(sql: str) -> str:
    """Make SQL self-contained by prepending its dependencies as CTEs and expanding macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if name in _load_sql_files() and name not in dependencies:
                collect_dependencies(_load_sql_files()[name])
                dependencies[name] = _load_sql_files()[name]

    collect_dependencies(sql)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{query})" for name, query in dependencies.items()
        )
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    return re.sub(
        r"\b(as_\w+)\((\w+)\)",
        lambda match: f"({SQL_MACROS[match[1]].replace('@', match[2])})",
        sql,
    )
