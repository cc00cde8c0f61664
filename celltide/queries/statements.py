"""DuckDB reference SQL that the tests use to verify query results."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SQL_FRAGMENTS_DIR = _SQL_DIR / "parts"


def has_sql_statement(query_name: str) -> bool:
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def load_sql_statement(name: str) -> str:
    """Load the SQL of a query or shared fragment, recursively expanding ``{{name}}`` includes."""
    sql_dir = _SQL_DIR if has_sql_statement(name) else _SQL_FRAGMENTS_DIR
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_sql_statement(match[1])}", template
    )
