"""Reference SQL definitions of each query, run in DuckDB against the input tables.

The files in each package's ``sql`` directory are written for clarity, not for scale. Tests validate
the Spark code against them. ``${name}`` expands to the file of that name as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Map names to SQL files in this library and in the packages under ``extra_roots``."""
    roots = (_PACKAGE_DIR, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load the named SQL definition as a single statement with all subqueries inlined."""
    sql_files = find_sql_files(*extra_roots)

    def expand_subqueries(query_name: str) -> str:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        return _SUBQUERY_PATTERN.sub(
            lambda match: f"(\n{expand_subqueries(match[1])})", sql
        )

    return expand_subqueries(name)
