"""Reference implementations of the analyses in plain DuckDB SQL, not optimized for scale.

The tests compare each analysis against the file of the same name in `sql/`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Approximate results and model outputs do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_definition_sql(name: str) -> str:
    """Return the SQL definition of `name` as a single statement over the raw tables."""
    return build_sql_statement(_read_sql_file(name))


def build_sql_statement(query: str) -> str:
    """Prepend the dependencies listed in a query's 'Uses' comments as CTEs, resolving them recursively."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                if dependency not in ctes:
                    add_cte(dependency, _read_sql_file(dependency))
        ctes[name] = f"{name.rpartition('/')[2]} AS MATERIALIZED (\n{sql}\n)"

    add_cte("result", query)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
