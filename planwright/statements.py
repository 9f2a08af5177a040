"""Reference SQL implementations of the jobs and reports.

Each package keeps its statements in its ``sql`` folder. They run on DuckDB against views named
after the tables, and favor clarity over scalability. The tests check the Spark results against
them.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{(\w+)/(\w+)\}")


def load_statement(package: str, name: str) -> str:
    """Load a SQL statement, recursively expanding ``{package/name}`` includes."""
    sql = (files(f"planwright.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: load_statement(*match.groups()), sql)
