"""Reference DuckDB SQL for the queries, stored in each package's ``sql`` directory.

The statements favour clarity over scalability. Tests compare the Spark jobs against their results.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{([\w/]+)\}")


def load_sql(name: str) -> str:
    """Load the statement ``package/name``, recursively expanding ``${package/name}`` includes."""
    package, stem = name.split("/")
    sql = (resources.files(f"bankmart.{package}") / "sql" / f"{stem}.sql").read_text(
        "utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), sql).rstrip()
