"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each `.sql` file is stored next to the code it specifies and is written for clarity, not for scale. The tests
run both and compare the results. A `-- uses: a, b as c` directive lists the files it depends on; `as` aliases
`b` to the input `c` of the files listed after it.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" as ")
            if name not in ctes:
                dependency_sql = spec_files()[name].read_text(encoding="utf-8")
                _resolve_dependencies(dependency_sql, ctes)
                ctes[name] = dependency_sql
            if alias:
                ctes[alias] = f"SELECT * FROM {name}\n"


def expand_sql(sql: str) -> str:
    """Inline the dependencies of `sql` as CTEs. The result reads from views named after the input tables."""
    ctes = {}
    _resolve_dependencies(sql, ctes)
    cte_sql = ",\n".join(
        f"{name} AS (\n{body})" for name, body in (ctes | {"result": sql}).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM result"


def load_sql(name: str) -> str:
    """Load the SQL file `name` with its dependencies inlined."""
    return expand_sql(spec_files()[name].read_text(encoding="utf-8"))
