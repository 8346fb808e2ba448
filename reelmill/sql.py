"""Load the `.sql` files next to the queries: DuckDB reference implementations that tests compare results against.

Each file contains one SELECT over the archived tables. It may also select from other files by declaring
them as dependencies on a line that starts with `-- uses:`.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8").strip()


def _extract_identifiers(name: str) -> list[str]:
    lines = re.findall(r"^-- uses:(.*)", _read_sql(name), re.MULTILINE)
    return re.findall(r"\w+", " ".join(lines))


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement, inlining its dependencies as common table expressions."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _extract_identifiers(current)
        pending.extend(dependencies[current])
    *cte_names, _ = TopologicalSorter(dependencies).static_order()
    if not cte_names:
        return _read_sql(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)}\n)"
        for cte_name in cte_names
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{_read_sql(name)}\n)"
