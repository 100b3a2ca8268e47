"""DuckDB reference SQL for validating query results independently.

A query's reference SQL is the ``.sql`` file of the same name in the same folder. It is written
for clarity rather than scale and reads views named after the input tables. It may also reference
the shared CTEs in the ``steps`` folder as if they were views.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path
from string import Template

# The three raw inputs share one cleaning template. Maps CTE name to (source, extra columns).
_KEYED_CTES = {
    "keyed_reports": ("dumping_reports", "row_no"),
    "keyed_updates": ("report_updates", "update_id, updated_at, published_at"),
    "keyed_records": ("csv_records", "file_name, record_no"),
}


def plain_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_ctes(sql_path.read_text("utf-8")) if sql_path.is_file() else None


def with_ctes(statement: str) -> str:
    """Prepend the definitions of the shared CTEs that ``statement`` depends on."""
    ctes = _load_ctes()
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in ctes and name not in required_ctes:
                resolve_dependencies(ctes[name])
                required_ctes[name] = f"{name} AS MATERIALIZED (\n{ctes[name]})"

    resolve_dependencies(statement)
    definitions = ",\n".join(required_ctes.values())
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"
        if required_ctes
        else statement
    )


def _load_ctes() -> dict[str, str]:
    folder = files(__package__) / "steps"
    ctes = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }
    cleaning_template = Template(ctes.pop("clean_and_key"))
    for name, (source, extra_cols) in _KEYED_CTES.items():
        ctes[name] = cleaning_template.substitute(source=source, own=extra_cols)
    return ctes
