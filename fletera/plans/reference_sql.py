"""Independent DuckDB statements of what several queries return.

Each ``sql/<name>.sql`` file states one query's result over the raw tables,
registered as views ``fleet_extract``, ``fleet_extract_late`` and
``task_material_usage``.  A file whose first line reads ``-- prelude: <other>``
continues the common table expressions of ``sql/<other>.sql``.  The test suite
runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files

PRELUDES = {"activity"}


def sql_text(name: str) -> str:
    text = files("fletera.plans.sql").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = text.splitlines()
    if lines and lines[0].startswith("-- prelude:"):
        prelude = sql_text(lines[0].split(":", 1)[1].strip())
        return prelude + "\n" + "\n".join(lines[1:])
    return text


def names() -> list[str]:
    out = []
    for entry in files("fletera.plans.sql").iterdir():
        if entry.name.endswith(".sql") and entry.name[:-4] not in PRELUDES:
            out.append(entry.name[:-4])
    return sorted(out)
