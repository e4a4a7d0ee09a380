"""Reference SQL definitions of job outputs.

In each package, ``sql/<name>.sql`` defines a job's output in straightforward DuckDB SQL that is not optimized for
scale. Tests compare every job against its definition. A ``-- uses: a, b`` directive on the first line makes other
definitions available as CTEs.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    header = _load_sql_files()[name].partition("\n")[0]
    deps = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            resolved for dep in deps for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Trained models and estimates cannot be expressed in SQL."""
    return name in _load_sql_files()


def build_sql_query(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
