"""Reference SQL definitions of the jobs, in DuckDB's dialect.

They favour clarity over speed, and the tests validate the Spark jobs against them. Each is a single
`SELECT` in a `sql` directory next to its job. It references the input tables by name and declares
dependencies on other definitions in a `-- uses:` comment. A `{name}` placeholder inlines that
definition as a subquery, so an enclosing CTE can override an input table. `{name given step}` also
omits the CTE for `step`, so the enclosing query can supply it.
"""

import re
from functools import cache
from importlib.resources import files

PACKAGES = ("strikewise.plans", "strikewise.streaming")


@cache
def _load_sql_statements() -> dict[str, str]:
    scripts = (
        script for package in PACKAGES for script in (files(package) / "sql").iterdir()
    )
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions, covering both jobs and shared steps."""
    return sorted(_load_sql_statements())


def build_sql(name: str, external_step: str | None = None) -> str:
    """Build one query from a definition and its dependencies, omitting the `external_step` CTE."""
    required_steps = (
        step for step in _resolve_dependencies(name) if step != external_step
    )
    ctes = (
        f"{step} AS MATERIALIZED (\n{_expand_references(step)})"
        for step in required_steps
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _expand_references(name: str) -> str:
    pattern = r"\{([a-z_]+)(?: given ([a-z_]+))?\}"
    return re.sub(
        pattern,
        lambda match: f"({build_sql(*match.groups())})",
        _load_sql_statements()[name],
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, followed by `name`."""
    declared = " ".join(
        re.findall(r"^-- uses:(.*)$", _load_sql_statements()[name], re.MULTILINE)
    )
    dependencies = (
        step
        for dep in re.findall(r"\w+", declared)
        for step in _resolve_dependencies(dep)
    )
    return list(dict.fromkeys([*dependencies, name]))
