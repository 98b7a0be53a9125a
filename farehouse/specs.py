"""Reference implementations of the queries in plain SQL (DuckDB dialect).

Specs are stored in each package's `sql` folder, one statement per file. They read the source tables by
name, favour clarity over speed, and share no code with the Spark jobs, so tests can compare the two
implementations. `$name` in a spec expands to the statement in `name.sql`.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SPEC_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SPEC_PATHS


def render_spec(name: str) -> str:
    """Return a spec's SQL with all referenced specs recursively inlined as subqueries."""
    template = Template(_SPEC_PATHS[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{render_spec(ref)})" for ref in template.get_identifiers()}
    )
