"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is a standalone SELECT over the store tables
registered as views under their own names. A file may include another as
``{{other}}``; the include is replaced by the other file's text, so shared
steps such as the analysis view or the scoring are written once. Tests run
these statements in DuckDB and compare their rows with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{([a-z0-9_]+)\}\}")


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The SQL of one file with its includes expanded."""

    def expand(text: str, depth: int) -> str:
        if depth > 10:
            raise ValueError("include nesting too deep")
        return _INCLUDE.sub(lambda m: "(" + expand(_raw(m.group(1)).strip().rstrip(";"), depth + 1) + ")", text)

    return expand(_raw(name), 0).strip().rstrip(";")
