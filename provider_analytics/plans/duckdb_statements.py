"""DuckDB SQL stating what each exact query returns, over views named
``providers``, ``taxonomy`` and ``deactivations``.

The files in ``sql/`` are independent statements of the same results the
Spark jobs compute, used to test them; approximate queries have none.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Query names that have a DuckDB statement."""
    folder = resources.files("provider_analytics.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The DuckDB statement of one query."""
    return (resources.files("provider_analytics.plans") / "sql" / f"{name}.sql").read_text()
