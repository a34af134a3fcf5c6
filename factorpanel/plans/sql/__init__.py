"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the query's result from the landed tables,
registered as views under their own names.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
