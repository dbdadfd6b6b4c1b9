"""Reference SQL for DuckDB, one file per query, named after what it computes.

The SQL reads the data folder's tables as views under their own names
(``ratings``, ``pair_cells``, ...). It states independently what each query
returns and is used to check the Spark plans on small data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``*.sql`` file beside this module."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
