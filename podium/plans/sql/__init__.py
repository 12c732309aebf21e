"""Reference SQL (DuckDB dialect) stating what a query returns, one ``<query>.sql`` file each.

The statements read the input tables as views under their own names. They are independent
restatements used to test the Spark plans, not part of them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {
        item.name[:-4]: item.read_text(encoding="utf-8")
        for item in sorted(folder.iterdir(), key=lambda p: p.name)
        if item.name.endswith(".sql")
    }
