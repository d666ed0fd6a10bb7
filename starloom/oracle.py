"""DuckDB statements stating what a query returns, over views named like the input tables.

Each statement sits beside the code of its query; this module only gathers them by query name.
"""

from __future__ import annotations


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named like the bronze tables and the landing area."""
    from .plans import customers, deliveries, discovery, drivers, gold, history, linkage, loads, marts, products, quality, refresh, shifts, silver
    from .sources import landing
    from .streaming import aggregates, ingest

    found = {}
    modules = (silver, gold, marts, customers, products, quality, history, deliveries, landing,
               loads, refresh, discovery, drivers, shifts, linkage, ingest, aggregates)
    for module in modules:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
                found[name[: -len("_SQL")].lower()] = value
    return found
