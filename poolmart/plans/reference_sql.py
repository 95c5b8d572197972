"""Reference SQL (DuckDB dialect) stating what several jobs return, one ``.sql`` file per job.

Each file is a query over the landed tables registered as views under their
names (``pool_points``, ``pool_snapshots``, ``protocols``, ``load_markers``).
Binary addresses are given as lower-case hex text. ``_macros.sql`` holds the
shared helpers and is prepended to every query.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("poolmart.plans").joinpath("sql", name).read_text()


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL (macros first, then the query)."""
    macros = _read("_macros.sql")
    out = {}
    for entry in sorted(resources.files("poolmart.plans").joinpath("sql").iterdir()):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = macros + "\n" + entry.read_text()
    return out
