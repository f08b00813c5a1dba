"""SQL statements that state what some jobs return, for checking them
against an independent engine (DuckDB over the same Parquet files, each
source registered as a view under its table name).

A statement may embed another as a subquery with ``{name}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@lru_cache(maxsize=None)
def _raw(name: str) -> str:
    return resources.files("tarmac.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("tarmac.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement ``name`` with embedded statements expanded."""
    text = _raw(name).strip().rstrip(";")
    return _PLACEHOLDER.sub(lambda m: "(" + load(m.group(1)) + ")", text)
