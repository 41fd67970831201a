"""DuckDB statements of what each job returns, one ``<job>.sql`` file per job.

They read the Parquet tables registered as views under their table names and are used to check
the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have a stored statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
