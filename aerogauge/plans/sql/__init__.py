"""DuckDB statements over the input tables that state what a job returns.

Each file is named after the job it checks and reads the input tables as
views named envelopes, feed_pages, station_catalogue and query_points.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The statement for the job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
