"""DuckDB SQL stating the expected result of the jobs, used as their tests.

Each ``<name>.sql`` file beside the jobs reads the input tables as views
under their own names and returns what the job ``<name>`` returns.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
