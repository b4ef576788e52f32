"""DuckDB SQL stating what some jobs return, used to test them.

Each file is named for the job whose result it computes and reads the landed
tables as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
