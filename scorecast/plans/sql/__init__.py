"""DuckDB SQL stating what some queries return, used to test them.

Each ``NAME.sql`` file here runs over views named after the input tables
(``txn_raw``, ``txn_csv_lines``, ``score_requests``) and returns the same
rows and columns as the query of the same name.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
