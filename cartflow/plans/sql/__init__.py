"""DuckDB reference SQL for the jobs, one ``<job>.sql`` file per job.

Each query reads views named after the tables (``purchase_events``,
``purchase_records``, ``prior_ledger``, ``price_bands``) and states what the
job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
