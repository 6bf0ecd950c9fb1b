"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name
returns, over the input tables registered as views under their own names
(``utilization``, ``opioid_catalog``, ``ndc_directory``, ...). The test
suite runs both and compares the rows; the SQL is a specification, never a
code path of the library.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every job that has a reference statement."""
    folder = resources.files("dosetrend.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
