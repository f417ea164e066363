"""DuckDB statements of what some jobs return, read from the ``.sql`` files beside their code.

Each file is named after the job it describes and reads the extracts as views
named after the tables.  They are written in plain correlated SQL, independent
of the Spark plans, and the test suite compares the jobs with them.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("loanflow.operators", "loanflow.plans", "loanflow.streaming", "loanflow.sources")


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _FOLDERS:
        for item in resources.files(pkg).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return out
