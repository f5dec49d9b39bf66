"""Expected-result SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes the same rows as the job of that name,
written independently over the input tables registered as views under
their own names.  The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_expected_sql() -> dict[str, str]:
    """Every job name with expected-result SQL, mapped to its text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
