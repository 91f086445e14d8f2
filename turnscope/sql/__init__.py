"""Plain-SQL statements of what the queries return, for checking them with another engine.

``flight_scoring_steps.sql`` restates the scoring chain as named subqueries
over the raw tables; each ``<query>.sql`` is the final statement of one
result. A statement starting with a comma adds subqueries of its own.
"""

from __future__ import annotations

from importlib import resources

STEPS = "flight_scoring_steps"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every query with a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != f"{STEPS}.sql"
    )


def statement(name: str) -> str:
    """The complete statement for ``name``: the step chain followed by its final part."""
    steps = _text(STEPS).rstrip()
    final = _text(name).strip()
    sep = "\n" if final.startswith(",") else "\n"
    return f"{steps}{sep}{final}\n"
