"""End-to-end jobs over the flights, crashes and traffic tables.

Each public job is a function of ``(spark, data_dir)`` that reads the raw
tables it needs from ``data_dir`` and returns the result DataFrame.  Where a
job's result can be stated in SQL, the statement sits next to it in
``quarry/plans/sql/<job>.sql`` and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement that states what job ``name`` returns."""
    return resources.files("quarry.plans").joinpath("sql", f"{name}.sql").read_text()


def available_sql() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files("quarry.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql")
    )
