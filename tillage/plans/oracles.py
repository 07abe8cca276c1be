"""Reference SQL (DuckDB dialect) stating what some queries return, over the
raw tables registered as views under their own names.  Each statement lives
in ``sql/<query>.sql`` beside this module; tests compare the Spark result of
the query with it.  ``{machine}`` stands for the vehicle type that is counted, and
``{monthly_sales_clean}`` for the statement of that table."""

from __future__ import annotations

from importlib import resources

from tillage.plans.silver import MACHINE


def oracle_queries() -> dict[str, str]:
    folder = resources.files("tillage.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8").replace("{machine}", MACHINE)
    return {name: sql.replace("{monthly_sales_clean}", out["monthly_sales_clean"]) for name, sql in out.items()}
