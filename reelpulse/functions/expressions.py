"""Helpers for building columns from SQL expressions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, for ``selectExpr``-style use in ``agg``."""
    return [F.expr(sql_expr) for sql_expr in sql_exprs]


def lookup_by_report_date(values_by_date: Mapping[date, int]) -> Column:
    """Look up each row's ``report_date`` in ``values_by_date``, returning null for unmapped dates."""
    entries_sql = ", ".join(
        f"DATE '{report_date}', {value}"
        for report_date, value in values_by_date.items()
    )
    return F.expr(f"CAST(map({entries_sql}) AS MAP<DATE, INT>)[report_date]")
