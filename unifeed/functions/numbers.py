"""Column expressions for figures in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(part: str, whole: str) -> Column:
    """``part`` / ``whole`` of two counts, rounded half up to 2 decimals in whole numbers; null for no ``whole``."""
    return F.when(F.col(whole) > 0, F.expr(f"({part} * 200 + {whole}) div (2 * {whole})") / 100)
