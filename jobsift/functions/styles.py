"""Degree labels, their display order and their chart colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five degree labels in the order the bar chart shows them, left to right.
DEGREE_ORDER = ["undergrad", "ms", "ms/phd", "phd", "unknown"]

# Display colour of each degree label.
DEGREE_COLORS = {
    "undergrad": "sienna",
    "ms": "royalblue",
    "ms/phd": "gold",
    "phd": "coral",
    "unknown": "lightgreen",
}


def degree_rank(label: Column) -> Column:
    """1-based position of the label in DEGREE_ORDER; null for any other value."""
    expr = None
    for pos, name in enumerate(DEGREE_ORDER, start=1):
        expr = F.when(label == name, F.lit(pos)) if expr is None else expr.when(label == name, F.lit(pos))
    return expr.cast("int")


def degree_color(label: Column) -> Column:
    """Chart colour of the label; null for any other value."""
    expr = None
    for name, color in DEGREE_COLORS.items():
        expr = F.when(label == name, F.lit(color)) if expr is None else expr.when(label == name, F.lit(color))
    return expr
