"""Expressions over ``array<double>`` feature columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(x: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def all_finite(arr: Column) -> Column:
    """True when every element is finite (an empty array counts as finite)."""
    return F.forall(arr, is_finite)



def scale_array(arr: Column, means: Column, stds: Column) -> Column:
    """``(x_j - means[j]) / stds[j]`` element by element."""
    return F.transform(arr, lambda x, j: (x - F.element_at(means, j + 1)) / F.element_at(stds, j + 1))


def safe_std(std: Column, floor: float = 1e-10) -> Column:
    """A deviation below ``floor`` (or missing) becomes 1, so constant features scale to 0."""
    return F.when(std.isNull() | (std < F.lit(floor)), F.lit(1.0)).otherwise(std)
