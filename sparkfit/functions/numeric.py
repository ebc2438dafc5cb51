"""Reading numbers from text tokens the way the CSV loaders define it.

A token's value is its longest leading part that reads as a decimal number
(sign, digits, point, exponent) or as ``nan`` / ``inf`` / ``infinity`` in
any case: ``12.5kg`` is 12.5, ``1e`` is 1, ``nan`` is NaN.  A token without
such a part has no value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading decimal number, or nan / inf / infinity (case-insensitive), with an optional sign.
NUMBER_PREFIX = r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:infinity|inf|nan))"
# Leading optional sign and digits of an integer label ("3.9" reads as 3).
INTEGER_PREFIX = r"^[+-]?[0-9]+"
# Characters trimmed from both ends of a token: space, tab, CR and LF.
TRIM_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trimmed(token: Column) -> Column:
    return F.regexp_replace(token, TRIM_PATTERN, "")


def number_prefix(token: Column) -> Column:
    """The leading numeric part of a token ('' when there is none)."""
    return F.regexp_extract(token, NUMBER_PREFIX, 0)


def prefix_value(prefix: Column) -> Column:
    """Double value of a numeric prefix; null for ''."""
    low = F.lower(prefix)
    sign = F.when(F.substring(prefix, 1, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    return (F.when(prefix == "", F.lit(None).cast("double"))
            .when(low.endswith("nan"), F.lit(float("nan")))
            .when(low.endswith("inf") | low.endswith("infinity"), sign * F.lit(float("inf")))
            .otherwise(prefix.try_cast("double")))



def integer_prefix(token: Column) -> Column:
    return F.regexp_extract(token, INTEGER_PREFIX, 0)
