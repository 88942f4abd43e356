"""Number text for geometry output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coord_text(x: Column) -> Column:
    """Plain decimal text of a double, never in exponent notation.

    Java's shortest text is used when it is plain; small and large
    magnitudes go through a decimal instead. A trailing '.0' is dropped, so
    whole values print as integers ('14', not '14.0').
    """
    s = x.cast("string")
    via_decimal = F.when(F.abs(x) >= F.lit(1e18), F.format_string("%.1f", x)).otherwise(
        x.try_cast("decimal(38,18)").cast("string")
    )
    plain = F.regexp_replace(F.regexp_replace(via_decimal, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    shortest = F.regexp_replace(s, r"\.0$", "")
    return F.when(s.contains("E"), plain).otherwise(shortest)
