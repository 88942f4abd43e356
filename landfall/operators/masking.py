"""Seeded masking: repeatable stand-ins for personal text.

Each value becomes the lower-case hex SHA-256 digest of the UTF-8 bytes of
`seed:value`, so equal inputs mask equally across runs and tables, a new
seed changes every mask, and nulls stay null. It is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask(value: Column, seed: str) -> Column:
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(f"{seed}:"), value), 256))
