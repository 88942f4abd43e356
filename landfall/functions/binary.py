"""Fixed-width binary fields read from the hex text of a blob.

Spark has no function that reinterprets bytes as an integer or a double, so
a blob is turned into two hex texts once per row: its bytes in stored order
(`h`) and in reverse order (`r`). A big-endian field at byte offset p is cut
from `h`; a little-endian field of n bytes at offset p is the big-endian
field at offset `L - p - n` of `r`, where L is the blob length. Doubles are
rebuilt from sign, exponent and mantissa with exact power-of-two
arithmetic, so values are bit-for-bit the stored ones.

`with_hex` adds the two texts as columns; readers must add them in a
projection of their own and refer to them by name, so that the per-vertex
lambdas read a column instead of re-running `hex` over the whole blob.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Pos = Union[int, Column]
Flag = Union[bool, Column]


def _c(x: Pos) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def with_hex(df: DataFrame, blob: str, prefix: str) -> DataFrame:
    """Add `<prefix>_h` (hex), `<prefix>_r` (byte-reversed hex) and
    `<prefix>_n` (length in bytes) for a binary column."""
    h = F.hex(F.col(blob))
    return df.select(
        "*",
        h.alias(f"{prefix}_h"),
        F.regexp_replace(F.reverse(h), "(.)(.)", "$2$1").alias(f"{prefix}_r"),
        F.octet_length(F.col(blob)).cast("bigint").alias(f"{prefix}_n"),
    )


@dataclass(frozen=True)
class Blob:
    """Readers of fixed-width fields of one blob (see module docstring)."""

    h: Column
    r: Column
    n: Column

    @classmethod
    def of(cls, prefix: str) -> Blob:
        return cls(F.col(f"{prefix}_h"), F.col(f"{prefix}_r"), F.col(f"{prefix}_n"))

    def _hex(self, pos: Pos, nbytes: int, little: Flag) -> Column:
        big = self.h.substr(_c(pos) * 2 + 1, F.lit(nbytes * 2))
        small = self.r.substr((self.n - _c(pos) - nbytes) * 2 + 1, F.lit(nbytes * 2))
        if isinstance(little, bool):
            return small if little else big
        return F.when(little, small).otherwise(big)

    def u8(self, pos: Pos) -> Column:
        return F.conv(self._hex(pos, 1, False), 16, 10).cast("int")

    def u16(self, pos: Pos, little: Flag) -> Column:
        return F.conv(self._hex(pos, 2, little), 16, 10).cast("int")

    def u32(self, pos: Pos, little: Flag) -> Column:
        return F.conv(self._hex(pos, 4, little), 16, 10).cast("bigint")

    def i32(self, pos: Pos, little: Flag) -> Column:
        u = self.u32(pos, little)
        return F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u)

    def f64(self, pos: Pos, little: Flag) -> Column:
        """IEEE-754 double at a byte offset."""
        return let(self._hex(pos, 8, little), _double_of_hex)

    def text(self, pos: Pos, nbytes: Pos, charset: str = "UTF-8") -> Column:
        """Bytes decoded as text."""
        return F.decode(F.unhex(self.h.substr(_c(pos) * 2 + 1, _c(nbytes) * 2)), charset)


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (a lambda over a
    one-element array), so a sub-expression used several times is neither
    copied into the plan nor computed more than once."""
    return F.transform(F.array(value), body)[0]


def _double_of_hex(s: Column) -> Column:
    """IEEE-754 double from 16 hex digits in big-endian order."""
    sign_exp = F.conv(s.substr(1, 3), 16, 10).cast("int")
    mant = F.conv(s.substr(4, 13), 16, 10).cast("bigint").cast("double")
    e = sign_exp % 2048
    sign = F.when(sign_exp >= 2048, F.lit(-1.0)).otherwise(F.lit(1.0))
    normal = (F.lit(1.0) + mant / F.lit(float(2**52))) * F.pow(F.lit(2.0), (e - 1023).cast("double"))
    sub = mant * F.pow(F.lit(2.0), F.lit(-1074.0))
    special = F.when(mant == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return sign * F.when(e == 0, sub).when(e == 2047, special).otherwise(normal)


def bounded(n: Column, available: Column, each: Column) -> Column:
    """A stored element count, capped by how many elements of `each` bytes
    fit in the `available` bytes, so a corrupt count cannot ask for more
    elements than the blob holds."""
    return F.least(n, F.floor(F.greatest(available, F.lit(0)) / each).cast("bigint"))


def seq(n: Column) -> Column:
    """0 .. n-1 as an array; empty for n <= 0 (Spark's sequence counts down otherwise)."""
    return F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), (n - 1).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )
