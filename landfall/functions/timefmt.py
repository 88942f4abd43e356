"""Time helpers that do not depend on the session time zone.

File times are instants. Cutting them to whole seconds, taking their UTC
date and printing them as ISO-8601 are all done on epoch microseconds so a
job gives the same answer whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# An ISO-8601 date-time: date, 'T', hours and minutes, optional seconds with
# an optional fraction, and an optional 'Z' or numeric offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def whole_seconds(ts: Column) -> Column:
    """Truncate a timestamp to the whole second, independent of time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(1_000_000)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' for an instant, in whole seconds."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    days = F.floor(secs / F.lit(86_400))
    sod = secs - days * F.lit(86_400)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_from_unix_date(days.cast("int")).cast("string"),
            F.lit("T"),
            two(F.floor(sod / 3600)),
            F.lit(":"),
            two(F.floor(sod / 60) % 60),
            F.lit(":"),
            two(sod % 60),
            F.lit("+00:00"),
        ),
    )


def parse_iso_instant(text: Column) -> Column:
    """Read ISO-8601 date-time text as a UTC instant.

    A 'Z' or numeric offset is applied; text without a zone is taken as UTC;
    fractional seconds are kept. Anything else gives null.
    """
    t = F.trim(text)
    has_zone = t.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$")
    # Normalise '+0200' and '+02' offsets to '+02:00' so the cast accepts them.
    t = F.regexp_replace(t, r"([+-]\d{2})(\d{2})$", "$1:$2")
    t = F.regexp_replace(t, r"(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?[+-]\d{2})$", "$1:00")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(F.trim(text).rlike(ISO_DATETIME), F.try_to_timestamp(zoned))


def iso_offset_text(text: Column) -> Column:
    """Keep an ISO time's own offset but write 'Z' as '+00:00'."""
    t = F.trim(text)
    t = F.regexp_replace(t, r"Z$", "+00:00")
    return F.regexp_replace(t, r"([+-]\d{2})(\d{2})$", "$1:$2")
