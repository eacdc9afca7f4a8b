"""Month/day/year date text as the listing export writes it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/4-digit year, each of month and day with an optional leading zero.
MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_mdy(c: Column) -> Column:
    """Date of ``M/D/YYYY`` or ``MM/DD/YYYY`` text naming a real calendar day; null otherwise."""
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def midnight_utc(d: Column) -> Column:
    """Timestamp at 00:00 UTC of date ``d``, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86400))


def wall_clock_as_instant(name: str) -> Column:
    """TIMESTAMP for TIMESTAMP_NTZ column ``name`` read as a UTC wall clock, whatever the session time zone.

    Event-time watermarks need a TIMESTAMP column; a plain cast would read the wall clock in
    the session zone and shift windows across daylight-saving changes.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
    return F.timestamp_micros(micros)


def instant_as_wall_clock(name: str) -> Column:
    """The UTC wall clock of TIMESTAMP column ``name`` as TIMESTAMP_NTZ (inverse of ``wall_clock_as_instant``)."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{name}`), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
