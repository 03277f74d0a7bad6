"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import ColumnOrName, coalesce_zero

SECOND = 1_000_000
MINUTE = 60 * SECOND
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
END_OF_TIME = 1 << 62

# Regex fragments for an ISO 8601 timestamp in basic or extended format, and the names of their capture groups.
_ISO_DATE = r"(\d{4})(-?)(?:(\d\d)\2(\d\d)|(\d{3})|W(\d\d)\2([1-7]))"
_ISO_TIME = r"([01]\d|2[0-3])(?:(:?)([0-5]\d)(?:\9([0-5]\d))?)?(?:[.,](\d{1,12})\d*)?"
_ISO_ZONE = r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)"
_ISO_FIELDS = "year dash month day ordinal week weekday hour colon minute second fraction sign hours minutes".split()
# Fast path: the common format, which Spark's much faster built-in cast can parse.
_CASTABLE_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7]):\d\d)\z"
)


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range from `first` to `last`, in epoch microseconds."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, ts_col: ColumnOrName) -> TimeRange:
        """Return the range from the minimum to the maximum `ts_col`, or an arbitrary range if `df` is empty."""
        return cls(
            *df.agg(
                coalesce_zero(F.unix_micros(F.min(ts_col))),
                coalesce_zero(F.unix_micros(F.max(ts_col))),
            ).first()
        )

    def widened(self, margin: int) -> TimeRange:
        """Return this range extended by `margin` microseconds at both ends."""
        return TimeRange(self.first - margin, self.last + margin)

    def overlaps(self, other: TimeRange) -> bool:
        """Return whether this range overlaps `other`."""
        return self.first <= other.last and other.first <= self.last

    def holds(self, col_name: str) -> Column:
        """Check whether a timestamp column is within the range. The bounds are literals to allow predicate pushdown."""
        return F.col(col_name).between(
            timestamp_lit_from_micros(self.first), timestamp_lit_from_micros(self.last)
        )


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal. A naive `dt` is treated as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def timestamp_lit_from_micros(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds, the lossless form for collecting timestamps to the driver."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def to_epoch_micros(dt: datetime) -> int:
    """Convert `dt` to epoch microseconds. A naive `dt` is treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset, returning null for any other input.

    Supports the basic and extended formats with calendar, ordinal or week dates. The time may end after the hour or
    the minute, and its last component may have a fraction, which is truncated to microseconds.
    """
    group_refs = "/".join(
        f"${group_num}" for group_num in range(1, len(_ISO_FIELDS) + 1)
    )
    fields = F.split(
        F.regexp_replace(
            text, rf"(?s)\A(?:{_ISO_DATE}T{_ISO_TIME}{_ISO_ZONE}\z|.*)", group_refs
        ),
        "/",
    )
    # Bind the fields to a lambda variable so the regex is evaluated once rather than once per field.
    fallback_ts = F.transform(F.array(fields), _timestamp_from_fields)[0]
    return F.when(
        text.rlike(_CASTABLE_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    ).otherwise(fallback_ts)


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(ts: ColumnOrName, micros: Column | int) -> Column:
    """Add `micros` microseconds to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def time_bucket_index(ts: ColumnOrName, width: Column | int) -> Column:
    """Return the index of the `width`-microsecond bucket containing `ts`, counted from the epoch."""
    return F.call_function("div", _floor_micros(ts, width), F.lit(width))


def floor_time(ts: ColumnOrName, width: int) -> Column:
    """Round `ts` down to a multiple of `width` microseconds."""
    return F.timestamp_micros(_floor_micros(ts, width))


def slot_of_day(ts: ColumnOrName, width: int) -> Column:
    """Return the zero-based index of the `width`-microsecond slot containing `ts` within its UTC day."""
    return F.pmod(time_bucket_index(ts, width), F.lit(DAY // width)).cast("int")


def to_local_date(ts: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the calendar date of `ts` in `zone`."""
    local_ts = ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(time_bucket_index(local_ts, DAY).cast("int"))


def start_of_day(day: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the timestamp at which `day` starts in `zone`."""
    local_ts = F.timestamp_micros(F.unix_date(day).cast("long") * DAY)
    return local_ts if zone == "UTC" else F.to_utc_timestamp(local_ts, zone)


def start_of_week(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def _floor_micros(ts: ColumnOrName, width: Column | int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(width))


def _timestamp_from_fields(fields: Column) -> Column:
    str_fields = {name: fields[index] for index, name in enumerate(_ISO_FIELDS)}
    int_fields = {
        name: F.when(value != "", value.cast("int"))
        for name, value in str_fields.items()
    }

    def make_date(month: Column, day: Column) -> Column:
        return F.concat_ws("-", str_fields["year"], month, day).try_cast("date")

    year_start = make_date(F.lit("01"), F.lit("01"))
    ordinal_date = F.date_add(year_start, int_fields["ordinal"] - 1)
    week_date = F.date_add(
        start_of_week(F.date_add(year_start, 3)),
        (int_fields["week"] - 1) * 7 + int_fields["weekday"] - 1,
    )
    day = F.coalesce(
        make_date(str_fields["month"], str_fields["day"]),
        F.when(F.year(ordinal_date) == int_fields["year"], ordinal_date),
        F.when(F.weekofyear(week_date) == int_fields["week"], week_date),
    )

    def to_micros(**units: int) -> Column:
        return sum(
            coalesce_zero(int_fields[name]).cast("long") * unit
            for name, unit in units.items()
        )

    last_unit = (
        F.when(str_fields["second"] != "", SECOND)
        .when(str_fields["minute"] != "", MINUTE)
        .otherwise(HOUR)
    )
    fraction = F.floor(
        F.concat(F.lit("0."), str_fields["fraction"], F.lit("0")).cast(
            "decimal(13, 12)"
        )
        * last_unit
    )
    offset = F.when(str_fields["sign"] == "-", -1).otherwise(1) * to_micros(
        hours=HOUR, minutes=MINUTE
    )
    return add_micros(
        start_of_day(day),
        to_micros(hour=HOUR, minute=MINUTE, second=SECOND)
        + fraction.cast("long")
        - offset,
    )
