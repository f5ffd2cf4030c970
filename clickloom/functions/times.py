"""Time arithmetic on epoch integers, independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    translate,
    try_add,
    try_subtract,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# The shop's business day runs from midnight to midnight at UTC+8.
SHOP_UTC_OFFSET = 8 * HOUR

# Window, day and deadline arithmetic can overflow for epoch seconds within 136 years of the 64-bit limits.
MAX_SAFE_EPOCH_SECOND = 2**63 - 2**32
MAX_DURATION = 2**63 - 2**31

YEAR_2100 = 4_102_444_800


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``; null on 64-bit overflow."""
    return try_subtract(value, pmod(value, lit(step)))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide an integer without converting to floating point."""
    return call_function("div", as_column(value), lit(divisor)) - (
        as_column(value) % divisor < 0
    ).cast("long")


def time_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, or ``MAX_DURATION`` with the sign of the difference on 64-bit overflow."""
    start, end = as_column(start), as_column(end)
    return coalesce(
        try_subtract(end, start),
        when(end > start, MAX_DURATION).when(end < start, -MAX_DURATION),
    )


def is_safe_epoch(seconds: Column | str) -> Column:
    """True for epoch seconds whose window, day and deadline arithmetic does not overflow 64 bits."""
    return as_column(seconds).between(-MAX_SAFE_EPOCH_SECOND, MAX_SAFE_EPOCH_SECOND)


def is_plausible_epoch(seconds: Column | str) -> Column:
    """True for epoch seconds in the years 1970 to 2099."""
    return as_column(seconds).between(0, YEAR_2100 - 1)


def to_seconds(millis: Column | str) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(millis, 1000)


def day_of(seconds: Column | str, utc_offset: int = SHOP_UTC_OFFSET) -> Column:
    """Convert epoch seconds to the local date ``utc_offset`` seconds east of UTC; null if out of date range."""
    local_seconds = try_add(seconds, lit(utc_offset))
    return date_from_unix_date(floor(local_seconds / DAY).try_cast("int"))


def day_end(seconds: Column | str, utc_offset: int = SHOP_UTC_OFFSET) -> Column:
    """Return the next local midnight in epoch seconds; null if ``seconds`` is outside the safe epoch range."""
    return when(
        is_safe_epoch(seconds), floor_to(try_add(seconds, lit(utc_offset)), DAY)
    ) + (DAY - utc_offset)


def format_utc_timestamp(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, or as the raw number if out of timestamp range."""
    return coalesce(_format_epoch_seconds(seconds), as_column(seconds).cast("string"))


def format_utc_label(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy/MM/dd-HH:mm:ss`` in UTC, or as the raw number if out of timestamp range."""
    return coalesce(
        translate(_format_epoch_seconds(seconds), "- ", "/-"),
        as_column(seconds).cast("string"),
    )


def _format_epoch_seconds(seconds: Column | str) -> Column:
    max_seconds = 2**63 // 1_000_000 - DAY
    valid_seconds = when(
        as_column(seconds).between(-max_seconds, max_seconds), as_column(seconds)
    )
    return timestamp_add(
        "SECOND", valid_seconds, lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")


@dataclass(frozen=True)
class SlidingWindow:
    """Sliding windows ``[end - size, end)`` in epoch seconds, one for each ``end`` that is a multiple of ``slide``.

    A timestamp outside the safe epoch range belongs to no window, so its window ends are null.
    """

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"the window ({self.size} s) must be a multiple of its slide ({self.slide} s)"
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide

    def first_end(self, seconds: Column | str) -> Column:
        """Return the end of the earliest window that contains ``seconds``."""
        return when(is_safe_epoch(seconds), floor_to(seconds, self.slide)) + self.slide

    def last_end(self, seconds: Column | str) -> Column:
        """Return the end of the latest window that contains ``seconds``."""
        return when(is_safe_epoch(seconds), floor_to(seconds, self.slide)) + self.size


def hour_end(seconds: Column | str) -> Column:
    """Return the end of the one-hour tumbling window that contains ``seconds``."""
    return SlidingWindow(HOUR, HOUR).first_end(seconds)
