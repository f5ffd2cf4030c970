"""Parse raw lines and messages into typed rows, for both batch and streaming DataFrames.

Each parser keeps every input row and adds a ``reason`` column that is null for valid records, so callers can
either quarantine invalid records or fail on them.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    get,
    lit,
    size,
    split,
    substring,
    try_validate_utf8,
    unix_date,
    when,
)

from clickloom.functions.times import DAY, HOUR, MINUTE
from clickloom.sources.schemas import FEED_SCHEMAS, parse_column_types

# Accepted field formats: an integer, dd/MM/yyyy:HH:mm:ss, and a UTC offset of up to 18 hours.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
LOCAL_TIME_PATTERN = (
    r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
UTC_OFFSET_PATTERN = r"^[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\z"

# The raw payload columns, the columns kept for invalid records, and the columns dropped from valid records.
RAW_TEXT_COLUMNS = ("line", "msg_value")
LINEAGE_COLUMNS = (
    "seq",
    "file_name",
    "msg_partition",
    "msg_offset",
    "reason",
    *RAW_TEXT_COLUMNS,
)
RAW_ONLY_COLUMNS = ("reason", "file_name", "received_s", *RAW_TEXT_COLUMNS)


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse ``line`` into the columns of a CSV ``feed``, without quoting or trimming. Extra fields are ignored."""
    return _with_rejection_reason(
        _split_fields(lines, ",").withColumns(_parse_feed_fields(feed)),
        _feed_rejection_reason(feed),
    )


def validate_feed_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against the schema named in its ``feed`` column, adding only ``reason``."""
    reason = when(
        ~col("feed").isin(*FEED_SCHEMAS) | col("feed").isNull(), "unknown_feed"
    )
    for feed in FEED_SCHEMAS:
        reason = reason.when(col("feed") == feed, _feed_rejection_reason(feed))
    return _with_rejection_reason(_split_fields(lines, ","), reason)


def parse_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Parse the UTF-8 bytes in ``msg_value`` into the columns of a CSV ``feed``."""
    lines = messages.withColumn(
        "line", try_validate_utf8(col("msg_value").cast("string"))
    )
    reason = when(col("msg_value").isNull(), "no_value").when(
        col("line").isNull(), "not_utf8"
    )
    return (
        parse_feed(lines, feed)
        .withColumn("reason", coalesce(reason, "reason"))
        .drop("line")
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse an access-log ``line`` into ``ip``, ``user_id``, ``epoch_ms``, ``method`` and ``url``.

    A line has seven fields separated by single spaces: ``192.0.2.1 - - 31/12/2024:21:58:09 +0800 GET /deals``.
    """
    ip, user_id, _, local_time, utc_offset, method, url = (
        get("_fields", index) for index in range(7)
    )
    epoch_ms = (
        _parse_local_seconds(local_time) - _parse_offset_seconds(utc_offset)
    ) * 1000
    reason = when(coalesce("url", lit("")) == "", "short").when(
        col("epoch_ms").isNull(), "bad_time"
    )
    fields = {
        "ip": ip,
        "user_id": user_id,
        "epoch_ms": _prevent_inlining(epoch_ms),
        "method": method,
        "url": url,
    }
    return _with_rejection_reason(_split_fields(lines, " ").withColumns(fields), reason)


def filter_valid_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records. With ``strict``, a malformed line fails the job instead of being dropped."""
    is_valid = col("reason").isNull()
    if strict:
        error_message = format_string(
            "malformed line in %s (%s): %s", "file_name", "reason", "line"
        )
        is_valid = assert_true(is_valid, error_message).isNull()
    return records.where(is_valid).drop(*RAW_ONLY_COLUMNS)


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their raw payload, lineage columns and rejection reason."""
    return records.where(col("reason").isNotNull()).select(
        *(name for name in LINEAGE_COLUMNS if name in records.columns)
    )


def _prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter and projection that uses it."""
    return explode(array(expression))


def _split_fields(lines: DataFrame, separator: str) -> DataFrame:
    return lines.withColumn("_fields", _prevent_inlining(split("line", separator)))


def _with_rejection_reason(records: DataFrame, reason: Column) -> DataFrame:
    if "seq" in records.columns:
        reason = when(col("seq").isNull(), "unnumbered").otherwise(reason)
    return records.withColumn("reason", reason).drop("_fields")


def _parse_feed_fields(feed: str) -> dict[str, Column]:
    fields = {}
    for index, (name, data_type) in enumerate(
        parse_column_types(FEED_SCHEMAS[feed]).items()
    ):
        text = get("_fields", index)
        fields[name] = (
            text
            if data_type == "string"
            else when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
        )
    return fields


def _feed_rejection_reason(feed: str) -> Column:
    column_types = parse_column_types(FEED_SCHEMAS[feed])
    parse_failures = (
        value.isNull()
        for name, value in _parse_feed_fields(feed).items()
        if column_types[name] != "string"
    )
    return when(size("_fields") < len(column_types), "short").when(
        reduce(operator.or_, parse_failures), "bad_number"
    )


def _parse_two_digits(text: Column, position: int) -> Column:
    return substring(text, position, 2).try_cast("long")


def _parse_local_seconds(text: Column) -> Column:
    date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    second_of_day = (
        _parse_two_digits(text, 12) * HOUR
        + _parse_two_digits(text, 15) * MINUTE
        + _parse_two_digits(text, 18)
    )
    return when(
        text.rlike(LOCAL_TIME_PATTERN),
        unix_date(date.try_cast("date")).cast("long") * DAY + second_of_day,
    )


def _parse_offset_seconds(text: Column) -> Column:
    sign = when(text.startswith("-"), -1).otherwise(1)
    return when(
        text.rlike(UTC_OFFSET_PATTERN),
        sign
        * (_parse_two_digits(text, 2) * HOUR + _parse_two_digits(text, 4) * MINUTE),
    )
