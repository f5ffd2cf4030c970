"""App user acquisition and retention by channel, from the marketing log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    min_by,
    percentile,
    stack,
    struct,
    try_divide,
)

from clickloom.functions.predicates import null_safe_equals, all_not_null
from clickloom.functions.times import (
    DAY,
    SlidingWindow,
    day_of,
    hour_end,
    time_between,
    to_seconds,
)
from clickloom.operators.sequences import match_followed_by, is_matched_within
from clickloom.operators.skew import salted_join
from clickloom.operators.windows import sum_spans, to_spans

MARKETING_WINDOW = SlidingWindow(size=DAY, slide=5)
ACTIVITY_KEYS = ["channel", "behavior"]

# Placeholder id reported by every device that withholds its own.
ANONYMOUS_USER = "00000000-0000-0000-0000-000000000000"

_EVENT_ORDER = ("epoch_ms", "seq")


def is_channel_activity() -> Column:
    """True for events other than uninstalls that have a non-null channel, behaviour and timestamp."""
    return (col("behavior") != "uninstall") & all_not_null(
        "channel", "behavior", "epoch_ms"
    )


def marketing_by_channel(
    events: DataFrame, window: SlidingWindow = MARKETING_WINDOW
) -> DataFrame:
    """Count events other than uninstalls per window, channel and behaviour."""
    spans = to_spans(
        events.where(is_channel_activity()),
        ACTIVITY_KEYS,
        to_seconds("epoch_ms"),
        window,
    )
    return aggregate_activity_counts(spans, window)


def aggregate_activity_counts(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Sum spans of channel activity into one row per window, channel and behaviour."""
    window_start = (col("window_end") - window.size).alias("window_start")
    return sum_spans(spans, ACTIVITY_KEYS, window).select(window_start, "*")


def channel_window_profile(events: DataFrame) -> DataFrame:
    """Profile each channel's hourly volume and gaps between events. Long gaps suggest outages, very short ones bots."""
    group_keys = ["channel", "window_end"]
    windowed = events.where(all_not_null("channel", "epoch_ms")).withColumn(
        "window_end", hour_end(to_seconds("epoch_ms"))
    )
    counts = windowed.groupBy(*group_keys).agg(
        count("*").alias("cnt"), count_distinct("user_id").alias("user_cnt")
    )

    # Pre-aggregate by millisecond, which bounds the rows and distinct gaps per hour regardless of event volume.
    timestamp_counts = windowed.groupBy(*group_keys, "epoch_ms").count()
    previous_time = lag("epoch_ms").over(
        Window.partitionBy(*group_keys).orderBy("epoch_ms")
    )
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    gap_stats = (
        timestamp_counts.withColumn("pause", col("epoch_ms") - previous_time)
        .select(
            *group_keys,
            stack(lit(2), "pause", one, zero, col("count") - 1).alias("gap", "times")
        )
        .where(col("times") > 0)
        .groupBy(*group_keys)
        .agg(
            percentile("gap", 0.5, col("times")).alias("median_gap_ms"),
            F.max("gap").alias("max_gap_ms"),
        )
    )
    return counts.join(gap_stats, group_keys)


def marketing_funnel_by_channel(events: DataFrame) -> DataFrame:
    """Count the distinct users who view, download, install and uninstall the app, per day and channel."""
    stages = {
        "viewers": "view",
        "downloaders": "download",
        "installers": "install",
        "uninstallers": "uninstall",
    }
    return (
        events.where(all_not_null("user_id", "channel", "epoch_ms"))
        .groupBy(day_of(to_seconds("epoch_ms")).alias("day"), "channel", "user_id")
        .agg(
            *(
                bool_or(null_safe_equals("behavior", behavior)).alias(stage)
                for stage, behavior in stages.items()
            )
        )
        .groupBy("day", "channel")
        .agg(*(count_if(stage).alias(stage) for stage in stages))
        .withColumn("install_rate", try_divide("installers", "viewers"))
    )


def install_attribution(events: DataFrame, lookback: int = DAY) -> DataFrame:
    """Attribute each user's first install to channels using first-touch, last-touch and linear models.

    Touches are the user's views in the preceding ``lookback`` seconds. With none, the install's channel gets full credit.
    """
    valid_events = events.where(_is_identified() & all_not_null("channel", "epoch_ms"))
    sort_key = struct(*_EVENT_ORDER)
    installs = (
        valid_events.where(col("behavior") == "install")
        .groupBy("user_id")
        .agg(
            F.min(sort_key).alias("install"),
            min_by("channel", sort_key).alias("install_channel"),
        )
    )
    views = valid_events.where(col("behavior") == "view").select(
        "user_id", "channel", *_EVENT_ORDER
    )
    channel_touches = (
        salted_join(views, installs.select("user_id", "install"), ["user_id"])
        .where(
            (sort_key < col("install"))
            & (time_between("epoch_ms", "install.epoch_ms") < lookback * 1000)
        )
        .groupBy("user_id", "channel")
        .agg(
            count("*").alias("touches"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    # Each user's window partition has one row per channel, regardless of how many views the user has.
    user_window = Window.partitionBy("user_id")
    touches = coalesce("touches", lit(1))
    return (
        installs.join(channel_touches, "user_id", "left")
        .select(
            coalesce("channel", "install_channel").alias("channel"),
            col("first").eqNullSafe(F.min("first").over(user_window)).alias("is_first"),
            col("last").eqNullSafe(F.max("last").over(user_window)).alias("is_last"),
            (touches / F.sum(touches).over(user_window)).alias("credit"),
        )
        .groupBy("channel")
        .agg(
            count_if("is_first").alias("first_touch"),
            count_if("is_last").alias("last_touch"),
            F.sum("credit").alias("even_credit"),
        )
    )


def quick_uninstalls(events: DataFrame, limit: int = DAY) -> DataFrame:
    """Compute each channel's share of installs that are followed by an uninstall in under ``limit`` seconds."""
    valid_events = events.where(_is_identified() & all_not_null("epoch_ms"))
    is_install = null_safe_equals("behavior", "install") & all_not_null("channel")
    is_uninstall = null_safe_equals("behavior", "uninstall")
    return (
        match_followed_by(
            valid_events, ["user_id"], is_install, is_uninstall, _EVENT_ORDER
        )
        .groupBy("first.channel")
        .agg(
            count("*").alias("installs"),
            count_if(is_matched_within(limit * 1000, "epoch_ms")).alias("undone"),
        )
        .withColumn("undone_rate", col("undone") / col("installs"))
    )


def _is_identified() -> Column:
    return col("user_id") != ANONYMOUS_USER
