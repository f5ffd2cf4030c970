"""User traffic, conversion and retention analyses on the behaviour log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    lit,
    struct,
    try_add,
    when,
)

from clickloom.functions.predicates import null_safe_equals, all_not_null
from clickloom.functions.times import HOUR, MINUTE, day_of, hour_end
from clickloom.operators.ordered import nearest, total, with_preceding
from clickloom.operators.sequences import (
    EVENT_ORDER,
    match_adjacent,
    match_followed_by,
    is_matched_within,
)
from clickloom.workspace import materialize

CART_TIMEOUT = HOUR


def view_then_buy(behavior: DataFrame, limit: int = 15 * MINUTE) -> DataFrame:
    """Find impulse purchases: views where the user's next event buys the same item in under ``limit`` seconds."""
    events = behavior.where(all_not_null("user_id", "epoch_s")).select(
        "user_id", "epoch_s", "seq", "item_id", "behavior"
    )
    return (
        match_adjacent(
            events,
            ["user_id"],
            null_safe_equals("behavior", "pv"),
            null_safe_equals("behavior", "buy"),
        )
        .where((col("first.item_id") == col("then.item_id")) & is_matched_within(limit))
        .select(
            col("then.seq").alias("buy_seq"),
            col("first.seq").alias("view_seq"),
            "user_id",
            "then.item_id",
            col("first.epoch_s").alias("view_time"),
            col("then.epoch_s").alias("buy_time"),
        )
    )


def is_cart_event() -> Column:
    """True for cart additions and purchases with a non-null user, item and timestamp."""
    return col("behavior").isin("cart", "buy") & all_not_null(
        "user_id", "item_id", "epoch_s"
    )


def select_cart_events(behavior: DataFrame) -> DataFrame:
    """Select the rows and columns needed to detect abandoned carts."""
    return behavior.where(is_cart_event()).select(
        "user_id", "item_id", "epoch_s", "seq", "behavior"
    )


def abandoned_carts(behavior: DataFrame, limit: int = CART_TIMEOUT) -> DataFrame:
    """Return cart additions that are not followed by a purchase of the item in under ``limit`` seconds."""
    keys = ["user_id", "item_id"]
    carts = match_followed_by(
        select_cart_events(behavior),
        keys,
        null_safe_equals("behavior", "cart"),
        null_safe_equals("behavior", "buy"),
    )
    cart_time = col("first.epoch_s")
    return carts.where(~is_matched_within(limit)).select(
        "first.seq",
        *keys,
        cart_time.alias("cart_time"),
        try_add(cart_time, lit(limit)).alias("deadline")
    )


def hourly_traffic(behavior: DataFrame) -> DataFrame:
    """Count page views, distinct visitors, new visitors and cumulative visitors per hour."""
    user_hourly_views = (
        behavior.where((col("behavior") == "pv") & all_not_null("epoch_s"))
        .groupBy("user_id", hour_end("epoch_s").alias("window_end"))
        .agg(count("*").alias("pv_cnt"))
    )
    # After aggregation even a crawler has only one row per hour, so per-user window partitions stay small.
    hourly_counts = (
        user_hourly_views.withColumn(
            "first_hour", F.min("window_end").over(Window.partitionBy("user_id"))
        )
        .groupBy("window_end")
        .agg(
            F.sum("pv_cnt").alias("pv_cnt"),
            count("user_id").alias("visitors"),
            count_if(
                all_not_null("user_id") & (col("first_hour") == col("window_end"))
            ).alias("new_visitors"),
        )
    )
    new_visitors = col("new_visitors")
    running_totals = with_preceding(
        materialize(hourly_counts, "hourly-traffic"),
        [],
        ["window_end"],
        earlier=total(new_visitors),
    )
    return running_totals.withColumn(
        "visitors_to_date", new_visitors + coalesce("earlier", lit(0))
    ).drop("earlier")


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count users per category at each stage of the ordered funnel: view, save (cart or favourite), buy."""
    keys = ["user_id", "category_id"]
    sort_key = struct(*EVENT_ORDER)
    events = behavior.where(all_not_null(*keys, "epoch_s")).select(
        *keys, *EVENT_ORDER, "behavior"
    )
    is_save = col("behavior").isin("cart", "fav")
    is_buy = col("behavior") == "buy"

    # A user's first view and their last save before a purchase are enough to tell whether they completed the funnel.
    first_views = (
        events.where(col("behavior") == "pv")
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("viewed"))
    )
    last_saves = (
        with_preceding(
            events.where(is_save | is_buy),
            keys,
            EVENT_ORDER,
            previous_save=nearest(when(is_save, sort_key)),
        )
        .groupBy(*keys)
        .agg(
            F.max(when(is_save, sort_key)).alias("saved"),
            F.max(when(is_buy, col("previous_save"))).alias("saved_before_buying"),
        )
    )
    return (
        first_views.join(last_saves, keys, "left")
        .groupBy("category_id")
        .agg(
            count("*").alias("viewers"),
            count_if(col("saved") > col("viewed")).alias("savers"),
            count_if(col("saved_before_buying") > col("viewed")).alias("buyers"),
        )
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def user_retention(behavior: DataFrame) -> DataFrame:
    """Compute daily cohort retention: how many of each day's new users are active on each later day."""
    # Deduplicate to one row per user and day, so the number of days bounds the partition size of both windows below.
    active_days = (
        behavior.where(all_not_null("user_id", "epoch_s"))
        .select("user_id", day_of("epoch_s").alias("day"))
        .distinct()
    )
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            first("active_users").over(
                Window.partitionBy("cohort_day").orderBy("day_offset")
            ),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
