"""Which items draw attention, from the behaviour log."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    row_number,
    stack,
    struct,
    try_add,
    try_divide,
    when,
)

from clickloom.functions.predicates import all_not_null
from clickloom.functions.sketches import distinct_sketch
from clickloom.functions.times import (
    HOUR,
    MINUTE,
    SlidingWindow,
    day_of,
    floor_div,
    floor_to,
)
from clickloom.operators.itemsets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    estimate_pair_tasks,
)
from clickloom.operators.ranking import format_ranking_reports, sliding_top_n, top_n
from clickloom.operators.skew import get_single_task_rows
from clickloom.operators.windows import (
    sliding_aggregate,
    sliding_counts,
    sum_spans,
    to_spans,
)
from clickloom.workspace import materialize

ITEM_WINDOW = SlidingWindow(size=HOUR, slide=5 * MINUTE)
TOP_ITEMS = 5
BEHAVIORS = ("pv", "cart", "fav", "buy")

_RANKING_QUERY = """
    SELECT window_end, CAST(row_num AS BIGINT) AS row_num, item_id, cnt
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
        FROM IDENTIFIER(:counts)
    )
    WHERE row_num <= :top
"""


def filter_item_views(behavior: DataFrame, *required: str) -> DataFrame:
    """Keep the views that name an item and a time, and any other ``required`` columns."""
    return behavior.where(
        (col("behavior") == "pv") & all_not_null("item_id", "epoch_s", *required)
    )


def item_view_counts(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Count the views of each item in each window that holds one."""
    counts = sliding_counts(
        filter_item_views(behavior), ["item_id"], "epoch_s", window, many_keys=True
    )
    return counts.select(
        "item_id",
        (col("window_end") - window.size).alias("window_start"),
        "window_end",
        "cnt",
    )


def hot_items(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank the most viewed items of each window. Ties go to the smaller item id."""
    return sliding_top_n(
        to_spans(filter_item_views(behavior), ["item_id"], "epoch_s", window),
        "item_id",
        window,
        top,
    )


def register_item_views(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> None:
    """Offer the events and their counts to SQL users, as the views ``behavior_events`` and ``item_view_counts``."""
    behavior.createOrReplaceTempView("behavior_events")
    item_view_counts(behavior, window).createOrReplaceTempView("item_view_counts")


def rank_in_sql(counts: DataFrame, view: str, top: int = TOP_ITEMS) -> DataFrame:
    """Offer ``counts`` to SQL under the name ``view``, and rank each window's items with a query on it."""
    counts.createOrReplaceTempView(view)
    return counts.sparkSession.sql(_RANKING_QUERY, args={"counts": view, "top": top})


def item_reports(ranking: DataFrame) -> DataFrame:
    """Render each window of an item ranking as text."""
    return format_ranking_reports(ranking, "item_id", "item ID")


def item_mean_event_time(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Give the exact integer mean time of each item's views per window: a late mean shows rising interest."""
    # A sum of epoch seconds can overflow, so times are summed as offsets into consecutive periods one window long.
    # A window overlaps an even and an odd period, and the number of views in each restores the true sum.
    size, time = window.size, col("epoch_s")
    values = {
        "cnt": lit(1),
        "offsets": pmod(time, lit(size)),
        "in_odd": pmod(floor_div(time, size), lit(2)),
    }
    spans = to_spans(filter_item_views(behavior), ["item_id"], time, window, **values)
    sums = sum_spans(spans, ["item_id"], window, many_keys=True)

    later_start = floor_to("window_end", size)
    cnt = col("cnt")
    in_later = when(later_start % (2 * size) == 0, cnt - col("in_odd")).otherwise(
        col("in_odd")
    )
    excess = col("offsets") + in_later * size
    rounded_down = later_start - size + call_function("div", excess, cnt)
    toward_zero = rounded_down + ((rounded_down < 0) & (excess % cnt != 0)).cast("long")
    return sums.select(
        "item_id", "window_end", "cnt", toward_zero.alias("mean_epoch_s")
    )


def hot_items_per_category(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank each category's most viewed items per window, with their share of all the category's views."""
    views = filter_item_views(behavior, "category_id")
    group = ["window_end", "category_id"]
    counts = sliding_counts(
        views, ["category_id", "item_id"], "epoch_s", window, many_keys=True
    )
    totals = sliding_counts(
        views, ["category_id"], "epoch_s", window
    ).withColumnRenamed("cnt", "total")
    ranked = top_n(counts, group, "cnt", "item_id", top).join(totals, group)
    return ranked.withColumn("view_share", col("cnt") / col("total")).drop("total")


def hot_items_by_unique_viewers(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by their exact number of distinct viewers, which reloading cannot push up."""
    spans = to_spans(
        filter_item_views(behavior, "user_id"),
        ["item_id", "user_id"],
        "epoch_s",
        window,
    )
    return sliding_top_n(
        spans, "item_id", window, top, distinct="user_id"
    ).withColumnRenamed("cnt", "viewers")


def hot_item_streaks(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Describe each unbroken stay of an item in the ranking: when it began, how long it lasted, how high it rose."""
    # Along a streak the window end and the count of appearances rise together, so their difference names it.
    # An item appears at most once per window, however often it is viewed.
    appearances = (
        row_number()
        .over(Window.partitionBy("item_id").orderBy("window_end"))
        .cast("long")
    )
    return (
        hot_items(behavior, window, top)
        .withColumn("streak", col("window_end") - appearances * window.slide)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            count("*").alias("window_cnt"),
            F.min("row_num").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def trending_items(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank the items whose views grew most against the window that ended one window length earlier."""
    views = filter_item_views(behavior)
    one = lit(1)
    zero = lit(0)
    now = to_spans(views, ["item_id"], "epoch_s", window, cnt=one, prev_cnt=zero)
    later = to_spans(
        views,
        ["item_id"],
        try_add("epoch_s", lit(window.size)),
        window,
        cnt=zero,
        prev_cnt=one,
    )
    growth = col("cnt") - col("prev_cnt")
    growing = sum_spans(
        now.unionByName(later), ["item_id"], window, many_keys=True
    ).where(growth > 0)
    return top_n(growing, ["window_end"], growth, "item_id", top)


def approx_category_visitors(
    behavior: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Count each category's views per window and estimate its distinct viewers from fixed-size sketches."""
    views = behavior.where(
        (col("behavior") == "pv") & all_not_null("user_id", "category_id", "epoch_s")
    )
    merged = sliding_aggregate(
        views,
        ["category_id"],
        "epoch_s",
        window,
        pv_cnt=(count("*"), F.sum),
        audience=(distinct_sketch("user_id"), hll_union_agg),
    )
    return merged.select(
        "category_id",
        "window_end",
        "pv_cnt",
        hll_sketch_estimate("audience").alias("visitors"),
    )


def behavior_count_aggregates() -> list[Column]:
    """The aggregates ``pv_cnt``, ``cart_cnt``, ``fav_cnt`` and ``buy_cnt``."""
    return [
        count_if(col("behavior") == name).alias(f"{name}_cnt") for name in BEHAVIORS
    ]


def item_daily_counts(behavior: DataFrame) -> DataFrame:
    """Count each item's views, cart additions, favourites and purchases per day."""
    known = behavior.where(
        col("behavior").isin(*BEHAVIORS) & all_not_null("item_id", "epoch_s")
    )
    return known.groupBy(day_of("epoch_s").alias("day"), "item_id").agg(
        *behavior_count_aggregates()
    )


def frequent_item_sets(
    behavior: DataFrame, min_baskets: int = 3, one_basket_in: int = 10_000
) -> DataFrame:
    """Find the sets of two or more items that users often save or buy together on one day.

    A set must occur in at least ``min_baskets`` baskets, and in at least one of every ``one_basket_in``.
    """
    wanted = behavior.where(
        col("behavior").isin("cart", "fav", "buy")
        & all_not_null("user_id", "item_id", "epoch_s")
    )
    basket = struct("user_id", day_of("epoch_s").alias("day")).alias("basket")
    entries = materialize(
        wanted.select(basket, col("item_id").alias("item")).distinct(), "baskets"
    )
    basket_count = entries.select("basket").distinct().count()
    found = find_frequent_itemsets(
        entries, needed=max(min_baskets, math.ceil(basket_count / one_basket_in))
    )
    return found.toDF("item_ids", "baskets").withColumn(
        "support", try_divide("baskets", lit(basket_count))
    )


def related_items(
    behavior: DataFrame, top: int = TOP_ITEMS, min_shared: int = 2
) -> DataFrame:
    """Give each item the items whose viewers overlap most with its own, as a share of all who viewed either."""
    views = behavior.where(
        (col("behavior") == "pv") & all_not_null("user_id", "item_id")
    )
    entries = materialize(
        views.select("user_id", "item_id").toDF("basket", "item").distinct(), "viewers"
    )
    either = col("item_baskets") + col("other_baskets") - col("freq")
    pairs = find_frequent_pairs(entries, min_shared).select(
        "item", "other", "freq", either.alias("either")
    )
    similarity = col("freq") / col("either")

    # A pair is counted with the rest of its rarer item's pairs, so that side is ranked before anything is shuffled.
    place = row_number().over(
        Window.partitionBy("item").orderBy(desc(similarity), "other")
    )
    pairs = pairs.withColumn("contender", when(place <= top, col("item")))
    sides = stack(lit(2), "contender", "other", "other", "item").alias(
        "item_id", "related_item_id"
    )
    both_ways = pairs.select(sides, "freq", "either").where(all_not_null("item_id"))

    # Once an item's pairs share a task, all but its best go no further. A hot item's are dealt out over all tasks.
    salt = when(
        col("either") > get_single_task_rows(behavior.sparkSession),
        col("related_item_id"),
    )
    scored = both_ways.repartition(
        estimate_pair_tasks(entries), "item_id", salt
    ).select(
        "item_id",
        "related_item_id",
        col("freq").alias("shared_viewers"),
        similarity.alias("similarity"),
    )
    return top_n(scored, ["item_id"], "similarity", "related_item_id", top)
