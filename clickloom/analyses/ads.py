"""Ad click analyses with a daily cap: only a user's first N clicks on an ad count each day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    when,
)

from clickloom.functions.messages import WARNING_LABEL, cap_warning
from clickloom.functions.predicates import all_not_null
from clickloom.functions.sketches import distinct_sketch
from clickloom.functions.times import (
    HOUR,
    SHOP_UTC_OFFSET,
    SlidingWindow,
    day_of,
    time_between,
    format_utc_label,
)
from clickloom.operators.caps import apply_daily_cap, add_daily_row_number
from clickloom.operators.ordered import nearest, with_preceding
from clickloom.operators.ranking import top_n
from clickloom.operators.windows import sliding_counts
from clickloom.workspace import materialize

CLICK_CAP = 100
CLICK_WINDOW = SlidingWindow(size=HOUR, slide=5)
CAP_KEYS = ["user_id", "ad_id"]


def is_valid_click() -> Column:
    """True for clicks with a non-null user, ad and timestamp, all of which are required to apply the cap."""
    return all_not_null(*CAP_KEYS, "epoch_s")


def filter_allowed_clicks(
    clicks: DataFrame, cap: int = CLICK_CAP, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Keep the valid clicks within the daily cap and add a ``day`` column."""
    return apply_daily_cap(clicks.where(is_valid_click()), CAP_KEYS, cap, utc_offset)


def route_clicks(
    clicks: DataFrame, cap: int = CLICK_CAP, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Assign each click a ``route``: passed, warning (the first click over the cap), dropped, or invalid."""
    numbered = add_daily_row_number(
        clicks.where(is_valid_click()), CAP_KEYS, utc_offset
    )
    invalid = clicks.where(~is_valid_click()).withColumn(
        "day", day_of("epoch_s", utc_offset)
    )
    all_clicks = numbered.unionByName(invalid, allowMissingColumns=True)
    click_no = col("number")
    return all_clicks.select(
        *clicks.columns,
        "day",
        click_no.alias("click_no"),
        *click_route_columns(click_no, cap),
    )


def click_route_columns(click_no: Column, cap: int) -> tuple[Column, Column]:
    """Build the ``route`` and ``msg`` columns from a click's daily row number. A null number means invalid."""
    route = (
        when(click_no.isNull(), "invalid")
        .when(click_no <= cap, "passed")
        .when(click_no == cap + 1, WARNING_LABEL)
    )
    return route.otherwise("dropped").alias("route"), when(
        click_no == cap + 1, cap_warning(cap)
    ).alias("msg")


def count_daily_clicks(
    clicks: DataFrame, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Count valid ``clicks`` per user, ad and ``day``."""
    day = day_of("epoch_s", utc_offset).alias("day")
    return (
        clicks.where(is_valid_click())
        .groupBy(*CAP_KEYS, day)
        .agg(count("*").alias("clicks"))
    )


def cap_offences(
    clicks: DataFrame, cap: int = CLICK_CAP, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Return the (user, ad, day) combinations with more than ``cap`` clicks."""
    return count_daily_clicks(clicks, utc_offset).where(col("clicks") > cap)


def clicks_by_province(
    clicks: DataFrame,
    window: SlidingWindow = CLICK_WINDOW,
    cap: int | None = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Count the allowed clicks per province and window, or all clicks if ``cap`` is None.

    Clicks with a null province count towards the cap but are excluded from the output.
    """
    included = clicks if cap is None else filter_allowed_clicks(clicks, cap, utc_offset)
    return sliding_counts(
        included.where(all_not_null("province", "epoch_s")),
        ["province"],
        "epoch_s",
        window,
    )


def with_window_label(counts: DataFrame) -> DataFrame:
    """Add ``window_label``, the window end formatted for display."""
    other_columns = [name for name in counts.columns if name != "window_end"]
    return counts.select(
        "window_end",
        format_utc_label("window_end").alias("window_label"),
        *other_columns,
    )


def cap_impact(
    clicks: DataFrame, cap: int = CLICK_CAP, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Count passed clicks, dropped clicks and capped users per city, per province and overall."""
    numbered = add_daily_row_number(
        clicks.where(is_valid_click()), CAP_KEYS, utc_offset
    )
    capped_user = when(col("number") > cap, col("user_id")).alias("capped_user")
    city_counts = materialize(
        numbered.groupBy("province", "city", capped_user).count(), "cap-impact"
    )

    def sum_clicks_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    measures = (
        sum_clicks_if(col("capped_user").isNull()).alias("passed"),
        sum_clicks_if(col("capped_user").isNotNull()).alias("dropped"),
        count_distinct("capped_user").alias("capped_users"),
    )
    grain = when(grouping("city") == 0, "city").otherwise("province").alias("grain")
    by_region = city_counts.groupingSets(
        [["province", "city"], ["province"]], "province", "city"
    ).agg(grain, *measures)
    # Unlike a rollup, a global aggregate returns a row even for empty input.
    overall = city_counts.agg(lit("all").alias("grain"), *measures)
    return by_region.unionByName(overall, allowMissingColumns=True).select(
        "grain", "province", "city", "passed", "dropped", "capped_users"
    )


def top_ads_by_province(
    clicks: DataFrame, top: int = 5, cap: int = CLICK_CAP
) -> DataFrame:
    """Return the top ads by allowed clicks for each day and province."""
    counts = (
        filter_allowed_clicks(clicks, cap)
        .where(all_not_null("province"))
        .groupBy("day", "province", "ad_id")
        .agg(count("*").alias("cnt"), count_distinct("user_id").alias("user_cnt"))
    )
    return top_n(counts, ["day", "province"], "cnt", "ad_id", top)


def cap_sweep(
    clicks: DataFrame, caps: Sequence[int] = (5, 10, 20, 50, 100, 200)
) -> DataFrame:
    """Compare candidate caps in a single pass, by the warnings they would raise and the clicks they would drop."""
    daily_clicks = col("clicks")
    user_totals = (
        count_daily_clicks(clicks)
        .groupBy("user_id")
        .agg(
            F.sum(daily_clicks).alias("clicks"),
            *(count_if(daily_clicks > cap).alias(f"warnings_{cap}") for cap in caps),
            *(
                F.sum(least(daily_clicks, lit(cap))).alias(f"passed_{cap}")
                for cap in caps
            ),
        )
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    def build_cap_metrics(cap: int) -> Column:
        return struct(
            lit(cap).alias("cap"),
            sum_or_zero(f"warnings_{cap}").alias("warnings"),
            count_if(col(f"warnings_{cap}") > 0).alias("capped_users"),
            sum_or_zero(f"passed_{cap}").alias("passed"),
            (sum_or_zero("clicks") - sum_or_zero(f"passed_{cap}")).alias("dropped"),
        )

    return user_totals.agg(
        array(*map(build_cap_metrics, caps)).alias("outcomes")
    ).select(inline("outcomes"))


def click_attribution(
    clicks: DataFrame, behavior: DataFrame, lookback: int = HOUR, cap: int = CLICK_CAP
) -> DataFrame:
    """Attribute each purchase to the buyer's last allowed click under ``lookback`` seconds earlier, and total per ad."""
    common_columns = ["user_id", "epoch_s", "seq"]
    allowed_clicks = filter_allowed_clicks(clicks, cap).select(
        *common_columns, "ad_id", lit(0).alias("is_purchase")
    )
    purchases = behavior.where(
        (col("behavior") == "buy") & all_not_null("user_id", "epoch_s")
    )
    timeline = materialize(allowed_clicks, "allowed-clicks").unionByName(
        purchases.select(*common_columns, lit(1).alias("is_purchase")),
        allowMissingColumns=True,
    )

    # Clicks sort before purchases on equal timestamps, so a purchase can be attributed to a click in the same second.
    is_click = col("is_purchase") == 0
    last_click = nearest(when(is_click, struct("ad_id", "epoch_s")))
    return (
        with_preceding(
            timeline, ["user_id"], ["epoch_s", "is_purchase", "seq"], click=last_click
        )
        .where(is_click | (time_between("click.epoch_s", "epoch_s") < lookback))
        .groupBy(coalesce("ad_id", "click.ad_id").alias("ad_id"))
        .agg(
            count_if(is_click).alias("passed_clicks"),
            count_if(~is_click).alias("purchases"),
            count_distinct(when(~is_click, col("user_id"))).alias("buyers"),
        )
    )


def build_daily_audience_sketches(clicks: DataFrame) -> DataFrame:
    """Build ``audience``, a bounded-size HyperLogLog sketch of the users who clicked, per ad and day."""
    by_day = clicks.where(is_valid_click()).groupBy(
        "ad_id", day_of("epoch_s").alias("day")
    )
    return by_day.agg(distinct_sketch("user_id").alias("audience"))


def estimate_reach_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each ad's daily and cumulative distinct users, using only the daily sketches."""
    cumulative_sketch = hll_union_agg("audience").over(
        Window.partitionBy("ad_id").orderBy("day")
    )
    return daily_sketches.select(
        "ad_id",
        "day",
        hll_sketch_estimate("audience").alias("day_reach"),
        hll_sketch_estimate(cumulative_sketch).alias("reach_to_date"),
    )
