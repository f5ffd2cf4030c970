"""Day-ahead forecast of hourly views per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
)

from clickloom.functions.predicates import all_not_null
from clickloom.functions.times import HOUR, floor_div, time_between
from clickloom.operators.skew import salted_join
from clickloom.sinks.outputs import write_metrics, write_table
from clickloom.workspace import materialize

HOURS_PER_DAY = 24


def category_view_forecast(
    behavior: DataFrame, cutoff: int, output_dir: str, half_life_days: int = 28
) -> DataFrame:
    """Forecast the 24 hours after ``cutoff`` for every category viewed before it, alongside the actual views.

    A category's daily level is distributed using the shop-wide hourly seasonality, which is far less noisy than
    its own. Views are bursty, so the hourly median is below the mean by about a third of the variance-to-mean
    ratio. The forecast targets the median because that minimises the absolute error.
    The full history is used. Each day is weighted by its total traffic, with a half-life of ``half_life_days``, so
    the few views misdated by a clock reset are negligible. Writes ``forecast`` and ``quality.json`` to ``output_dir``.
    """
    hour, views = col("hour"), col("views")
    hourly = materialize(
        behavior.where((col("behavior") == "pv") & all_not_null("category_id"))
        .where(col("epoch_s") < cutoff + HOURS_PER_DAY * HOUR)
        .groupBy(
            "category_id",
            floor_div(time_between(lit(cutoff), "epoch_s"), HOUR).alias("hour"),
        )
        .agg(count("*").alias("views")),
        "hourly-views",
    )
    history = materialize(
        _add_decay_weights(hourly.where(hour < 0), half_life_days), "hourly-views"
    )
    shares = _compute_hourly_shares(history)
    share = lit(shares)[pmod(hour, lit(HOURS_PER_DAY)).cast("int")]

    # Expand the squared error into sums so that hours with zero views need no rows.
    weighted_views = views * col("weight")
    level = F.sum(weighted_views)
    sum_squared_shares = sum(x * x for x in shares)
    squared_error = (
        F.sum(weighted_views * views)
        - 2 * level * F.sum(weighted_views * share)
        + level * level * sum_squared_shares
    )
    dispersion = try_divide(squared_error, level).alias("dispersion")
    category_stats = history.groupBy("category_id").agg(
        level.alias("level"), dispersion
    )

    join_keys = ["category_id", "hour"]
    forecast = write_table(
        category_stats.withColumn(
            "hour",
            explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)).cast("array<long>")),
        )
        .join(hourly.withColumnRenamed("views", "actual"), join_keys, "left")
        .join(
            hourly.select(
                "category_id",
                (hour + HOURS_PER_DAY).alias("hour"),
                views.alias("day_before"),
            ),
            join_keys,
            "left",
        )
        .select(
            "category_id",
            (cutoff + hour * HOUR).alias("hour_start"),
            greatest(col("level") * share - col("dispersion") / 3, lit(0.0)).alias(
                "forecast"
            ),
            "actual",
            "day_before",
        )
        .fillna(0, ["actual", "day_before"]),
        f"{output_dir}/forecast",
    )
    errors = (
        F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "day_before")
    )
    metrics = forecast.agg(F.sum("actual").alias("views"), *errors).first().asDict()
    write_metrics(behavior.sparkSession, f"{output_dir}/quality.json", metrics)
    return forecast


def _add_decay_weights(hourly: DataFrame, half_life_days: int) -> DataFrame:
    """Add ``weight``: the time-decayed traffic of each row's day, normalized to sum to 1 across days."""
    with_day = hourly.withColumn("day", floor_div("hour", HOURS_PER_DAY))
    age_days = lit(with_day.agg(F.max("day")).first()[0]) - col("day")
    day_weights = with_day.groupBy("day").agg(
        (F.sum("views") * F.pow(0.5, age_days / half_life_days)).alias("weight")
    )
    total_weight = day_weights.agg(F.sum("weight")).first()[0] or 1
    return salted_join(
        with_day,
        day_weights.withColumn("weight", col("weight") / total_weight),
        ["day"],
    )


def _compute_hourly_shares(history: DataFrame) -> list[float]:
    """Return each hour's weighted share of daily views."""
    views_by_hour = dict(
        history.groupBy(pmod("hour", lit(HOURS_PER_DAY)))
        .agg(F.sum(col("views") * col("weight")))
        .collect()
    )
    total_views = sum(views_by_hour.values()) or 1
    return [views_by_hour.get(hour, 0) / total_views for hour in range(HOURS_PER_DAY)]
