"""Daily caps: keep only the first N events per key and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clickloom.functions.times import day_of
from clickloom.operators.ordered import total, with_preceding
from clickloom.operators.sequences import EVENT_ORDER


def add_daily_row_number(
    events: DataFrame, keys: Sequence[str], utc_offset: int
) -> DataFrame:
    """Add ``day`` and ``number``, the 1-based row number per key and day in event order."""
    dated_df = events.withColumn("day", day_of("epoch_s", utc_offset))
    counted_df = with_preceding(
        dated_df, [*keys, "day"], EVENT_ORDER, number=total(lit(1))
    )
    return counted_df.withColumn("number", coalesce("number", lit(0)) + 1)


def apply_daily_cap(
    events: DataFrame, keys: Sequence[str], cap: int, utc_offset: int
) -> DataFrame:
    """Keep the first ``cap`` events per key and day, and add the ``day`` column."""
    # Below this threshold, Spark applies the window group limit before the shuffle, so hot keys cause no skew.
    if cap >= int(
        events.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = add_daily_row_number(events, keys, utc_offset)
    else:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, "day").orderBy(*EVENT_ORDER)
        )
        numbered_df = events.withColumn(
            "day", day_of("epoch_s", utc_offset)
        ).withColumn("number", row_number)
    return numbered_df.where(col("number") <= cap).drop("number")
