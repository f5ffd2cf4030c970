"""Stream-stream interval joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, struct

from clickloom.functions.times import floor_to

INTERVALS_PER_SLICE = 8


def interval_join(
    left: DataFrame, right: DataFrame, join_key: str, within: int
) -> DataFrame:
    """Full outer join two watermarked streams on ``join_key``, matching rows less than ``within`` seconds apart.

    Returns the join key and the structs ``left`` and ``right``. An unmatched row is emitted with the other side
    null once the watermark passes its join interval.

    The join key is extended with a time slice, so that a hot key does not overload one task and rows far apart
    in time are never compared. Rows near a slice boundary are replicated to the adjacent slice, where they serve
    only as match candidates.
    """
    slice_seconds = INTERVALS_PER_SLICE * within
    time = col("epoch_s")
    interval = expr(f"INTERVAL {within} SECONDS")

    def explode_time_slices(df: DataFrame, side: str) -> DataFrame:
        slices = sequence(
            floor_to(time - (within - 1), slice_seconds),
            floor_to(time + (within - 1), slice_seconds),
            lit(slice_seconds),
        )
        payload = struct(
            *(
                name
                for name in df.columns
                if name not in (join_key, "event_time", "shift")
            )
        )
        return df.select(
            col(join_key).alias(f"{side}_key"),
            explode(slices).alias(f"{side}_slice"),
            col("event_time").alias(f"{side}_time"),
            payload.alias(side),
        )

    join_condition = (
        (col("left_key") == col("right_key"))
        & (col("left_slice") == col("right_slice"))
        & (F.abs(col("left.epoch_s") - col("right.epoch_s")) < within)
        & (col("right_time") > col("left_time") - interval)
        & (col("right_time") < col("left_time") + interval)
    )
    primary_slice = floor_to(coalesce("left.epoch_s", "right.epoch_s"), slice_seconds)
    return (
        explode_time_slices(left, "left")
        .join(explode_time_slices(right, "right"), join_condition, "full")
        .where(coalesce("left_slice", "right_slice") == primary_slice)
        .select(coalesce("left_key", "right_key").alias(join_key), "left", "right")
    )
