"""Top-N rankings and their text reports."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.messages import REPORT_FOOTER, REPORT_HEADER, REPORT_LINE
from clickloom.functions.times import SlidingWindow, floor_to, format_utc_timestamp
from clickloom.operators.skew import get_single_task_rows
from clickloom.operators.windows import deduplicate_spans, merge_spans, sum_spans
from clickloom.workspace import cached, materialize

# Pruning keys costs an extra pass, which is only worthwhile once the rows to rank would fill this many tasks.
MIN_PRUNING_FACTOR = 100

# Maximum number of candidates (two numbers each) to broadcast. Above this, shuffle join them with the merged spans.
MAX_BROADCAST_CONTENDERS = 1_000_000


def top_n(
    df: DataFrame, group_cols: Sequence[str], score: Column | str, key: str, n: int
) -> DataFrame:
    """Keep the ``n`` highest-scoring rows per group, ranked by ``row_num``. Ties are broken by ascending ``key``.

    For ``n`` up to 1,000, Spark applies the window group limit in each task before the shuffle, so groups can
    be of any size.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(score), key)
    other_cols = [name for name in df.columns if name not in group_cols]
    return (
        df.withColumn("row_num", row_number().over(rank_window))
        .where(col("row_num") <= n)
        .select(*group_cols, col("row_num").cast("long"), *other_cols)
    )


def sliding_top_n(
    spans: DataFrame,
    key: str,
    window: SlidingWindow,
    n: int,
    distinct: str | None = None,
) -> DataFrame:
    """Return the top ``n`` keys by total ``cnt`` in each window as ``window_end``, ``row_num``, the key and ``cnt``.

    If ``distinct`` is set, each span must be a single event, and that column's distinct values are counted instead.
    """
    should_prune = (
        spans.count() * window.overlap
        > MIN_PRUNING_FACTOR * get_single_task_rows(spans.sparkSession)
    )
    if should_prune:
        spans = _prune_candidates(spans, key, window, n, distinct)
    if distinct:
        spans = deduplicate_spans(spans, [key], distinct, window)
    return top_n(
        sum_spans(spans, [key], window, should_prune), ["window_end"], "cnt", key, n
    )


def _prune_candidates(
    spans: DataFrame, key: str, window: SlidingWindow, n: int, distinct: str | None
) -> DataFrame:
    """Filter out spans that provably cannot affect the ranking, which removes most of the long tail.

    Windows are grouped into blocks of half the window length. A span extends at most two blocks past the one it
    starts in, and usually covers the middle block entirely. If ``n`` keys reach a given count from such spans, that
    count is a lower bound on the top-N threshold for every window in the middle block. To reach the threshold, a key
    must get at least a third of it from one of the three blocks whose spans can overlap that block.
    """
    block_size = window.slide * math.ceil(window.overlap / 2)
    block = col("block")
    covers_next_block = col("last_end") + window.slide >= col("block") + 2 * block_size

    def count_where(condition: Column) -> Column:
        return (
            count_if(condition)
            if distinct
            else F.sum(when(condition, col("cnt")).otherwise(0))
        )

    def explode_nearby_blocks(radius: int) -> Column:
        return explode(
            sequence(
                block - radius * block_size,
                block + radius * block_size,
                lit(block_size),
            )
        ).alias("block")

    block_spans = spans.withColumn("block", floor_to("first_end", block_size))
    contributions = block_spans.select(
        key, "block", covers_next_block.alias("whole"), distinct or "cnt"
    )
    totals = (
        (contributions.distinct() if distinct else contributions)
        .groupBy("block", key)
        .agg(
            count_where(lit(True)).alias("total"),
            count_where(col("whole")).alias("bar"),
        )
    )
    with cached(totals):
        thresholds = (
            top_n(totals, ["block"], "bar", key, n)
            .where(col("row_num") == n)
            .select(explode_nearby_blocks(1), "bar")
            .groupBy("block")
            .agg(when(count("*") == 3, F.min("bar")).alias("lowest_bar"))
        )
        qualifying_df = totals.join(thresholds, "block", "left").where(
            3 * col("total") >= coalesce("lowest_bar", lit(0))
        )
        candidates = materialize(
            qualifying_df.select(
                xxhash64(key).alias("hash"), explode_nearby_blocks(2)
            ).distinct(),
            "contenders",
        )
    if candidates.count() <= MAX_BROADCAST_CONTENDERS:
        candidates = broadcast(candidates)
    else:
        block_spans = (
            block_spans.distinct()
            if distinct
            else merge_spans(block_spans, [key, "block"])
        )
    return (
        block_spans.withColumn("hash", xxhash64(key))
        .join(candidates, ["hash", "block"], "left_semi")
        .select(spans.columns)
    )


def format_ranking_reports(ranking: DataFrame, key: str, caption: str) -> DataFrame:
    """Format each window's ranking as a ``report`` string with a header, one line per rank and a footer."""
    line = format_string(REPORT_LINE, "row_num", lit(caption), key, "cnt")
    lines = sort_array(collect_list(struct("row_num", line.alias("text"))))["text"]
    header = format_string(REPORT_HEADER, format_utc_timestamp("window_end"))
    return ranking.groupBy("window_end").agg(
        concat_ws("\n", header, lines, lit(REPORT_FOOTER)).alias("report")
    )
