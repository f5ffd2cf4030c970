"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch of its distinct values, mergeable with ``hll_union_agg``."""
    # Sketches ignore empty strings, so values are hashed first.
    return hll_sketch_agg(xxhash64(col_name), REGISTER_BITS)
