"""Changelogs that represent a table's history as row retractions and additions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def compute_changelog(old_df: DataFrame, new_df: DataFrame, revision: int) -> DataFrame:
    """Return the retractions and additions that turn ``old_df`` into ``new_df``. Neither may contain duplicate rows.

    Consumers apply changes by ascending ``change_no``, which puts a revision's retractions before its additions.
    """
    signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    is_add = col("sign") > 0
    return (
        signed_df.groupBy(*new_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .where(col("sign") != 0)
        .select(
            (is_add.cast("long") + 2 * revision).alias("change_no"),
            is_add.alias("is_add"),
            *new_df.columns
        )
    )


def apply_changes(changelog: DataFrame) -> DataFrame:
    """Rebuild a table from its changelog, keeping the rows with more additions than retractions."""
    data_columns = [
        name for name in changelog.columns if name not in ("change_no", "is_add")
    ]
    net_count = F.sum(when(col("is_add"), 1).otherwise(-1))
    return (
        changelog.groupBy(*data_columns)
        .agg(net_count.alias("balance"))
        .where(col("balance") > 0)
        .drop("balance")
    )
