"""Frequent pair and itemset mining that tolerates very large baskets, such as those produced by crawlers.

``basket_items`` must hold distinct (``basket``, ``item``) pairs and should be materialized. Long baskets are never
collected into a single row, and joins on ``basket_items`` are salted to handle hot keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clickloom.operators.ranking import top_n
from clickloom.operators.skew import find_hot_keys, get_single_task_rows, salted_join
from clickloom.workspace import materialize, get_shuffle_partitions, estimate_num_tasks

# Baskets with more items than this are treated as long. This selects the counting strategy and does not affect results.
SHORT_BASKET = 1_000

# Maximum number of items (three numbers each) to broadcast when decoding pairs. Above this, use a shuffle join.
MAX_BROADCAST_ITEMS = 5_000_000

ROWS_NUMBERED_TOGETHER = 1_000

_ITEM_COLUMNS = ("item_baskets", "item", "code")


def find_frequent_pairs(basket_items: DataFrame, needed: int) -> DataFrame:
    """Find the item pairs that occur in at least ``needed`` baskets (the minimum support).

    Returns ``item``, the more frequent item ``other``, each item's basket count and the pair's ``freq``, partitioned
    by ``item``. Most pairs are infrequent, so they are not shuffled or stored individually. Instead, each item's more
    frequent partners are shuffled as arrays of compact codes, then counted and filtered within the same task.

    Pair generation is quadratic in basket size. However, a frequent pair must also occur outside the ``needed - 1``
    longest baskets of its items. Long baskets among those therefore skip pair generation and are counted by lookup.
    """
    long_baskets = materialize(
        basket_items.groupBy("basket").count().where(col("count") > SHORT_BASKET),
        "baskets",
    )
    sized_df = salted_join(
        basket_items.where(col("basket").isNotNull()), long_baskets, ["basket"], "left"
    )
    is_long = col("count").isNotNull()
    long_basket_items = materialize(sized_df.where(is_long), "baskets")
    items, signatures, signature_count = _encode_frequent_items(
        basket_items, long_basket_items, needed
    )

    excluded_df = top_n(long_basket_items, ["item"], "count", "basket", needed - 1)
    pairable_df = sized_df.where(~is_long).unionByName(
        long_basket_items.join(excluded_df, ["item", "basket"], "left_anti")
    )
    encoded_df = salted_join(
        pairable_df, items, ["item"], hot=find_hot_keys(basket_items, ["item"])
    )
    encoded_df = materialize(
        encoded_df.select("basket", is_long.alias("is_long"), *_ITEM_COLUMNS), "baskets"
    )
    num_tasks = _estimate_pairing_tasks(encoded_df, partners=col("count") - 1)

    # A hot item's partners are also hot and therefore few, so their counts can be pre-aggregated before the shuffle.
    is_hot = col("item_baskets") > get_single_task_rows(basket_items.sparkSession)
    hot_lists = _to_partner_lists(
        _sum_pair_counts(_build_partner_lists(encoded_df.where(is_hot), num_tasks))
    )
    pairs = _sum_pair_counts(
        _build_partner_lists(encoded_df, num_tasks)
        .where(~is_hot)
        .union(hot_lists)
        .repartition(num_tasks, "item")
    )

    for code_col in ("code", "partner"):
        basket_lookup = signatures.toDF(f"{code_col}_holders", "kind")
        pairs = pairs.withColumn("kind", col(code_col) % signature_count).join(
            basket_lookup, "kind", "left"
        )
    long_basket_freq = coalesce(
        array_size(array_intersect("code_holders", "partner_holders")), lit(0)
    )
    pairs = pairs.select(
        *_ITEM_COLUMNS, "partner", (col("freq") + long_basket_freq).alias("freq")
    ).where(col("freq") >= needed)

    partner_lookup = items.toDF("other_baskets", "other", "partner")
    if items.count() <= MAX_BROADCAST_ITEMS:
        pairs = pairs.join(broadcast(partner_lookup), "partner")
    else:
        pairs = salted_join(
            materialize(pairs, "item-pairs"),
            partner_lookup,
            ["partner"],
            tasks=num_tasks,
        )
        pairs = pairs.repartition(num_tasks, "item")
    return pairs.select("item", "other", "item_baskets", "other_baskets", "freq")


def estimate_pair_tasks(basket_items: DataFrame) -> int:
    """Estimate the number of tasks needed to sort the result of :func:`find_frequent_pairs` in memory."""
    return _estimate_pairing_tasks(
        basket_items, partners=least("count", lit(SHORT_BASKET))
    )


def _estimate_pairing_tasks(basket_items: DataFrame, partners: Column) -> int:
    pair_count = (
        basket_items.groupBy("basket")
        .count()
        .agg(F.sum(col("count") / 2 * partners))
        .first()[0]
    )
    return estimate_num_tasks(basket_items.sparkSession, pair_count or 0)


def _encode_frequent_items(
    basket_items: DataFrame, long_basket_items: DataFrame, needed: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the frequent items with their ``code``, the signature table, and the modulus that maps a code to ``kind``.

    An item's signature (``holders``) is the set of long baskets that contain it, and ``kind`` is the signature's ID.
    Items that are in no long basket have ``kind`` 0.
    """
    item_signatures = long_basket_items.groupBy("item").agg(
        sort_array(collect_list("basket")).alias("holders")
    )
    signatures, signature_count = _assign_ids(
        item_signatures.select("holders").distinct(), "holders", "kind"
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("item_baskets"))
        .where(col("item_baskets") >= needed)
    )
    items_with_signature = frequent_items.join(
        salted_join(item_signatures, signatures, ["holders"]).drop("holders"),
        "item",
        "left",
    )
    items, item_id_bound = _assign_ids(items_with_signature, "item", "number")
    code = col("number") * signature_count + coalesce("kind", lit(0))
    code = code.cast("int" if item_id_bound * signature_count < 2**31 else "long")
    return (
        items.withColumn("code", code).select(*_ITEM_COLUMNS),
        signatures,
        signature_count,
    )


def _assign_ids(df: DataFrame, key: str, id_col: str) -> tuple[DataFrame, int]:
    """Assign near-consecutive IDs from 1 by unique ``key``. Return the materialized rows and an exclusive ID bound."""
    num_shards = 1 + df.select(key).count() // ROWS_NUMBERED_TOGETHER
    shard = pmod(xxhash64(key), lit(num_shards))
    row_number = (
        F.row_number().over(Window.partitionBy(shard).orderBy(key)).cast("long")
    )
    numbered_df = materialize(
        df.withColumn(id_col, (row_number - 1) * num_shards + shard + 1), "numbers"
    )
    return numbered_df, 1 + (numbered_df.agg(F.max(id_col)).first()[0] or 0)


def _build_partner_lists(encoded_df: DataFrame, num_tasks: int) -> DataFrame:
    """List the more frequent items in each item's basket. Long baskets only yield candidate pairs, with ``freq`` 0."""
    items_by_support = sort_array(collect_list(struct(*_ITEM_COLUMNS))).alias("members")
    baskets = (
        encoded_df.where(~col("is_long"))
        .repartition(num_tasks, "basket")
        .groupBy("basket")
        .agg(items_by_support)
    )
    baskets = baskets.withColumn("codes", col("members.code"))
    exploded_df = baskets.select(
        "codes", posexplode(F.slice("members", 1, size("members") - 1))
    )
    partner_codes = F.slice("codes", col("pos") + 2, size("codes"))
    short_basket_lists = exploded_df.select(
        "col.*", partner_codes.alias("partners"), lit(1).alias("freq")
    )

    long_basket_items = encoded_df.where("is_long").select("basket", *_ITEM_COLUMNS)
    candidates = salted_join(
        long_basket_items,
        long_basket_items.toDF("basket", "other_baskets", "other", "partner"),
        ["basket"],
        tasks=num_tasks,
    )
    candidates = candidates.where(
        struct("item_baskets", "item") < struct("other_baskets", "other")
    )
    return short_basket_lists.union(
        _to_partner_lists(candidates.withColumn("freq", lit(0)))
    )


def _to_partner_lists(pairs: DataFrame) -> DataFrame:
    return pairs.select(*_ITEM_COLUMNS, array("partner").alias("partners"), "freq")


def _sum_pair_counts(partner_lists: DataFrame) -> DataFrame:
    pairs = partner_lists.select(
        *_ITEM_COLUMNS, explode("partners").alias("partner"), "freq"
    )
    return pairs.groupBy(*_ITEM_COLUMNS, "partner").agg(F.sum("freq").alias("freq"))


def find_frequent_itemsets(basket_items: DataFrame, needed: int) -> DataFrame:
    """Return the sorted ``items`` and ``freq`` of each itemset of two or more items in at least ``needed`` baskets.

    Itemsets are extended level by level, starting from their least frequent item. Each occurrence of a frequent itemset
    is extended only with items that form a frequent pair with its last item, so the cost scales with the output size.
    """
    pairs = materialize(
        find_frequent_pairs(basket_items, needed).select("item", "other"), "item-pairs"
    )
    occurrences = basket_items.select("basket", "item", array("item").alias("items"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = salted_join(
            occurrences,
            pairs,
            ["item"],
            tasks=get_shuffle_partitions(basket_items.sparkSession),
        )
        candidates = candidates.withColumns(
            {"item": col("other"), "items": array_append("items", col("other"))}
        )
        extended_df = materialize(
            candidates.drop("other").join(
                basket_items, ["basket", "item"], "left_semi"
            ),
            "item-sets",
        )
        support_counts = extended_df.groupBy("items").agg(count("*").alias("freq"))
        levels.append(
            materialize(support_counts.where(col("freq") >= needed), "item-sets")
        )
        occurrences = materialize(
            salted_join(extended_df, levels[-1], ["items"], "left_semi"), "item-sets"
        )
    return reduce(DataFrame.union, levels).withColumn("items", sort_array("items"))
