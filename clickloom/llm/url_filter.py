"""URL filtering by a tree of path templates per host, with built-in functions only.

Sites put the same kind of page under the same shape of path, so a few labelled pages speak for many. Variable
segments become wildcards, sibling branches whose labels look alike are merged, and a template is rejected when its
labelled pages are almost all bad. All hosts and depths are handled at once, and nothing is grouped by host alone.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    percentile_approx,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    unhex,
    when,
)

from clickloom.llm.joins import skew_aware_left_join
from clickloom.operators.skew import salted_join
from clickloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HEX_ID_PATTERN = r"[0-9a-fA-F][0-9a-fA-F-]{15,}"


class Rule(NamedTuple):
    """A fixed verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class TemplateTreeConfig(NamedTuple):
    """How the template tree is grown and judged.

    A segment is variable unless ``min_paths`` distinct paths of its host have it at that depth. A branch is merged
    unless its share of bad pages is ``z_score`` standard errors from that of its median sibling. A template's purity
    is its share of bad pages after adding ``prior_pages`` average ones, and it is rejected from ``reject_at`` on.
    """

    min_paths: int = 5
    z_score: float = 3.0
    prior_pages: float = 2.0
    reject_at: float = 0.8


def judge(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each page's ``url``.

    ``is_bad`` is a page's label, null if it has none. The longest rule that fits decides, a blocking one if two
    tie; otherwise the template does. A template without labelled pages is allowed. A null URL, or one without
    ``://``, has an empty host and path. Repeated rows are all returned, and their labels all count.
    """
    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, part), lit(""))
        for part in (1, 2)
    )
    place = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    labelled = pages.select(
        *(column.alias(name) for name, column in place.items()), is_bad.alias("is_bad")
    )
    judged = skew_aware_left_join(
        pages.drop(*RESULT_COLUMNS).withColumns(place),
        build_path_templates(labelled, tree),
        list(place),
    )

    fitting = _longest_matching_rule(rules, col("host"), col("path"))
    by_template = when(col("purity") >= tree.reject_at, BLOCK).otherwise(ALLOW)
    return judged.withColumns(
        {"rule": fitting["rule"], "verdict": coalesce(fitting["verdict"], by_template)}
    )


def build_path_templates(
    pages: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return the ``template`` of each distinct ``host`` and ``path``, and its ``purity``: null if it has no labels."""
    counts = [count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")]
    paths = (
        pages.groupBy("host", "path")
        .agg(*counts)
        .withColumn("key", _path_key(concat("host", "path")))
    )
    paths = materialize(paths, "paths")
    paths = paths.join(_generalize_segments(paths, tree.min_paths), "key").drop("key")
    paths = materialize(
        paths.withColumn("leaf", _path_key(concat_ws("/", "host", "segments"))), "paths"
    )

    leaves = materialize(
        paths.groupBy("leaf", "host", "segments").agg(*_label_count_aggregates()),
        "leaves",
    )
    leaves = materialize(
        leaves.drop("segments").join(_merge_templates(leaves, tree.z_score), "leaf"),
        "leaves",
    )
    labelled, bad = leaves.agg(*_label_count_aggregates()).first()
    prior = bad / labelled if labelled else 0.0
    purity = (col("bad") + tree.prior_pages * prior) / (
        col("labelled") + tree.prior_pages
    )
    totals = leaves.groupBy("host", "template").agg(*_label_count_aggregates())
    purities = totals.select(
        "host", "template", when(col("labelled") > 0, purity).alias("purity")
    )
    judged = salted_join(
        leaves.select("leaf", "host", "template"), purities, ["host", "template"]
    ).drop("host")
    return salted_join(paths.select("host", "path", "leaf"), judged, ["leaf"]).drop(
        "leaf"
    )


def _generalize_segments(paths: DataFrame, min_paths: int) -> DataFrame:
    """Replace identifiers and numbers by their shape, and the segments that are still rare by a wildcard."""
    shaped = regexp_replace(
        regexp_replace("path", HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    steps = paths.select(
        "key", "host", posexplode(split(shaped, "/")).alias("depth", "segment")
    )
    position = ["host", "depth", "segment"]
    common = steps.groupBy(*position).count().where(col("count") >= min_paths)
    is_fixed = col("count").isNotNull() | (col("segment") == "")
    segments = _collect_segments_by_depth(
        when(is_fixed, col("segment")).otherwise(WILDCARD)
    )
    return (
        salted_join(steps, common, position, "left")
        .groupBy("key")
        .agg(segments.alias("segments"))
    )


def _merge_templates(leaves: DataFrame, z_score: float) -> DataFrame:
    """Give each ``leaf`` its ``template``, in which a wildcard stands for all the branches that were merged."""

    def node_at(length: Column) -> Column:
        return _path_key(concat_ws("/", "host", F.slice("segments", 1, length)))

    depth = col("depth")
    steps = leaves.select("*", posexplode("segments").alias("depth", "segment"))
    steps = steps.withColumns(
        {"node": node_at(depth + 1), "parent": node_at(depth)}
    ).drop("host", "segments")
    nodes = materialize(
        steps.groupBy("parent", "node").agg(*_label_count_aggregates()), "nodes"
    )

    labelled = col("labelled")
    bad = col("bad")
    usual = col("usual")
    median = percentile_approx(when(labelled > 0, (bad + 0.5) / (labelled + 1)), 0.5)
    siblings = nodes.groupBy("parent").agg(
        median.alias("usual"), count("*").alias("branches")
    )
    stands_out = F.abs(bad - labelled * usual) > z_score * sqrt(
        labelled * usual * (1 - usual)
    )
    stays_apart = stands_out | (col("branches") == 1)
    apart = salted_join(nodes, siblings, ["parent"]).select(
        "node", stays_apart.alias("apart")
    )

    template = array_join(
        _collect_segments_by_depth(
            when(col("apart"), col("segment")).otherwise(WILDCARD)
        ),
        "/",
    )
    return (
        salted_join(steps, apart, ["node"])
        .groupBy("leaf")
        .agg(template.alias("template"))
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def outcome(rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        return when(
            fits,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    ordered = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    return coalesce(
        *map(outcome, ordered), lit(None).cast("struct<rule: string, verdict: string>")
    )


def _collect_segments_by_depth(segment: Column) -> Column:
    """Gather the segments of one path in their order."""
    return sort_array(collect_list(struct("depth", segment.alias("segment"))))[
        "segment"
    ]


def _label_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("labelled", "bad")]


def _path_key(text: Column) -> Column:
    """A short stand-in for a long path, which every one of its segments carries along."""
    return unhex(md5(text))
