"""Synthetic texts and plain-Python helpers for the corpus tests."""

import itertools
import random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Syllables for synthetic languages. Languages in the same family share half of their syllables.
SYLLABLES = {
    "en": "th ing er st en an wh ly".split(),
    "de": "sch ung er st en an ü tz".split(),
    "fr": "eau oi que la es ment é ç".split(),
    "es": "ción ado que la es ment ñ rr".split(),
    "ja": "の は に する です た こと 日本".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "123 456",
    "é　ü",
    "😀" * 50,
    "word " * 60_000,
    "y" * 200_000,
]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def documents(spark, texts, num_partitions=3):
    """Create a DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions
    )


def with_conflicting_columns(df, *names):
    """Add the given columns, plus one whose name needs quoting, all set to the literal ``mine``."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.`name")))


def collect_by_id(df):
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def brute_force_components(ids, is_linked):
    """Map each ID to the smallest ID in its connected component by checking all pairs."""
    components = {node: {node} for node in ids}
    for left, right in itertools.combinations(ids, 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
