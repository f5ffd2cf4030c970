"""Ready-to-run corpus queries. Each applies one operator, with its production settings, to a directory of tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Where a query can be expressed in plain SQL, the reference
SQL is defined next to it.
"""

import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_count,
    sha2,
    size,
)

from clickloom.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    jaccard,
    language,
    packing,
    quality,
    toxicity,
    url_filter,
)
from clickloom.llm.url_filter import ALLOW, BLOCK, Rule
from clickloom.sources.tables import table_path
from clickloom.workspace import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
GOOD_FROM = 0.3
TOXIC_FROM = 0.5

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# A page is labelled as spam if this pattern matches more than once per SPAM_SPACING characters.
SPAM_SIGNS = r"[!#$%*]{2,}| \| "
SPAM_SPACING = 100


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return _load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Used for deterministic train/holdout splits."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold_index


def read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return ``doc_id`` and the column ``name`` aliased to ``label``, excluding the 20% holdout set."""
    return (
        read_corpus(spark, data_dir, "labels")
        .where(~in_fold(5, 0))
        .select("doc_id", col(name).alias("label"))
    )


def build_packing_plan(
    docs: DataFrame, limits: packing.SequenceLimits = packing.SequenceLimits()
) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum instead of its token ids."""
    chunks_df = packing.chunk_documents(
        docs, load_default_tokenizer(), END_OF_DOCUMENT, limits.tokens, with_ids=False
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    ]
    return packing.pack(chunks_df, ["doc_id", "start"], limits).select(*columns)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at a cosine similarity of at least 0.95."""
    return embedding_dedup.near_duplicate_groups(
        read_corpus(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    features_df = materialize(
        quality.add_text_statistics(
            read_corpus(spark, data_dir, "documents"), keep=["doc_id"]
        ),
        "statistics",
    )
    model = quality.fit(features_df, read_training_labels(spark, data_dir, "quality"))
    return _with_prediction(
        quality.score(features_df, model, keep=["doc_id"]), GOOD_FROM
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return build_packing_plan(read_corpus(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list the labelled examples that support each score."""
    docs = read_corpus(spark, data_dir, "documents")
    model = toxicity.fit(docs, read_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(toxicity.score(docs, model, keep=["doc_id"]), TOXIC_FROM)


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    return exact_dedup.duplicate_groups(read_corpus(spark, data_dir, "documents"))


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.similar_groups(
        read_corpus(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded text."""
    round_trip_df = bpe.round_trip(
        read_corpus(spark, data_dir, "documents"),
        load_default_tokenizer(),
        keep=["doc_id"],
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on two thirds of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    predictions_df = language.identify(
        docs, language.fit(docs.where(~is_held_out)), keep=["doc_id"]
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Pages are unlabelled, so spam pattern density serves as a heuristic label."""
    is_spam = regexp_count("html", lit(SPAM_SIGNS)) * SPAM_SPACING > length("html")
    verdicts_df = url_filter.judge(
        read_corpus(spark, data_dir, "pages"), is_spam, URL_RULES
    )
    return verdicts_df.select("page_id", *url_filter.RESULT_COLUMNS)


@lru_cache(maxsize=2)
def _load_tokenizer(path: str) -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file(path)


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        predicted,
        *scored_df.columns[2:]
    )
