"""Tests for the predefined corpus queries and the pipeline, using the sample tables and edge-case rows."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickloom.llm import queries
from clickloom.sources.tables import table_path
from clickloom.workspace import materialize
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tests.support import create_arrow_table, to_multiset, create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(table_path(data_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize("name", ["exact_duplicates", "similar_documents"])
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        result = getattr(queries, name)(spark, data_dir)
        assert (result.columns, to_multiset(result)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


@pytest.mark.parametrize(
    "query, table, label, prediction, fold, accuracy",
    [
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0), 0.95),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.92),
        (queries.document_languages, "documents", "lang", "lang_pred", (3, 1), 0.98),
    ],
)
def test_held_out_accuracy(
    spark, data_dir, query, table, label, prediction, fold, accuracy
):
    rows = collect_by_id(query(spark, data_dir))
    true_labels = read_column_by_id(data_dir, table, label)
    assert rows.keys() == read_column_by_id(data_dir, "documents", "lang").keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1])
        for doc_id, row in rows.items()
    )
    assert (
        np.mean(
            [
                rows[doc_id][prediction] == value
                for doc_id, value in true_labels.items()
                if rows[doc_id].held_out
            ]
        )
        >= accuracy
    )


def test_token_digests_match_tokenizers_library(spark, data_dir, library_tokenizer):
    def build_expected_row(doc_id, text):
        ids = library_tokenizer.encode(text).ids
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    expected = [
        build_expected_row(*document)
        for document in read_column_by_id(data_dir, "documents", "text").items()
    ]
    assert to_multiset(queries.token_round_trip(spark, data_dir)) == to_multiset(
        expected
    )


def test_sample_documents_are_packed_with_little_padding(spark, data_dir):
    chunks = queries.packed_documents(spark, data_dir).collect()
    assert sum(chunk.length for chunk in chunks) > 0.99 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )


@pytest.mark.parametrize(
    "query, table",
    [(queries.embedding_duplicates, "embeddings"), (queries.url_verdicts, "pages")],
)
def test_query_returns_one_row_per_input_row(spark, data_dir, query, table):
    assert sorted(row[0] for row in query(spark, data_dir).collect()) == sorted(
        read_column_by_id(data_dir, table, 0)
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 40)
    ]
    clean_rows += [
        (80, generate_text(rng, 30_000), "en"),
        (81, generate_text(rng, 150), None),
    ]
    # "blorp" is a made-up word that stands in for a toxic term.
    toxic_rows = [
        (n, f"{generate_text(rng, 150)} blorp", "en") for n in range(100, 130)
    ]
    dropped_by_stage = {
        "language_id": [(200, None, "en"), (201, "", None), (202, "12 34", "fr")],
        "toxicity": toxic_rows,
        "exact_dedup": [
            clean_rows[0],
            (203, clean_rows[1][1].replace(" ", "\n "), "fr"),
        ],
        "near_dedup": [
            (204, f"{clean_rows[2][1]} Ering.", "en"),
            (205, clean_rows[80][1][20:], "en"),
        ],
    }
    labels = [(n, None, int(n >= 100)) for n, _, _ in clean_rows + toxic_rows]
    pq.write_table(
        create_arrow_table(LABEL_SCHEMA, labels), table_path(tmp_path, "labels")
    )

    remaining = to_multiset(
        clean_rows + [row for rows in dropped_by_stage.values() for row in rows]
    )
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, list(remaining.elements())),
        "score",
        "digest",
        "length",
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, str(tmp_path)), name)
        remaining -= to_multiset(dropped_by_stage[name])
        assert (
            filtered_df.columns,
            to_multiset(filtered_df, "doc_id", "text", "lang"),
        ) == (docs.columns, remaining), name
        docs = filtered_df
    assert {
        chunk.doc_id for chunk in pack_stage(spark, docs, str(tmp_path)).collect()
    } == {row[0] for row in clean_rows}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for table, schema in {"documents": DOCUMENT_SCHEMA, "labels": LABEL_SCHEMA}.items():
        pq.write_table(create_arrow_table(schema, []), table_path(tmp_path, table))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
