"""Tests that packing preserves every token, respects the token, segment and loss limits, and needs little padding."""

import random
import struct
import zlib
from collections import defaultdict

import numpy as np

from clickloom.llm import packing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

EXAMPLE_SCHEMA = "id bigint, length bigint, loss_tokens bigint"


def collect_sequences(packed_rows):
    """Group rows by sequence in offset order, asserting that the offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_documents_can_be_rebuilt_from_assembled_sequences(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 127,
        " a" * 128,
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(200)),
    ]
    chunks = packing.chunk_documents(
        with_conflicting_columns(documents(spark, texts), "start"), tokenizer, 1, 128
    )
    packed = packing.pack(
        chunks,
        ["doc_id", "start"],
        packing.SequenceLimits(128, 16, 128),
        shard_size=500,
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }

    rebuilt = defaultdict(list)
    for chunk in packed.orderBy("start").collect():
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        assert chunk.start == len(rebuilt[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        rebuilt[chunk.doc_id] += ids
    assert rebuilt == {
        doc_id: [*library_tokenizer.encode(text or "").ids, 1]
        for doc_id, text in enumerate(texts)
    }
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) == 128 and sum(lengths) == sum(
        map(len, rebuilt.values())
    ) > 0.99 * 128 * len(lengths)


def test_instruction_examples_respect_limits_regardless_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 300) for _ in range(900)]
    examples = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [(n, length, rng.randint(0, length)) for n, length in enumerate(lengths)],
    )
    limits = packing.SequenceLimits(tokens=1000, segments=7, loss_tokens=500)
    packed, repacked = (
        packing.pack(examples.repartition(n), ["id"], limits, shard_size=450).collect()
        for n in (2, 5)
    )
    assert to_multiset(packed) == to_multiset(repacked) and len(packed) == 900
    sequences = collect_sequences(packed).values()
    loads = np.array(
        [
            np.sum([(row.length, 1, row.loss_tokens) for row in rows], axis=0)
            for rows in sequences
        ]
    )
    assert (loads <= (1000, 7, 500)).all()
    assert len(loads) <= 1.2 * (loads.sum(axis=0) / (1000, 7, 500)).max()


def test_assembled_loss_masks_align_with_token_ids(spark):
    rows = [(1, 2, 1, [7, 8], [False, True]), (2, 3, 2, [4, 5, 6], [False, True, True])]
    examples = create_df(
        spark, f"{EXAMPLE_SCHEMA}, ids array<int>, loss_mask array<boolean>", rows
    )
    sequences = packing.assemble_sequences(
        packing.pack(examples, ["id"]), ["ids", "loss_mask"]
    )
    assert sequences.collect() == [
        (0, [3, 2], [4, 5, 6, 7, 8], [False, True, True, False, True])
    ]


def test_loss_mask_excludes_prompts_and_loss_limit_separates_examples(
    spark, tokenizer, library_tokenizer
):
    # Synthetic prompts and responses.
    rows = [
        (0, "Say a.", " a" * 9),
        (1, "Say b.", " b" * 9),
        (2, None, " c c"),
        (3, "Hush.", None),
        (4, "", ""),
    ]
    pairs = create_df(
        spark,
        "id bigint, prompt string, response string",
        [*rows, (5, "Go on.", " d" * 50_000)],
    )
    examples = packing.build_instruction_examples(
        with_conflicting_columns(pairs, "ids", "prompt_ids", "length"), tokenizer, 1
    )
    *packed_rows, oversized_row = (
        packing.pack(examples, ["id"], packing.SequenceLimits(64, 8, 15))
        .orderBy("id")
        .collect()
    )
    for row, (_, *texts) in zip(packed_rows, rows, strict=True):
        prompt, response = (library_tokenizer.encode(text or "").ids for text in texts)
        assert row.ids == [*prompt, *response, 1] and row.prompt_ids == "mine"
        assert row.loss_mask == [
            position >= max(len(prompt), 1) for position in range(row.length)
        ]
        assert row.loss_tokens == sum(row.loss_mask)
    assert (
        len(collect_sequences(packed_rows)) == 2
        and packed_rows[0].sequence_id != packed_rows[1].sequence_id
    )
    assert oversized_row.sequence_id is None


def test_heavily_duplicated_example_is_spread_across_shards(spark, split_hot_keys):
    packed = packing.pack(
        create_df(spark, EXAMPLE_SCHEMA, [(1, 2048, 1)] * 600), ["id"], shard_size=200
    ).collect()
    assert len(collect_sequences(packed)) == 600 and {
        row.sequence_id % 3 for row in packed
    } == {0, 1, 2}


def test_pack_bins_pairs_examples_with_complementary_demands():
    demands = np.array([(6, 1, 1), (6, 1, 1), (4, 1, 4), (4, 1, 4)])
    bins, _ = packing.pack_bins(demands, np.array([10, 4, 5]))
    assert sorted(bins[:2]) == sorted(bins[2:]) == [0, 1]


def test_returns_all_rows_and_leaves_only_invalid_or_oversized_examples_unassigned(
    spark,
):
    rows = [
        (1, 4, 2),
        (1, 4, 2),
        (None, 0, 0),
        (2, None, 0),
        (3, 11, 0),
        (4, 8, 6),
        (5, -1, 0),
        (6, 3, None),
    ]
    examples = with_conflicting_columns(
        create_df(spark, EXAMPLE_SCHEMA, rows), "Offset", "shard", "draw", "example"
    )
    packed = packing.pack(examples, ["id"], packing.SequenceLimits(10, 4, 5))
    assert packed.columns == [
        *(name for name in examples.columns if name != "Offset"),
        "sequence_id",
        "offset",
    ]
    assignments = [(row.id, row.sequence_id, row.shard) for row in packed.collect()]
    assert to_multiset(assignments) == to_multiset(
        [(n, 0 if n in (1, None) else None, "mine") for n, _, _ in rows]
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    chunks = packing.chunk_documents(documents(spark, []), tokenizer, 1)
    assert (
        packing.assemble_sequences(packing.pack(chunks, ["doc_id", "start"])).collect()
        == []
    )
