"""Tests that BPE encoding matches the tokenizers library and that decoding restores the text."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import bpe
from clickloom.llm.bpe_automaton import TokenAutomaton
from clickloom.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

FRAGMENTS = [
    *(
        "a",
        "aa",
        "the",
        "é",
        "中",
        "😀",
        "́",
        "\U00010d4a",
        "1",
        "0",
        "²",
        "=",
        "-",
        "!",
        "\0",
    ),
    *(" ", "  ", "\n", "\xa0", "　", "\x1c", "\x85", "᠎"),
    *("'", "s", "'s", "'ll", "'re", "'S", "<|endoftext|>", "<|", "endoftext|>"),
]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=40,
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == [
        encoding.ids for encoding in library_tokenizer.encode_batch(texts)
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(8))
def test_automaton_applies_random_merges_in_order(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([*b"aaabb", *range(256, len(vocab))], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(word):
        tokens = "".join(map(chr, word))
        for left, right, token in merges:
            tokens = tokens.replace(chr(left) + chr(right), chr(token))
        return list(map(ord, tokens))

    words = [
        bytes(rng.choices(b"aab", k=rng.randint(1, 40))) for _ in range(300)
    ] + vocab[256:]
    encoded = TokenAutomaton(vocab, merges).encode(Ragged.of_texts(pa.array(words)))
    assert [row.tolist() for row in encoded] == list(map(apply_merges, words))


def test_round_trip_preserves_edge_case_and_duplicate_texts(
    spark, tokenizer, library_tokenizer
):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(random.Random(0), 300, "fr")] * 2]
    docs = with_conflicting_columns(documents(spark, texts), "IDS", "decoded", "_0")
    two_step_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    round_trip_df = bpe.round_trip(docs, tokenizer)
    assert (
        two_step_df.columns
        == round_trip_df.columns
        == ["doc_id", "text", "_0", "odd.`name", "ids", "decoded"]
    )
    expected = {
        doc_id: (
            doc_id,
            text,
            "mine",
            "mine",
            library_tokenizer.encode(text or "").ids,
            text or "",
        )
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(two_step_df) == collect_by_id(round_trip_df) == expected
    assert bpe.round_trip(documents(spark, []), tokenizer).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, library_tokenizer
):
    partial_char_ids = library_tokenizer.encode("😀").ids[:1]
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, [64, None, 10**6, -1, 65]), (2, partial_char_ids)],
    )
    assert dict(bpe.decode(ids_df, tokenizer, keep=["n"]).collect()) == {
        0: "",
        1: "ab",
        2: "�",
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
