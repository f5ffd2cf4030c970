"""Byte-level BPE encoding and decoding of a corpus using a tokenization automaton.

The merges are compiled once into lookup tables that are sent to every task. Table size depends only on the
vocabulary. Neither encoding nor decoding requires a shuffle.
"""

import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.batches import add_computed_columns, bounded_slices
from clickloom.llm.bpe_automaton import TokenAutomaton
from clickloom.llm.bpe_words import word_offsets
from clickloom.llm.ragged import Ragged

# Each distinct word in a slice is encoded only once, so slices are larger here than for other operators. The
# automaton allocates several numbers per byte, so it processes those words in smaller slices.
ENCODING_SLICE_SIZE = 4 << 20
WORD_SLICE_SIZE = 1 << 18

# Bytes that represent themselves in vocabulary files. The rest map, in order, to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Tokenizer:
    """A compiled BPE tokenizer. ``labels[id]`` holds the bytes of each token."""

    def __init__(
        self,
        labels: Sequence[bytes],
        merges: Sequence[tuple[int, int, int]],
        special_ids: Sequence[int],
    ):
        self.automaton = TokenAutomaton(labels, merges)
        self.labels = pa.array(labels, pa.large_binary())
        self.special_tokens = {labels[token_id]: token_id for token_id in special_ids}

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load and compile a ``tokenizers`` JSON file. Raises ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        unprintable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(unprintable, start=256))
        vocab = config["model"]["vocab"]
        special = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        labels = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocab.items()
            if i not in special
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        _validate_merge_order(labels, merges)
        labels |= special
        return cls(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
            merges,
            list(special),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        text_bytes = Ragged.of_texts(texts)
        word_starts = word_offsets(text_bytes, self.special_tokens)
        words = Ragged(text_bytes.values, word_starts).to_binary().dictionary_encode()
        encodings = self._encode_words(words.dictionary)
        encoding_indices = words.indices.to_numpy()
        for token_bytes, token_id in self.special_tokens.items():
            if (word_index := words.dictionary.index(token_bytes).as_py()) >= 0:
                encoding_indices = np.where(
                    encoding_indices == word_index, len(encodings), encoding_indices
                )
                encodings = pa.concat_arrays(
                    [encodings, pa.array([[token_id]], encodings.type)]
                )
        ids = encodings.take(encoding_indices)
        return Ragged(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_starts, text_bytes.offsets)],
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Concatenate each row's token bytes and decode them as UTF-8."""
        is_known = (ids.values >= 0) & (ids.values < len(self.labels))
        ids = ids if is_known.all() else ids.where(is_known)
        token_bytes = Ragged.of_texts(
            self.labels.take(ids.values.astype(np.int32, copy=False))
        )
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batches = bounded_slices(Ragged.of_texts(words).lengths, WORD_SLICE_SIZE)
        encodings = [
            self.automaton.encode(Ragged.of_texts(words[batch])).to_lists()
            for batch in batches
        ]
        return pa.chunked_array(encodings, pa.list_(pa.int32())).combine_chunks()


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each full text and return the token ``ids`` alongside the columns in ``keep`` (default: all).

    Null and empty texts yield an empty list. Special tokens that appear in a text map to their ids; none are
    inserted. Every row is encoded, including duplicates, and an existing ``ids`` column is replaced.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer.encode(texts).to_lists()]

    return add_computed_columns(
        docs, text_col, encode_batch, "ids array<int>", keep, ENCODING_SLICE_SIZE
    )


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing any existing one.

    A null list yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return add_computed_columns(
        df,
        ids_col,
        lambda ids: [tokenizer.decode(Ragged.of_lists(ids))],
        "decoded string",
        keep,
    )


def round_trip(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one step to avoid serializing the ids to the JVM and back."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids.to_lists(), tokenizer.decode(ids)]

    return add_computed_columns(
        docs,
        text_col,
        round_trip_batch,
        "ids array<int>, decoded string",
        keep,
        ENCODING_SLICE_SIZE,
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or further options is supported"
        )


def _validate_merge_order(
    labels: dict[int, bytes], merges: Sequence[tuple[int, int, int]]
) -> None:
    defined_ids = {token_id for token_id, label in labels.items() if len(label) == 1}
    if len(defined_ids) != 256:
        raise ValueError("the vocabulary must hold all 256 bytes")
    for left, right, merged in merges:
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise ValueError(
                f"token {merged} must be merged once, from tokens that exist by then"
            )
        defined_ids.add(merged)
