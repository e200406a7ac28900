"""Byte-level BPE encoding and decoding, compatible with the tokenizers library.

A regex pre-tokenizes the text into pieces. The bytes of each piece form a doubly linked list of symbols, and
a priority queue holds candidate merges of adjacent symbols, ordered by rank and then by position. Stale
entries are skipped, so a piece of n bytes takes O(n log n) time, even when it is very long.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfload.llm.corpus import to_utf8_bytes, from_internal_schema, to_internal_schema
from shelfload.llm.tasks import with_batch_udf_columns

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace character classes.
PIECE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Maximum entry count and piece length for each Python worker's token cache: about 50 MB.
MAX_REMEMBERED = 340_000
MAX_REMEMBERED_LENGTH = 32

# Id pairs and (rank, position) pairs are packed into one integer, which hashes and compares faster than a tuple.
HALF = 32
LOW_HALF = (1 << HALF) - 1
GONE = -1


@cache
def _code_points_by_class() -> dict[str, list[int]]:
    """Return each character class's code points from tokenizers, whose Unicode version may differ from Python's."""
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    class_filters = {
        name: tokenizers.normalizers.Replace(tokenizers.Regex(f"[^{pattern}]"), "")
        for name, pattern in CLASSES.items()
    }
    return {
        name: list(map(ord, class_filter.normalize_str(all_chars)))
        for name, class_filter in class_filters.items()
    }


def _build_pretokenizer_pattern(max_code_point: int) -> re.Pattern:
    """Compile the pre-tokenizer regex for texts with no code point above ``max_code_point``."""

    def format_ranges(code_points: Iterable[int]) -> Iterator[str]:
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0]):
            consecutive = [cp for _, cp in run]
            yield f"\\U{consecutive[0]:08x}-\\U{consecutive[-1]:08x}"

    char_classes = {
        name: [cp for cp in code_points if cp <= max_code_point]
        for name, code_points in _code_points_by_class().items()
    }
    return re.compile(
        PIECE.format_map(
            {
                name: "".join(format_ranges(code_points))
                for name, code_points in char_classes.items()
            }
        )
    )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points from 256 up to the bytes they escape. Visible Latin-1 bytes are stored unescaped."""
    escaped_bytes = [
        value
        for value in range(256)
        if not chr(value).isprintable() or value == ord(" ")
    ]
    return {256 + index: value for index, value in enumerate(escaped_bytes)}


def _validate_byte_level_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in description["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, prefixes, suffixes or dropout is supported"
        )


class _BpeMergeCache(dict):
    """Cache from a piece of text to its token ids, packed as 32-bit integers and computed on a cache miss."""

    def __init__(self, byte_ids: list[int], merges: list[tuple[int, int, int]]) -> None:
        self._byte_ids = byte_ids
        self._ranks = {
            left << HALF | right: rank << HALF
            for rank, (left, right, _) in enumerate(merges, 1)
        }
        self._merges = [None, *merges]

    def __missing__(self, piece: str) -> bytes:
        ids = array(
            "i", self._merge([self._byte_ids[value] for value in piece.encode()])
        ).tobytes()
        if len(piece) <= MAX_REMEMBERED_LENGTH:
            if len(self) >= MAX_REMEMBERED:
                # Frequent pieces tend to be cached first, so evict the newest half.
                for _ in range(MAX_REMEMBERED // 2):
                    self.popitem()
            self[piece] = ids
        return ids

    def _merge(self, symbols: list[int]) -> list[int]:
        get_rank = self._ranks.get
        merges = self._merges
        n = len(symbols)
        queue = [
            rank | pos
            for pos, (a, b) in enumerate(pairwise(symbols))
            if (rank := get_rank(a << HALF | b))
        ]
        heapify(queue)
        # A single sentinel, which never merges, marks both ends of the linked list.
        symbols.append(GONE)
        next_links = list(range(1, n + 2))
        prev_links = list(range(-1, n))
        while queue:
            entry = heappop(queue)
            pos = entry & LOW_HALF
            left, right, merged = merges[entry >> HALF]
            if symbols[pos] != left or symbols[right_pos := next_links[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, GONE
            prev_pos = prev_links[pos]
            next_pos = next_links[pos] = next_links[right_pos]
            prev_links[next_pos] = pos
            if rank := get_rank(symbols[prev_pos] << HALF | merged):
                heappush(queue, rank | prev_pos)
            if rank := get_rank(merged << HALF | symbols[next_pos]):
                heappush(queue, rank | pos)
        return [symbol for symbol in symbols if symbol != GONE]


class BytePairCodec:
    """A byte-level BPE encoder and decoder, loaded from a JSON file in the tokenizers library format.

    ``path`` is local to the driver. It defaults to byte_bpe_50k.json in the directory set by the
    TOKENIZER_DIR environment variable. Truncation, padding and post-processing are not applied.
    """

    def __init__(self, path: str | None = None) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            description = json.load(file)
        _validate_byte_level_config(description)
        vocab = description["model"]["vocab"]
        unicode_to_byte = _unicode_to_byte_map()
        id_to_bytes = {
            token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        byte_to_id = {
            token_bytes[0]: token_id
            for token_id, token_bytes in id_to_bytes.items()
            if len(token_bytes) == 1
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in description["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merger = _BpeMergeCache(
            [byte_to_id[value] for value in range(256)], merges
        )

        self._added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        # Python's re uses character class lookup tables only below U+10000, so the BMP-only pattern is several times faster.
        self._basic_pieces = _build_pretokenizer_pattern(0xFFFF)
        self._all_pieces = _build_pretokenizer_pattern(sys.maxunicode)

    def _encode(self, text: str) -> bytes:
        pattern = (
            self._basic_pieces
            if len(text.encode("utf-16-le")) == 2 * len(text)
            else self._all_pieces
        )
        encode_piece = self._merger.__getitem__
        return b"".join(
            (
                array("i", [self._added[part]])
                if index % 2
                else b"".join(map(encode_piece, pattern.findall(part)))
            )
            for index, part in enumerate(self._around_added.split(text))
        )

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        packed = [
            self._encode(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        offsets = pa.array(
            accumulate((len(ids) // 4 for ids in packed), initial=0), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        ids = token_ids.flatten().fill_null(GONE).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.append(
            0, np.cumsum(token_ids.value_lengths().fill_null(0))
        ).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each document's text into a ``token_ids`` column, without a shuffle.

    An added token that appears in the text, such as ``<|endoftext|>``, is encoded as that token; none is
    inserted automatically. Null or empty text produces no tokens, and invalid UTF-8 is read as U+FFFD.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    result_schema = "token_ids array<int>"
    encoded = with_batch_udf_columns(
        to_internal_schema(docs),
        lambda texts: [broadcast_codec.value.encode(texts)],
        result_schema,
        to_utf8_bytes("text"),
    )
    return from_internal_schema(encoded, docs, "token_ids")


def decode(rows: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the ``token_ids`` of any DataFrame into a ``decoded`` text column.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    broadcast_codec = rows.sparkSession.sparkContext.broadcast(codec)
    token_ids = F.col("token_ids").cast("array<bigint>")
    return with_batch_udf_columns(
        rows.drop("decoded"),
        lambda ids: [broadcast_codec.value.decode(ids)],
        "decoded string",
        token_ids,
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single Python UDF pass, for verifying that tokenization is lossless."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.BinaryArray) -> tuple:
        token_ids = broadcast_codec.value.encode(texts)
        return token_ids, broadcast_codec.value.decode(token_ids)

    round_tripped = with_batch_udf_columns(
        to_internal_schema(docs),
        round_trip,
        "token_ids array<int>, decoded string",
        to_utf8_bytes("text"),
    )
    return from_internal_schema(round_tripped, docs, "token_ids", "decoded")
