"""Compute weighted MinHash fingerprints of texts using consistent weighted sampling.

Each sample selects one (word, level) pair from a text, where the level is bounded by the word's count. Two texts
select the same pair with probability equal to their generalised Jaccard similarity: the sum of the per-word minimum
counts divided by the sum of the maximums (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
Sketching", 2010). Random values are derived from word hashes, so no shared vocabulary or shuffle is needed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.llm.tasks import SLICE_BYTES, with_batch_udf_columns
from shelfload.operators.frames import column

N_SAMPLES = 64
DIGITS_PER_SAMPLE = 8


def _murmur3_fmix32(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finaliser to 32-bit integers."""
    values = (values ^ values >> 16) * np.uint32(0x85EBCA6B)
    values = (values ^ values >> 13) * np.uint32(0xC2B2AE35)
    return values ^ values >> 16


def _hash_to_uniform(seeds: np.ndarray, salt: np.uint32) -> np.ndarray:
    """Hash salted seeds to uniform floats in the open interval (0, 1)."""
    return (
        (_murmur3_fmix32(seeds + salt) >> 9).view(np.int32).astype(np.float32)
        + np.float32(0.5)
    ) * np.float32(2.0**-23)


def _extract_weighted_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return four seeds and a count per distinct (word, count) term, and all (text, term) indices in text order."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    text_word_keys = (
        pc.list_parent_indices(token_lists).to_numpy()[is_word] * vocab_size
        + encoded.indices.to_numpy()
    )
    text_word_keys, counts = np.unique(text_word_keys, return_counts=True)
    terms, term_indices = np.unique(
        counts * vocab_size + text_word_keys % vocab_size, return_inverse=True
    )
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.cast(pa.binary()).to_pylist())
    )
    seeds = np.frombuffer(digests, "<u4").reshape(-1, 4)[terms % vocab_size]
    return (
        np.ascontiguousarray(seeds.T),
        terms // vocab_size,
        text_word_keys // vocab_size,
        term_indices,
    )


def _weighted_minhash_values(
    seeds: np.ndarray, log_weights: np.ndarray, sample_index: int
) -> np.ndarray:
    """Return each term's 64-bit value for one sample. The minimum is selected; its low half hashes (word, level)."""
    salts = _murmur3_fmix32(
        np.arange(5 * sample_index + 1, 5 * sample_index + 6, dtype=np.uint32)
    )
    # The negative log of the product of two uniform variates has a Gamma(2, 1) distribution.
    gamma_r = -np.log(
        _hash_to_uniform(seeds[0], salts[0]) * _hash_to_uniform(seeds[1], salts[1])
    )
    gamma_c = -np.log(
        _hash_to_uniform(seeds[2], salts[2]) * _hash_to_uniform(seeds[3], salts[3])
    )
    offset = _hash_to_uniform(seeds[0] ^ seeds[2], salts[4])
    level = np.floor(log_weights / gamma_r + offset)
    sort_keys = gamma_c * np.exp(gamma_r * (offset - level - 1))
    packed = np.empty((len(sort_keys), 2), "<u4")
    packed[:, 0] = _murmur3_fmix32(seeds[1] ^ level.view(np.uint32)) ^ seeds[3]
    # Positive floats sort in the same order as their bit patterns.
    packed[:, 1] = sort_keys.view(np.uint32)
    return packed.view("<u8").ravel()


def _compute_fingerprints(*columns: pa.Array, n_samples: int) -> list[list[str]]:
    texts = pa.concat_arrays(columns)
    seeds, weights, text_indices, term_indices = _extract_weighted_terms(texts)
    log_weights = np.log(weights).astype(np.float32)
    text_offsets = np.flatnonzero(np.diff(text_indices, prepend=-1))
    signatures = np.zeros((len(texts), n_samples), ">u4")
    for sample_index in range(n_samples):
        min_hashes = np.minimum.reduceat(
            _weighted_minhash_values(seeds, log_weights, sample_index).take(
                term_indices
            ),
            text_offsets,
        )
        signatures[text_indices[text_offsets], sample_index] = min_hashes.astype(
            np.uint32
        )
    return [
        [row.tobytes().hex() for row in chunk]
        for chunk in np.split(signatures, len(columns))
    ]


def add_fingerprints(
    rows: DataFrame, columns: dict[str, str] | None = None, n_samples: int = N_SAMPLES
) -> DataFrame:
    """Add a fingerprint column, with eight hex digits per sample, for each given text column.

    ``columns`` maps text columns to output column names and defaults to ``{"text": "fingerprint"}``.
    Texts are split on ASCII whitespace, A-Z is lowercased, and words are weighted by term frequency. Identical
    texts have identical fingerprints, and null or blank texts have an all-zero one. No ID column is required.
    """
    columns = columns or {"text": "fingerprint"}
    return with_batch_udf_columns(
        rows.drop(*columns.values()),
        partial(_compute_fingerprints, n_samples=n_samples),
        ", ".join(f"`{name}` string" for name in columns.values()),
        *[F.coalesce(column(name).cast("string"), F.lit("")) for name in columns],
        slice_bytes=SLICE_BYTES // len(columns),
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints.

    The standard error is at most ``0.5 / sqrt(n_samples)``. The result is null if either fingerprint is null.
    """
    samples = [
        F.regexp_extract_all(fingerprint, F.lit("." * DIGITS_PER_SAMPLE), 0)
        for fingerprint in (left, right)
    ]
    n_equal = F.size(F.array_remove(F.zip_with(*samples, lambda x, y: x == y), False))
    return n_equal * DIGITS_PER_SAMPLE / F.length(left)
