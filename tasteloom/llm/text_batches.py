"""Cutting Arrow batches of texts into slices and words inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tasteloom.functions.arrays import list_parent_indices

SLICE_BYTES = 2**20
ROW_BYTES = 64


def iter_text_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Consecutive slices of whole texts, small enough for their work arrays. Null becomes empty."""
    texts = texts.cast(pa.string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[start:stop]


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The distinct words, the index among them of each word in turn, and each text's word count."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    counts = np.bincount(list_parent_indices(lists)[filled], minlength=len(texts))
    return encoded.dictionary, encoded.indices.to_numpy()[filled], counts


def hash_words(words: pa.StringArray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh3_64_intdigest(word, seed) for word in encoded)
    return np.fromiter(hashes, np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; several times quicker than `np.unique` for one text's words."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
