"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH band keys for a slice of texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.llm.text_batches import (
    distinct,
    hash_words,
    split_words,
    iter_text_slices,
)

SIGNATURE_SLOTS = 160

# Maximum probability that two sets exactly at the similarity threshold share no band.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# The increment and the two multipliers of the SplitMix64 generator.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

EMPTY_SLOT = np.iinfo(np.uint64).max


def with_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield consecutive batch slices, each with the `shingle_sets` of its `text` column."""
    for batch in filter(len, batches):
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            yield batch.slice(offset, len(texts)), shingle_sets(texts, width)
            offset += len(texts)


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of the `width`-word shingles of each ASCII-lowercased text.

    A text with fewer than `width` words forms a single shingle, and a text without words has none.
    """
    vocabulary, word_ids, counts = split_words(pc.ascii_lower(texts))
    # Zero-pad each text to complete short shingles and keep them from crossing text boundaries.
    padded = np.zeros(len(word_ids) + width * (len(texts) + 1), np.uint64)
    positions = np.arange(len(word_ids)) + width * np.repeat(
        np.arange(len(texts)), counts
    )
    padded[positions] = hash_words(vocabulary)[word_ids]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes *= GAMMA
        hashes += padded[offset : offset + len(hashes)]
    starts = np.cumsum(counts + width) - counts - width
    stops = starts + np.maximum(counts - width + 1, np.minimum(counts, 1))
    return [distinct(hashes[start:stop]) for start, stop in zip(starts, stops)]


def compute_signatures(
    sets: list[np.ndarray], slots: int = SIGNATURE_SLOTS
) -> np.ndarray:
    """Compute a SuperMinHash signature of `slots` values for each set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element seeds a Fisher-Yates permutation of the slots and generates `rank + fraction` for
    the slot at each rank; each slot keeps its minimum. An element uses each rank once, so slots are
    negatively correlated, giving lower variance than plain MinHash. Ranks are processed in order,
    so a set stops early once all its slots are filled: no later rank can produce a smaller value.
    """
    signatures = np.full((len(sets), slots), EMPTY_SLOT)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    states = _mix64(np.concatenate(sets))
    # Share one identity permutation until rank 0 has completed the signatures of all large sets.
    perms, offsets = np.arange(slots, dtype=np.min_scalar_type(slots)), np.zeros_like(
        set_ids
    )
    active_sets = np.arange(len(sets))
    for rank in range(slots):
        states += GAMMA
        random_bits = _mix64(states)
        swaps = rank + ((random_bits >> 32) * (slots - rank) >> 32).astype(np.int64)
        candidates = (random_bits & 0xFFFFFFFF) | (rank << 32)
        np.minimum.at(
            signatures.ravel(), set_ids * slots + perms[offsets + swaps], candidates
        )

        active_sets = active_sets[signatures[active_sets].max(axis=1) == EMPTY_SLOT]
        is_active = np.isin(set_ids, active_sets, kind="table")
        if not is_active.any():
            break
        set_ids, states, offsets, swaps = (
            x[is_active] for x in (set_ids, states, offsets, swaps)
        )
        if rank == 0:
            perms, offsets = (
                np.tile(perms, len(set_ids)),
                np.arange(len(set_ids)) * slots,
            )
        perms[offsets + swaps] = perms[offsets + rank]
    return signatures


def choose_band_width(threshold: float) -> int:
    """Return the largest band width that satisfies `MAX_FALSE_NEGATIVE_RATE`, or 1 if none does."""
    valid_widths = (
        width
        for width in range(1, SIGNATURE_SLOTS + 1)
        if (1 - threshold**width) ** (SIGNATURE_SLOTS // width)
        <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return a signed key per signature and band, hashing the band index and its `width` slots."""
    n_bands = signatures.shape[1] // width
    keys = _mix64(np.arange(n_bands, dtype=np.uint64))
    for offset in range(width):
        keys = _mix64(keys + signatures[:, offset : n_bands * width : width])
    return keys.view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
