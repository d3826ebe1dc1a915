"""A small convolutional text classifier (Kim, 2014) over hashed words, in NumPy.

A word's vector is the sum of a few rows of an embedding table, found by the hashes of the word and
of its first letters, so that unseen inflections of a known word still count. Filters of several
widths slide over the whole text, each keeps its few highest responses (k-max pooling), and a
logistic unit weighs those.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.llm.text_batches import (
    distinct,
    hash_words,
    split_words,
    iter_text_slices,
)

DIMENSIONS = 12
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_LENGTHS = (4, 6)
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

# Keeping more than one response tells a stray ambiguous word from a run of insults.
POOL_TOP_K = 3
WINDOWS_PER_BLOCK = 2**14

# Only some hashes get a row, and all others the zero vector: given rows for rare words, the network
# learns its training texts by heart. Rows go to the commonest words, and to the few of each
# positive text that are most tied to the label, if that tie has the given log-likelihood ratio.
COMMON_VOCAB_SIZE = 2**12
MIN_COMMON_DOC_FREQ = 100
DISCRIMINATIVE_VOCAB_SIZE = 2**16
DISCRIMINATIVE_TERMS_PER_TEXT = 3
MIN_EVIDENCE = 6.0

STEPS = 400
BATCH_SIZE = 32
LEARNING_RATE = 0.3
WORD_DROPOUT = 0.1
WEIGHT_DECAY = 1e-3


class Network(NamedTuple):
    """The weights, under 5 MB. Row i + 1 of `table` belongs to `hashes[i]`, and row 0 is zero."""

    hashes: np.ndarray
    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def to_bytes(self) -> bytes:
        np.savez(stored := io.BytesIO(), **self._asdict())
        return stored.getvalue()

    @staticmethod
    def from_bytes(stored: bytes) -> "Network":
        return Network(**np.load(io.BytesIO(stored)))


def predict(network: Network, texts: pa.Array) -> np.ndarray:
    """The chance of label 1 for each whole text. Null counts as empty."""
    chances = [np.empty(0)]
    for rows in _lookup_embedding_indices(network.hashes, texts):
        chances.append(
            _classifier_head(
                network, _k_max_pool(network, *_concat_with_padding(rows))
            )[1]
        )
    return np.concatenate(chances)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit by gradient descent on batches that hold both labels equally often.

    Unless both labels occur there is nothing to tell apart, and every text gets a low chance.
    """
    random = np.random.default_rng(seed)
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, classes)):
        return _init_network(np.empty(0, np.uint64), np.empty(0), random)
    network = _init_network(*_select_vocabulary(texts, labels), random)
    rows = [
        text
        for part in _lookup_embedding_indices(network.hashes, texts)
        for text in part
    ]
    for step in range(STEPS):
        chosen = np.concatenate(
            [random.choice(side, BATCH_SIZE // 2) for side in classes]
        )
        words, starts = _concat_with_padding([rows[index] for index in chosen])
        words[random.random(words.shape) < WORD_DROPOUT] = 0
        _sgd_step(
            network, words, starts, labels[chosen], LEARNING_RATE * (1 - step / STEPS)
        )
    return network


def _hash_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Per slice: the hashes of each distinct word, and each text as indices into those."""
    for part in filter(len, iter_text_slices(texts)):
        plain = pc.replace_substring_regex(pc.utf8_lower(part), r"[^\pL\pM\pN ]+", " ")
        words, codes, counts = split_words(plain)
        hashes = [hash_words(words)]
        for letters in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(words, 0, letters).dictionary_encode()
            hashes.append(
                hash_words(stems.dictionary, seed=letters)[stems.indices.to_numpy()]
            )
        yield np.column_stack(hashes), np.split(codes, np.cumsum(counts)[:-1])


def _lookup_embedding_indices(
    known: np.ndarray, texts: pa.Array
) -> Iterator[list[np.ndarray]]:
    """Per slice: for each text, the table rows of each of its words."""
    for hashes, coded in _hash_texts(texts):
        after = np.searchsorted(known, hashes, side="right").astype(np.int32)
        rows = np.where(np.insert(known, 0, 0)[after] == hashes, after, 0)
        yield [rows.take(codes, axis=0) for codes in coded]


def _select_vocabulary(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes that get a row, and by how much each raises the log odds of label 1.

    A word counts once per text, and a stem once for each of the text's words that have it.
    """
    positive = texts.filter(labels == 1)
    hashes = distinct(
        np.concatenate([distinct(some.ravel()) for some, _ in _hash_texts(texts)])
    )
    in_positive = _document_frequencies(hashes, positive)
    in_all = in_positive + _document_frequencies(hashes, texts.filter(labels == 0))

    share = (in_positive.sum() + 1) / (in_all.sum() + 2)
    odds = (
        (in_positive + share) / (in_all - in_positive + 1 - share) * (1 - share) / share
    )
    evidence = (odds > 1) * sum(
        seen * np.log(seen.clip(1) / (in_all.clip(1) * expected))
        for seen, expected in ((in_positive, share), (in_all - in_positive, 1 - share))
    )

    def strongest(
        among: np.ndarray, strength: np.ndarray, count: int, least: float
    ) -> np.ndarray:
        among = among[strength[among] >= least]
        return among[np.argsort(-strength[among], kind="stable")[:count]]

    named = [
        strongest(
            distinct(rows.ravel()) - 1,
            evidence,
            DISCRIMINATIVE_TERMS_PER_TEXT,
            MIN_EVIDENCE,
        )
        for part in _lookup_embedding_indices(hashes, positive)
        for rows in part
    ]
    telling = strongest(
        distinct(np.concatenate(named)),
        evidence,
        DISCRIMINATIVE_VOCAB_SIZE,
        MIN_EVIDENCE,
    )
    common = strongest(
        np.arange(len(hashes)), in_all, COMMON_VOCAB_SIZE, MIN_COMMON_DOC_FREQ
    )
    chosen = np.union1d(telling, common)
    return hashes[chosen], np.log(odds[chosen])


def _document_frequencies(known: np.ndarray, texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(known), np.int32)
    for hashes, coded in _hash_texts(texts):
        holders = np.bincount(
            np.concatenate([*map(distinct, coded)]), minlength=len(hashes)
        )
        np.add.at(
            counts, np.searchsorted(known, hashes), holders[:, None].astype(np.int32)
        )
    return counts


def _init_network(
    hashes: np.ndarray, log_odds: np.ndarray, random: np.random.Generator
) -> Network:
    """Small random weights, but for one dimension that starts as each word's log odds."""
    count = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
    table = random.normal(0, 0.1, (len(hashes) + 1, DIMENSIONS))
    table[1:, 0] = log_odds / 4
    table[0] = 0
    filters = (
        random.normal(0, 0.2, (MAX_KERNEL_WIDTH, count, DIMENSIONS)) * _filter_mask()
    )
    filters[0, :, 0] = 0.5
    output = np.full((POOL_TOP_K, count), 0.2 / POOL_TOP_K)
    weights = (table, filters, np.zeros(count), output, np.array([-3.0]))
    return Network(hashes, *(array.astype(np.float32) for array in weights))


def _filter_mask() -> np.ndarray:
    """Which offsets each filter reads: a narrow filter is a wide one that ends in zeros."""
    return (
        np.arange(MAX_KERNEL_WIDTH)[:, None]
        < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    )[:, :, None]


def _concat_with_padding(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end, between gaps that no filter can bridge, and each one's first window."""
    gap = np.zeros((MAX_KERNEL_WIDTH, 1 + len(STEM_LENGTHS)), np.int32)
    words = np.concatenate([part for text in texts for part in (gap, text)] + [gap[1:]])
    return words, np.cumsum([0] + [MAX_KERNEL_WIDTH + len(text) for text in texts[:-1]])


def _convolve(network: Network, words: np.ndarray) -> np.ndarray:
    """Every filter's response (rows) to every window of words (columns)."""
    vectors = sum(network.table.take(rows, axis=0) for rows in words.T)
    windows = len(words) - MAX_KERNEL_WIDTH + 1
    responses = network.filters[0] @ vectors[:windows].T
    for offset in range(1, MAX_KERNEL_WIDTH):
        responses += network.filters[offset] @ vectors[offset : offset + windows].T
    return responses


def _k_max_pool(network: Network, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's highest responses, ascending, found block by block however long the text is."""
    highest = np.full(
        (len(starts), len(network.filter_bias), POOL_TOP_K), -np.inf, np.float32
    )
    for first in range(0, len(words) - MAX_KERNEL_WIDTH + 1, WINDOWS_PER_BLOCK):
        responses = _convolve(
            network, words[first : first + WINDOWS_PER_BLOCK + MAX_KERNEL_WIDTH - 1]
        )
        begun, stop = starts.searchsorted([first + 1, first + WINDOWS_PER_BLOCK])
        for text, part in enumerate(
            np.split(responses, starts[begun:stop] - first, 1), begun - 1
        ):
            highest[text] = np.partition(np.hstack([highest[text], part]), -POOL_TOP_K)[
                :, -POOL_TOP_K:
            ]
    return np.sort(highest).transpose(0, 2, 1).astype(np.float64)


def _classifier_head(
    network: Network, highest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(highest + network.filter_bias, 0)
    logits = (features * network.output).sum(axis=(1, 2)) + network.output_bias
    return features, (1 + np.tanh(logits / 2)) / 2


def _sgd_step(
    network: Network,
    words: np.ndarray,
    starts: np.ndarray,
    labels: np.ndarray,
    rate: float,
) -> None:
    """One step on the log loss, in place. Only each filter's best windows have a gradient."""
    responses = _convolve(network, words)
    per_text = np.split(responses, starts[1:], axis=1)
    best = np.array(
        [np.argpartition(part, -POOL_TOP_K)[:, -POOL_TOP_K:].T for part in per_text]
    )
    best = best + starts[:, None, None]
    filters = np.arange(len(responses))
    best = np.take_along_axis(best, responses[filters, best].argsort(axis=1), axis=1)
    features, chances = _classifier_head(network, responses[filters, best])

    errors = ((chances - labels) / len(labels)).astype(np.float32)
    blame = errors[:, None, None] * network.output * (features > 0)
    rows = words[best + np.arange(MAX_KERNEL_WIDTH)[:, None, None, None]]
    filter_slope = (
        np.einsum("tpf,otpfd->ofd", blame, network.table[rows].sum(axis=-2))
        * _filter_mask()
    )
    word_slope = np.einsum("tpf,ofd->otpfd", blame, network.filters)

    np.subtract.at(network.table, rows, rate * word_slope[..., None, :])
    network.table[0] = 0
    network.filters[:] -= rate * (filter_slope + WEIGHT_DECAY * network.filters)
    network.filter_bias[:] -= rate * blame.sum(axis=(0, 1))
    network.output[:] -= rate * (
        np.tensordot(errors, features, 1) + WEIGHT_DECAY * network.output
    )
    network.output_bias[:] -= rate * errors.sum()
