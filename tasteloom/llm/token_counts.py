"""Counting the tokens of a byte-pair model without producing them."""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tasteloom.llm.byte_level_counts import (
    SPLIT_PATTERN,
    MergeListCounter,
    RankFileCounter,
)
from tasteloom.llm.pair_merging import SEGMENT_CACHE_SIZE, count_merges
from tasteloom.llm.text_batches import iter_text_slices

CODE_POINTS = 0x110000


def with_token_counts(
    docs: DataFrame, model_file: str, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `n_tokens`, the model's token count for the full `text`, without a shuffle.

    `model_file` is a SentencePiece `.model`, a byte-level `tokenizers` `.json`, or a `.tiktoken`
    rank file, which uses `split_pattern` for pre-tokenization. It is read on the driver and
    broadcast to the executors. No BOS or EOS token is added. A literal special token in the text
    counts as one token for a `.json` file and as ordinary text for the other formats.

    Null or empty text has 0 tokens. Every row is counted, including duplicates. An existing
    `n_tokens` column is replaced and all other columns are preserved. Task memory grows with the
    longest text, at about 40 bytes per character for a `.model` file.
    """
    make_counter = get_counter_factory(model_file, split_pattern)
    model = Path(model_file).read_bytes()
    make_counter(model).require_agreement()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = make_counter(broadcast_model.value)
        for batch in batches:
            counts = [
                counter.counts(texts.to_pylist()) for texts in iter_text_slices(batch)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", count_tokens("text"))


def get_counter_factory(
    model_file: str, split_pattern: str = SPLIT_PATTERN
) -> Callable:
    """Return a factory that builds a token counter from model bytes, based on the file extension."""
    rank_factory = partial(RankFileCounter, split_pattern=split_pattern)
    factories = {
        ".model": TokenCounter,
        ".json": MergeListCounter,
        ".tiktoken": rank_factory,
    }
    if (suffix := Path(model_file).suffix) not in factories:
        raise ValueError(f"a model file must end in one of {', '.join(factories)}")
    return factories[suffix]


class TokenCounter:
    """Counts SentencePiece tokens as the number of initial symbols minus the number of merges.

    Counting uses the library only to load the model and normalize text. A merge cannot join two
    characters that are never adjacent in a piece, so texts are split at those boundaries into
    segments (mostly words), whose merge counts are kept in an LRU cache.
    """

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        sorted_scores = sorted(set(scores.values()), reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(sorted_scores, 1)}
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}

        # Byte fallback: an out-of-vocabulary character starts as one symbol per UTF-8 byte.
        self._symbols = np.repeat(
            np.uint8([1, 2, 3, 4]), [0x80, 0x780, 0xF800, 0x100000]
        )
        self._symbols[[ord(piece) for piece in scores if len(piece) == 1]] = 1

        pairs = np.array(
            [pair for piece in scores for pair in pairwise(map(ord, piece))], int
        )
        alphabet, char_ids = np.unique(pairs.reshape(-1, 2), return_inverse=True)
        self._letter = np.full(CODE_POINTS, len(alphabet), np.int32)
        self._letter[alphabet] = np.arange(len(alphabet))
        self._apart = np.ones((len(alphabet) + 1,) * 2, bool)
        self._apart[*char_ids.T] = False
        self._merges = lru_cache(SEGMENT_CACHE_SIZE)(
            lambda segment: count_merges(segment, self._ranks)
        )

    def counts(self, texts: list[str]) -> np.ndarray:
        normalized = [self._library.normalize(text) for text in texts]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        joined = "".join(normalized)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

        char_ids = self._letter.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            char_ids[:-1] * len(self._apart) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = _split_at_offsets(joined, boundaries).dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        merge_counts = np.fromiter(map(self._merges, unique_segments), np.int64)[
            segments.indices.to_numpy()
        ]
        symbol_counts = _segment_sums(self._symbols.take(code_points), text_offsets)
        return symbol_counts - _segment_sums(
            merge_counts, np.searchsorted(boundaries, text_offsets)
        )

    def require_agreement(self) -> None:
        """Raise if counts differ from SentencePiece's (e.g. a unigram model or no byte fallback)."""
        pieces = list(self._ranks)
        samples = [
            *map("".join, zip(pieces[::7], pieces[3::7])),
            "a\U000e0001\U000e0002 b",
        ]
        expected = list(map(len, self._library.encode(samples, num_threads=1)))
        if self.counts(samples).tolist() != expected:
            raise ValueError(
                "the model must be a plain byte-pair model with byte fallback"
            )


def _split_at_offsets(text: str, offsets: np.ndarray) -> pa.LargeStringArray:
    """Split `text` at the given code point offsets without copying each segment."""
    encoded = (text + "\0").encode()
    byte_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
    buffers = pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(encoded)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array(
        [values[start:stop].sum() for start, stop in pairwise(offsets)], np.int64
    )
