"""Token counters for byte-level BPE, which pre-tokenizes text into words and merges within each."""

import json
from base64 import b64decode
from functools import lru_cache

import numpy as np
import regex
import tokenizers

from tasteloom.llm.pair_merging import SEGMENT_CACHE_SIZE, count_merges

# The standard GPT-2 pre-tokenization pattern for byte-level BPE (Radford et al., 2019).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RankFileCounter:
    """Token counter for a `.tiktoken` file, which has a Base64 token and its rank on each line."""

    def __init__(self, model: bytes, split_pattern: str = SPLIT_PATTERN):
        lines = filter(None, map(bytes.split, model.splitlines()))
        self._ranks = {b64decode(token): int(rank) + 1 for token, rank in lines}
        self._words = regex.compile(split_pattern).finditer
        self._tokens = lru_cache(SEGMENT_CACHE_SIZE)(self._word_tokens)

    def counts(self, texts: list[str]) -> np.ndarray:
        totals = (
            sum(self._tokens(word[0]) for word in self._words(text)) for text in texts
        )
        return np.fromiter(totals, np.int64)

    def require_agreement(self) -> None:
        """Raise ValueError if any single byte is missing from the vocabulary."""
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("the rank file must hold every single byte")

    def _word_tokens(self, word: str) -> int:
        symbols = word.encode()
        return (
            1
            if symbols in self._ranks
            else len(symbols) - count_merges(symbols, self._ranks)
        )


class MergeListCounter:
    """Token counter that applies the merges of a `tokenizers` file.

    Counting uses the library only for normalization and pre-tokenization.
    """

    def __init__(self, model: bytes):
        self._library = tokenizer = tokenizers.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        if config["model"]["type"] != "BPE" or tokenizer.pre_tokenizer is None:
            raise ValueError(
                "the model must be a byte-pair model that cuts texts into words"
            )
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        self._ranks: dict[str, int] = {}
        for rank, pair in enumerate(config["model"]["merges"], 1):
            self._ranks.setdefault(self._symbols("".join(pair)), rank)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._added = regex.compile("|".join(map(regex.escape, added_tokens)) or "(?!)")
        self._tokens = lru_cache(SEGMENT_CACHE_SIZE)(self._word_tokens)

    def counts(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(self._text_tokens, texts), np.int64)

    def require_agreement(self) -> None:
        """Raise ValueError if token counts on sample texts differ from the library's.

        This happens, for example, with a model that drops unknown characters.
        """
        tokenizer = self._library
        token_ids = range(0, tokenizer.get_vocab_size(), 17)
        sample_texts = [
            *(tokenizer.decode([n, n // 2]) for n in token_ids),
            "a\U000e0001\U000e0002 b",
        ]
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in sample_texts
        ]
        if self.counts(sample_texts).tolist() != expected:
            raise ValueError("the model must be a plain byte-level byte-pair model")

    def _text_tokens(self, text: str) -> int:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        parts = self._added.split(text)
        normalized = (
            parts if normalizer is None else map(normalizer.normalize_str, parts)
        )
        words = (
            word
            for part in normalized
            for word, _ in pre_tokenizer.pre_tokenize_str(part)
        )
        return len(parts) - 1 + sum(map(self._tokens, words))

    def _word_tokens(self, word: str) -> int:
        symbols = self._symbols(word + self._word_end)
        return len(symbols) - count_merges(symbols, self._ranks)

    def _symbols(self, token: str) -> str:
        """Encode each symbol as one character, mapping a word-final byte to a private-use plane."""
        stripped = token.removesuffix(self._word_end)
        return (
            token
            if stripped in (token, "")
            else stripped[:-1] + chr(0xF0000 + ord(stripped[-1]) % 0x10000)
        )
