import os
from base64 import b64decode
from collections.abc import Callable
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tasteloom.llm.byte_level_counts import (
    SPLIT_PATTERN,
    MergeListCounter,
    RankFileCounter,
)
from tasteloom.llm.token_counts import get_counter_factory, with_token_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sql_rows
from tests.support import collect_rows

TOKENIZER_FILES = [
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_multi_50k.tiktoken",
]
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "The",
    "ing",
    "'s",
    "12",
    "</w>",
    "<|endoftext|>",
    "語😀",
]

# Limit to older scripts, since the libraries' Unicode tables differ on recently added letters.
CHARACTERS = st.characters(max_codepoint=0x52F)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def model_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def counter(model_file):
    return get_counter_factory(model_file)(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def encode(model_file) -> Callable[[str], list[int]]:
    if model_file.endswith(".json"):
        tokenizer = Tokenizer.from_file(model_file)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(model_file).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(CHARACTERS, max_size=4)).map(
        "".join
    )
)
def test_counts_match_reference_tokenizer_on_random_texts(counter, encode, text):
    assert counter.counts([text]).tolist() == [len(encode(text))]


def test_counts_match_reference_tokenizer_on_documents_and_edge_cases(
    spark, small_dir, model_file, encode
):
    texts = [
        text for (text,) in sql_rows(small_dir, "SELECT text FROM documents")
    ] + EDGE_CASE_TEXTS
    counts_df = with_token_counts(make_documents(spark, texts), model_file).select(
        "doc_id", "n_tokens"
    )
    assert dict(collect_rows(counts_df)) == {
        n: len(encode(text or "")) for n, text in enumerate(texts)
    }


def test_rejects_unsupported_tokenizer_models():
    with pytest.raises(ValueError, match="must end in"):
        get_counter_factory("vocabulary.txt")
    with pytest.raises(ValueError, match="every single byte"):
        RankFileCounter(b"YQ== 0\n").require_agreement()
    for model in (models.WordLevel({"a": 0}, "a"), models.BPE({"a": 0, "b": 1}, [])):
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
        with pytest.raises(ValueError, match="byte-pair model"):
            MergeListCounter(tokenizer.to_str().encode()).require_agreement()
