"""All credentials here are made up for the tests."""

import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tasteloom.llm import secret_rules
from tasteloom.llm.secret_scan import SecretScanner, redact_spans, with_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import collect_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

TEXT_FRAGMENTS = "token|PassWord|api_key|apikey|ſecret|=|: | |\"|'|AKIA|ABCD1234|0123456789ab|a|İ|😀|\n|\0"
SCANNER = SecretScanner(secret_rules.RULES)


def reference_scan(text: str, whole_match: bool = False) -> list[tuple]:
    matches = [
        (match.start(0 if whole_match else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(number: int, alphabet: str, length: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base]
        for exponent in reversed(range(length))
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS.split("|")), max_size=30).map("".join))
def test_prefiltered_scan_matches_reference_regex_scan(text):
    assert [span[:3] for span in SCANNER.spans(text)] == reference_scan(text)


def test_reports_only_tokens_with_valid_checksum():
    body = "MadeUpForTheTest00000000000000"
    body_with_crc = body + encode_base_n(
        zlib.crc32(body.encode()), secret_rules.BASE62, 6
    )
    key = bytes.fromhex("0488ade4") + bytes(9) + bytes(range(65))
    checksum = hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    tokens = {
        "github": f"ghp_{body_with_crc}",
        "npm": f"npm_{body_with_crc}",
        "wallet": encode_base_n(
            int.from_bytes(key + checksum), secret_rules.BASE58, 111
        ),
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    for kind, token in tokens.items():
        assert SCANNER.spans(f"é {token}.") == [(kind, 2, 2 + len(token), True)]
        assert SCANNER.spans(f"{token[:20]}7{token[21:]}") == []


def test_pattern_only_credentials_are_matched_in_full_but_not_verified():
    pem_boundary = "-----{} RSA PRIVATE KEY-----".format
    secrets = {
        "private_key": f"{pem_boundary('BEGIN')}\nProc-Type: 4,ENCRYPTED\n\nTWFkZVVw\n{pem_boundary('END')}",
        "web_token": "eyJNYWRl.eyJVcA." + "Made-Up_" * 3,
        "slack": "xoxb-1-" + "MadeUp" * 4,
        "stripe": "sk_live_" + "MadeUp" * 4,
        "google": "AIza" + "MadeUp-" * 5,
        "gitlab": "glpat-" + "MadeUp" * 4,
    }
    for kind, secret in secrets.items():
        assert SCANNER.spans(f"é {secret}, x") == [(kind, 2, 2 + len(secret), False)]
        assert SCANNER.spans(secret[:-8]) == []
    assert SCANNER.spans("db://me:madeup@example.org") == [
        ("url_password", 8, 14, False)
    ]


def test_no_false_positives_on_near_misses_or_repeated_keywords():
    public_key = "-----BEGIN PUBLIC KEY-----\nTWFkZVVw\n-----END PUBLIC KEY-----"
    urls = "http://example.org:8080/a@b http://example.org:8080?to=a@b"
    repeated_keywords = (
        keyword * 50_000 for keyword in ("eyJ", "://", "-----BEGIN PRIVATE KEY-----x")
    )
    assert not any(
        map(
            SCANNER.spans,
            [public_key, urls, "task_live_" + "x" * 24, *repeated_keywords],
        )
    )


def test_scan_and_redaction_handle_edge_cases_and_duplicates(spark):
    long_text = random_text(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"😀 token = '{'ab' * 12}' x passwd:secret1"] * 2,
        f"{long_text} {'f' * 24}",
    ]
    scanned_df = with_secrets(make_documents(spark, texts)).sort("doc_id")
    spans, redacted = zip(
        *collect_rows(
            scanned_df.select("secrets", redact_spans(col("text"), col("secrets")))
        )
    )
    assert [[tuple(span.values())[:3] for span in row] for row in spans] == [
        reference_scan(text or "") for text in texts
    ]
    expected_text = "😀 token = '[secret]' x passwd:[secret]"
    assert list(redacted) == [
        *EDGE_CASE_TEXTS,
        expected_text,
        expected_text,
        f"{long_text} [secret]",
    ]
    assert with_secrets(make_documents(spark, [])).collect() == []
