"""Secret detection rules: keywords, regex patterns and checksum validators."""

import hashlib
import string
import zlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

# Alphabets used to encode token checksums, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients for the Bech32 checksum (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class Rule(NamedTuple):
    """A secret detection rule. Every `pattern` match starts with one of `keywords`, ignoring case.

    A rule without keywords matches runs of the characters in `run_of`. The secret is the capture
    group, or the full match if there is none. It needs at least `least` characters and must pass
    `check`. The reported span covers only the secret, or the full match if `whole_match` is set.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    least: int = 1
    check: Callable[[str], bool] | None = None
    run_of: str = ""
    whole_match: bool = False


def has_crc32(token: str) -> bool:
    """Check that a `prefix_body` token ends in the six-digit Base62 CRC-32 of its remaining body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def has_base58_check(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(token: str) -> bool:
    """Check the Bech32 checksum over the prefix and data, which are separated by the last `1`."""
    prefix, _, data = token.lower().rpartition("1")
    codes = prefix.encode()
    values = [
        *(c >> 5 for c in codes),
        0,
        *(c & 31 for c in codes),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 | value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


# Secrets detected by pattern alone: assigned values, cloud access key IDs and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
    ),
    Rule("access", ("AKIA",), "AKIA[A-Z0-9]+", least=20),
    Rule("hex", (), "[0-9a-f]+", least=24, run_of="0123456789abcdef"),
)

# Tokens whose published formats embed a checksum, which is used to reject false positives.
VALIDATED_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[0-9A-Za-z]{36}\b",
        check=has_crc32,
    ),
    Rule("npm", ("npm_",), r"npm_[0-9A-Za-z]{36}\b", check=has_crc32),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}\b",
        check=has_base58_check,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        check=has_bech32_check,
    ),
)

# Credentials without a checksum, detected by a published prefix or delimiters.
DELIMITED_RULES = (
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[^-]++|-(?!----))++-----END [A-Z ]{11,40}-----",
    ),
    Rule("web_token", ("eyJ",), r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{20,}"),
    Rule("url_password", ("://",), r"://[^\s:/?#@]*+:([^\s/?#@]++)@", least=4),
    Rule("slack", ("xox",), r"\bxox[abprs]-\d+-[0-9A-Za-z-]{20,}"),
    Rule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[0-9A-Za-z]{24,}"),
    Rule("google", ("AIza",), r"\bAIza[\w-]{35}(?![\w-])"),
    Rule("gitlab", ("glpat-",), r"\bglpat-[\w-]{20,}"),
)

RULES = BASE_RULES + VALIDATED_RULES + DELIMITED_RULES

# Reports include the keyword in an assignment's span, whereas redaction masks only the value.
REPORT_RULES = tuple(rule._replace(whole_match=rule in BASE_RULES) for rule in RULES)
