"""Replace personal data (PII) with keyed, format-preserving pseudonyms.

A regex finds candidates, a rule for each PII kind validates them, and a Feistel network permutes
the valid values of that kind. Card numbers and dates therefore stay valid, equal values get the
same pseudonym in every document, and distinct values never collide. No mapping table or shuffle is
needed. This module uses only built-in Spark functions.
"""

import hashlib
import hmac
import string
import warnings
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    element_at,
    floor,
    format_string,
    greatest,
    instr,
    length,
    lit,
    lower,
    month,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    year,
    zip_with,
)

from tasteloom.llm.expressions import let
from tasteloom.llm.feistel import permute

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.tasteloom.pseudonymSecret"
INSECURE_DEFAULT_KEY = "public key for trial runs"

# Takes the digits and the radices of a value, and returns the digits of its pseudonym.
Cipher = Callable[[Column, Column], Column]

# Dates are permuted within the years 1900 to 2099. The radices multiply to that range's day count.
FIRST_DAY = "1900-01-01"
DAY_RADICES = (17, 4297)
# Each cycle-walking step succeeds with probability 39% or more, so this limit is never hit in practice.
MAX_CYCLE_WALK_STEPS = 128

# English month names. Dates may also use their three-letter abbreviations.
MONTHS = (
    "January February March April May June July August September October November December"
).split()
MONTH_NAME_PATTERN = (
    "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS) + ")"
)
DATE_FIELD_PATTERN = r"\d+|[A-Z][a-z]+"

# Each character of an email address is replaced with one from the same alphabet.
ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ")


class PiiKind(NamedTuple):
    """A PII kind's regex and its pseudonym function, which returns null for invalid candidates."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def get_session_key(spark: SparkSession) -> str:
    """Return the key set in `SECRET_CONFIG_KEY`, or warn and fall back to the insecure default."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        warnings.warn(
            f"set {SECRET_CONFIG_KEY}: anyone can undo the pseudonyms", stacklevel=2
        )
    return key or INSECURE_DEFAULT_KEY


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Pseudonymize PII throughout `text` and list the matched `PII_KINDS` in order in `pii_kinds`.

    With `inverse`, the same key restores the original values. Anyone who has the key or can read
    the job's query plans can do the same. A restored date may differ in zero padding or month
    abbreviation if the pseudonym could not preserve that formatting.

    A null text stays null and has no kinds. A text without valid matches is unchanged. Rows are
    processed independently, including duplicates. An existing `pii_kinds` column is overwritten and
    other columns are preserved.
    """
    pii_pattern = (
        "(?<![0-9A-Za-z])(?:" + "|".join(kind.pattern for kind in PII_KINDS) + ")"
    )
    text = col("text")

    def pseudonymize_match(value: Column) -> Column:
        attempts = (_try_pseudonymize(kind, value, key, inverse) for kind in PII_KINDS)
        return coalesce(*attempts, _match_struct(value, lit(None).cast("string")))

    def apply_replacements(replacements: Column) -> Column:
        return _result_struct(
            _replace_matches(text, pii_pattern, replacements["text"]),
            array_compact(replacements["kind"]),
        )

    replacements = transform(
        regexp_extract_all(text, lit(pii_pattern), 0), pseudonymize_match
    )
    # Prefilter: every PII kind contains a digit or "@", which is much cheaper to search for.
    result = when(text.rlike("[0-9@]"), let(replacements, apply_replacements))
    result = result.otherwise(_result_struct(text, array().cast("array<string>")))
    result_col = col("pii_kinds")
    return docs.withColumn("pii_kinds", result).withColumns(
        {"text": result_col["text"], "pii_kinds": result_col["kinds"]}
    )


def _try_pseudonymize(kind: PiiKind, value: Column, key: str, inverse: bool) -> Column:
    derived_key = hmac.new(key.encode(), kind.name.encode(), hashlib.sha256).hexdigest()
    pseudonym = kind.pseudonym(
        value, partial(permute, key=derived_key, inverse=inverse)
    )
    valid_match = let(
        pseudonym,
        lambda text: when(text.isNotNull(), _match_struct(text, lit(kind.name))),
    )
    return when(value.rlike(f"^(?:{kind.pattern})$"), valid_match)


def _match_struct(text: Column, kind: Column) -> Column:
    return struct(text.alias("text"), kind.alias("kind"))


def _result_struct(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), kinds.alias("kinds"))


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Keep the leading network digit, permute the rest, and recompute the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            return when(index % 2 == 1, digit).otherwise(
                digit * 2 % 10 + (digit > 4).cast("int")
            )

        total = aggregate(
            transform(reverse(payload), luhn_term), lit(0), lambda acc, x: acc + x
        )
        return array_append(payload, pmod(-total, lit(10)))

    def pseudonymize_digits(digits: Column) -> Column:
        payload = F.slice(digits, 1, size(digits) - 1)
        new_digits = let(_permute_digits(payload, lit(1), cipher), append_check_digit)
        return when(
            append_check_digit(payload) == digits, _replace_digits(value, new_digits)
        )

    return let(_extract_digits(value), pseudonymize_digits)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Keep the letters, permute the account digits, and recompute the two check digits."""

    def recompute_check_digits(iban: Column) -> Column:
        country = substr(iban, lit(1), lit(2))
        account = substr(iban, lit(5))
        symbols = split(concat(replace(account, lit(" ")), country, lit("00")), "")
        remainder = aggregate(
            transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int")),
            lit(0),
            lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
        )
        return concat(country, format_string("%02d", 98 - remainder), account)

    new_digits = let(
        _extract_digits(value), lambda digits: _permute_digits(digits, lit(2), cipher)
    )
    return when(
        recompute_check_digits(value) == value,
        let(_replace_digits(value, new_digits), recompute_check_digits),
    )


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Permute within the valid SSNs: no field is 0, and the area is neither 666 nor above 899."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new_digits: Column) -> Column:
        new_area = new_digits[0] + 1 + (new_digits[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, new_digits[1] + 1, new_digits[2] + 1
        )

    return when(is_valid, let(cipher(digits, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Permute the four octets. The new ones may have more or fewer digits."""
    octets = split(value, r"\.").cast("array<int>")
    new_octets = cipher(octets, lit([256] * 4)).cast("array<string>")
    return when(array_max(octets) < 256, array_join(new_octets, "."))


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Permute the parsed date, so that it maps to the same date in every format."""
    month_abbreviations = lit([name[:3] for name in MONTHS])
    is_padded = value.rlike(r"\b0") | ~value.rlike(r"\b\d\b|[a-z]")
    fields = regexp_extract_all(value, lit(DATE_FIELD_PATTERN), 0)
    field_order = (
        when(value.rlike(r"^\d{4}"), "ymd")
        .when(value.rlike(r"^(?:[A-Z]|(?:0?\d|1[0-2])[/-])"), "mdy")
        .otherwise("dmy")
    )

    def parse_field(part: str) -> Column:
        field = fields[instr(field_order, part) - 1]
        return coalesce(
            field.try_cast("int"),
            array_position(month_abbreviations, field.substr(1, 3)),
        )

    def format_field(date: Column, field: Column, part: Column) -> Column:
        new_value = (
            when(part == "y", year(date))
            .when(part == "m", month(date))
            .otherwise(day(date))
        )
        return (
            when(field.isin(MONTHS), element_at(lit(MONTHS), month(date)))
            .when(
                array_contains(month_abbreviations, field),
                element_at(month_abbreviations, month(date)),
            )
            .when(is_padded, format_string("%02d", new_value))
            .otherwise(new_value.cast("string"))
        )

    def format_date(date: Column) -> Column:
        new_fields = zip_with(
            fields,
            split(field_order, ""),
            lambda field, part: format_field(date, field, part),
        )
        return when(
            date.isNotNull(), _replace_matches(value, DATE_FIELD_PATTERN, new_fields)
        )

    parsed_date = concat_ws("-", *map(parse_field, "ymd")).try_cast("date")
    return let(let(parsed_date, lambda date: _permute_day(date, cipher)), format_date)


def _permute_day(date: Column, cipher: Cipher) -> Column:
    """Permute a date, preserving whether its day of month exceeds 12. Return null if out of range.

    The cipher is reapplied until that holds (cycle walking), so an unambiguously day-first date
    such as `25/12/1990` never maps to one that would be parsed as month-first.
    """
    start_date, (high_radix, low_radix) = lit(FIRST_DAY).cast("date"), DAY_RADICES

    def cycle_walk_step(current: Column, iteration: Column) -> Column:
        offset = datediff(current, start_date)
        new_digits = cipher(
            array(floor(offset / low_radix), offset % low_radix),
            lit([high_radix, low_radix]),
        )
        next_date = let(
            new_digits,
            lambda digits: date_add(start_date, digits[0] * low_radix + digits[1]),
        )
        is_done = (iteration > 0) & ((day(current) > 12) == (day(date) > 12))
        return when(is_done, current).otherwise(next_date)

    permuted_date = aggregate(
        sequence(lit(0), lit(MAX_CYCLE_WALK_STEPS - 1)), date, cycle_walk_step
    )
    return when(
        datediff(date, start_date).between(0, high_radix * low_radix - 1), permuted_date
    )


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Keep the country code and permute the rest, so a number maps the same with or without it."""
    country_code_length = length(
        regexp_extract(value, r"^\+([17]|\d{2,3}(?!\d)|\d\d)", 1)
    )

    def pseudonymize_digits(digits: Column) -> Column:
        pseudonym = _replace_digits(
            value, _permute_digits(digits, country_code_length, cipher)
        )
        return when(size(digits).between(8, 15), pseudonym)

    return let(_extract_digits(value), pseudonymize_digits)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Permute letters and digits before the top-level domain, preserving case and punctuation."""
    tld = regexp_extract(value, r"\.[^.]+$", 0)
    characters = regexp_extract_all(value, lit(r".(?=.*\.)"), 0)

    def encode_character(character: Column) -> Column:
        lowercase = lower(character)
        alphabet_matches = (
            when(lit(letters).contains(lowercase), letters) for letters in ALPHABETS
        )
        return let(
            coalesce(*alphabet_matches, character),
            lambda alphabet: struct(
                alphabet.alias("alphabet"),
                length(alphabet).alias("radix"),
                greatest(position(lowercase, alphabet) - 1, lit(0)).alias("digit"),
                (lowercase != character).alias("is_capital"),
            ),
        )

    def decode_character(encoding: Column, digit: Column) -> Column:
        character = substr(encoding["alphabet"], digit + 1, lit(1))
        return when(encoding["is_capital"], upper(character)).otherwise(character)

    def pseudonymize_characters(encodings: Column) -> Column:
        new_characters = zip_with(
            encodings, cipher(encodings["digit"], encodings["radix"]), decode_character
        )
        return concat(array_join(new_characters, ""), tld)

    return let(transform(characters, encode_character), pseudonymize_characters)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _permute_digits(digits: Column, prefix_length: Column, cipher: Cipher) -> Column:
    """Permute an array of decimal digits, leaving the first `prefix_length` unchanged."""
    radices = array_repeat(lit(10), size(digits))
    suffix = F.slice(digits, prefix_length + 1, size(digits))
    return concat(F.slice(digits, 1, prefix_length), cipher(suffix, radices))


def _replace_digits(value: Column, digits: Column) -> Column:
    return _replace_matches(value, r"\d", digits)


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    segments = zip_with(
        split(value, pattern),
        replacements,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(segments, "")


def _build_number_pattern(*formats: str) -> str:
    """Build a regex for numbers in any of `formats`, except within a longer word or decimal."""
    return rf"(?<!\d\.)(?:{'|'.join(formats)})(?![0-9A-Za-z]|\.\d)"


PII_KINDS = (
    PiiKind(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d.-]{1,253}\.[A-Za-z]{2,63}",
        _pseudonymize_email,
    ),
    PiiKind(
        "iban",
        _build_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{0,3}\d)"
        ),
        _pseudonymize_iban,
    ),
    PiiKind(
        "card",
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiKind(
        "social_security", _build_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    PiiKind(
        "ip_address",
        _build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    PiiKind(
        "date",
        r"\d{4}-\d\d-\d\d(?=T\d\d:)|"
        + _build_number_pattern(
            r"\d{4}(?:-\d\d-|/\d\d/)\d\d",
            r"\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-)\d{4}",
            rf"(?:{MONTH_NAME_PATTERN} \d\d?|\d\d? {MONTH_NAME_PATTERN}),? \d{{4}}",
        ),
        _pseudonymize_date,
    ),
    PiiKind(
        "phone",
        _build_number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+\d{8,15}",
            r"\+\d{1,3}(?:[ .-]\(\d{1,4}\)|[ .-]\d{1,5})(?:[ .-]\d{2,8}){1,4}",
        ),
        _pseudonymize_phone,
    ),
)
