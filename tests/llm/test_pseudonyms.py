"""All personal data here is made up for the tests, or a published example value."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from tasteloom.llm.pseudonyms import pseudonymize, get_session_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    make_df_with_conflicting_columns,
)
from tests.support import get_plan, collect_rows

KEY = "made up for the test"

PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "social_security": ["078-05-1120", "665-01-0001", "667-99-9999"],
    "ip_address": ["192.0.2.1", "0.0.0.0", "255.255.255.255"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "email": [
        "Jo.Doe+7@mail.example.com",
        "jo.doe+7@mail.example.com",
        "éaß.12@example.org",
    ],
}

DATE_FORMATS = [
    *("%Y-%m-%d", "%Y-%m-%dT08:30:00Z", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%m-%d-%Y"),
    *("%B %d, %Y", "%d %B %Y", "%b %d %Y", "%d %b %Y"),
]

NON_PII_TEXTS = [
    "4111111111111112 fails Luhn and DE88370400440532013000 its check",
    "666-12-3456, 000-12-3456 and 123-00-4567 are never issued",
    "256.1.1.1 and 1.2.3.4.5 and version 2.0 and 0.4111111111111111",
    "2023-02-29, 31.04.2020, 13/13/2020, 0000-00-00 and 1899-12-31",
    "February 30, 2020, 5 Marching 2020, May 2020, 0/0/2020, 1/2-2020 and 1.2.0019",
    "ab4111111111111111cd @home a@b 12345 ٤١١١١١١١١١١١١١١١",
    "1" * 50_000 + " " + "a." * 30_000 + "@",
]


def pseudonymize_texts(spark, texts, key=KEY, inverse=False) -> list[tuple]:
    result = pseudonymize(make_documents(spark, texts), key, inverse)
    return [
        row[1:]
        for row in sorted(collect_rows(result.select("doc_id", "text", "pii_kinds")))
    ]


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub(r"[^\W\dA-Z]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    pairs = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    results = pseudonymize_texts(spark, [value for _, value in pairs])
    assert [kinds for _, kinds in results] == [[kind] for kind, _ in pairs]
    return {
        kind: [text for text, kinds in results if kinds == [kind]]
        for kind in PII_VALUES
    }


def test_replaces_every_value_and_preserves_format(pseudonyms):
    for kind, values in PII_VALUES.items():
        for original, pseudonym in zip(values, pseudonyms[kind], strict=True):
            assert original != pseudonym and (
                kind == "ip_address" or shape(original) == shape(pseudonym)
            )


def test_pseudonyms_are_valid_values(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"]))
    for iban in (value.replace(" ", "") for value in pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    for ssn in pseudonyms["social_security"]:
        assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
    assert all(map(ipaddress.IPv4Address, pseudonyms["ip_address"]))


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert len({extract_digits(card) for card in pseudonyms["card"][:3]}) == 1
    assert len({extract_digits(iban) for iban in pseudonyms["iban"][:2]}) == 1
    assert len({extract_digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    assert len({address.lower() for address in pseudonyms["email"][:2]}) == 1
    dates = map(
        datetime.strptime, pseudonyms["date"], ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    )
    assert len(set(dates)) == 1


def test_date_maps_to_same_pseudonym_in_every_format(spark):
    early_date = date(1984, 3, 5)
    late_date = date(1990, 12, 25)
    cases = [(day, fmt) for day in (early_date, late_date) for fmt in DATE_FORMATS]
    cases += [(late_date, "%d/%m/%Y"), (late_date, "%d-%m-%Y")]
    texts = [day.strftime(fmt) for day, fmt in cases]
    cases += [
        (early_date, "%m/%d/%Y"),
        (early_date, "%d.%m.%Y"),
        (early_date, "%B %d, %Y"),
    ]
    texts += ["3/5/1984", "5.3.1984", "March 5, 1984"]
    results = zip(cases, pseudonymize_texts(spark, texts), strict=True)
    date_mappings = {
        (day, datetime.strptime(text, fmt).date()) for (day, fmt), (text, _) in results
    }
    assert len(date_mappings) == 2 and all(
        original != pseudonym for original, pseudonym in date_mappings
    )


def test_day_first_and_month_first_slash_dates_round_trip(spark):
    dates = [date(2023, 6, 1) + timedelta(offset) for offset in range(366)]
    text = " ".join(f"{day:%d/%m/%Y} {day:%m/%d/%Y}" for day in dates)
    ((pseudonymized, kinds),) = pseudonymize_texts(spark, [text])
    assert len(kinds) == 2 * len(dates)
    assert pseudonymize_texts(spark, [pseudonymized], inverse=True)[0][0] == text


def test_inverse_restores_texts_only_with_same_key(spark):
    values = [value for values in PII_VALUES.values() for value in values]
    texts = [
        " ".join(values),
        ", ".join(reversed(values)) + ".",
        f"{random_text(0, 20_000)} {values[0]}",
    ]
    results = pseudonymize_texts(spark, texts)
    assert [len(kinds) for _, kinds in results] == [len(values), len(values), 1]
    assert not any(value in text for text, _ in results for value in values)
    pseudonymized = [text for text, _ in results]
    assert [
        text for text, _ in pseudonymize_texts(spark, pseudonymized, inverse=True)
    ] == texts
    assert (
        pseudonymize_texts(spark, pseudonymized, key="another", inverse=True)[0][0]
        != texts[0]
    )


def test_distinct_values_do_not_collide(spark):
    dates = [str(date(1990, 1, 1) + timedelta(offset)) for offset in range(3000)]
    ((text, _),) = pseudonymize_texts(spark, [" ".join(dates)])
    assert len(set(map(date.fromisoformat, text.split()))) == len(dates)


def test_invalid_candidates_and_edge_case_texts_are_unchanged(spark):
    texts = NON_PII_TEXTS + EDGE_CASE_TEXTS
    assert pseudonymize_texts(spark, texts) == [(text, []) for text in texts]
    assert pseudonymize_texts(spark, []) == []


def test_preserves_duplicates_and_other_columns_without_shuffle_or_udf(spark):
    docs = make_df_with_conflicting_columns(
        spark, [(None, "192.0.2.1", None, None, None)] * 2
    )
    result = pseudonymize(docs, KEY)
    assert result.columns == docs.columns and not re.search(
        "Python|Exchange", get_plan(result)
    )
    first, second = result.collect()
    assert first == second and first.text != "192.0.2.1" and first.key == "other"


def test_running_without_a_key_warns(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_session_key(spark)
