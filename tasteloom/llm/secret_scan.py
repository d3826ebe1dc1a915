"""Detect credentials in text using a keyword prefilter, anchored regexes and checksums."""

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    greatest,
    lit,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tasteloom.llm.secret_rules import RULES, Rule
from tasteloom.llm.text_batches import iter_text_slices

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, verified: boolean>>"


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `secrets`, the (kind, start, end, verified) spans in the full `text`, without a shuffle.

    Offsets are in code points, end exclusive. Spans are sorted by start, then by rule. Each rule
    takes its leftmost non-overlapping matches and drops those that fail validation. Spans from
    different rules may overlap. `verified` is true if an embedded checksum was validated.

    Null or empty text yields no spans. Every row is scanned, including duplicates. An existing
    `secrets` column is replaced and all other columns are preserved.
    """
    spans_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    @arrow_udf(SPANS_TYPE)
    def detect_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for batch in batches:
            texts = (
                text for chunk in iter_text_slices(batch) for text in chunk.to_pylist()
            )
            yield pa.array([scanner.spans(text) for text in texts], spans_type)

    return docs.withColumn("secrets", detect_secrets("text"))


def redact_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """Replace each group of overlapping spans in `text` with `mask`. Null text stays null."""

    def make_state(redacted: Column, offset: Column) -> Column:
        return struct(redacted.alias("kept"), offset.alias("done"))

    def merge_span(acc: Column, span: Column) -> Column:
        gap = substr(text, acc["done"] + 1, span["start"] - acc["done"])
        suffix = when(span["start"] >= acc["done"], concat(gap, lit(mask))).otherwise(
            ""
        )
        return make_state(
            concat(acc["kept"], suffix), greatest(acc["done"], span["end"])
        )

    def append_tail(acc: Column) -> Column:
        return concat(acc["kept"], substr(text, acc["done"] + 1))

    return aggregate(spans, make_state(lit(""), lit(0)), merge_span, append_tail)


class SecretScanner:
    """Scanner that uses Aho-Corasick automata to find candidate offsets for each rule's regex.

    One pass matches all keywords against the lowercased text. Each `run_of` rule adds a pass over
    a character-class mask of the text, so the start of a long enough run also matches as a keyword.
    """

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._passes: list[tuple[bytes, ahocorasick.Automaton]] = []
        keywords: dict[str, list[int]] = {}
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                keywords.setdefault(keyword.lower(), []).append(rule_id)
            if rule.run_of:
                char_map = "".join(
                    "#" if chr(code) in rule.run_of else "\0" for code in range(256)
                )
                self._add_pass(char_map.encode(), {"\0" + "#" * rule.least: [rule_id]})
        if keywords:
            self._add_pass(bytes(range(256)).lower(), keywords)

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        findings, next_pos = [], [0] * len(self._rules)
        for pos, rule_id in sorted(self._hits(text)):
            if pos >= next_pos[rule_id] and (
                match := self._patterns[rule_id].match(text, pos)
            ):
                next_pos[rule_id] = match.end()
                rule, (start, end) = self._rules[rule_id], match.span(
                    match.lastindex or 0
                )
                if end - start >= rule.least and (
                    not rule.check or rule.check(text[start:end])
                ):
                    start, end = match.span() if rule.whole_match else (start, end)
                    findings.append(
                        (start, rule_id, (rule.kind, start, end, bool(rule.check)))
                    )
        return [span for *_, span in sorted(findings)]

    def _add_pass(self, char_map: bytes, keywords: dict[str, list[int]]) -> None:
        automaton = ahocorasick.Automaton()
        for keyword, rule_ids in keywords.items():
            automaton.add_word(keyword, (len(keyword.lstrip("\0")), rule_ids))
        automaton.make_automaton()
        self._passes.append((char_map, automaton))

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        # One byte per code point preserves offsets; the leading NUL lets a run match at offset 0.
        ascii_text = b"\0" + text.encode("ascii", "replace")
        for char_map, automaton in self._passes:
            for end, (length, rule_ids) in automaton.iter(
                ascii_text.translate(char_map).decode()
            ):
                yield from ((end - length, rule_id) for rule_id in rule_ids)
