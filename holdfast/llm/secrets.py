"""Detect and redact credentials in text, using only built-in Spark functions and no shuffle.

``RULES`` match known secret formats. Other keys are detected by entropy: a sliding window scans each long run of
a single character class and flags spans with high Shannon entropy.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from holdfast.llm.columns import (
    SPANS_SCHEMA,
    bind,
    quoted_column,
    prefix_scan,
    sanitized_text,
    with_struct_fields,
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule. ``group`` captures the secret, which must end the match and be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet to scan. ``window`` consecutive characters are flagged at ``min_entropy`` or more bits each."""

    alphabet: str
    window: int
    min_entropy: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Windows of random hexadecimal and base64 keys average 3.6 and 4.25 bits per character, respectively.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=32, min_entropy=3.3),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_entropy=4.1
    ),
)

# High-entropy false positives: placeholders, character sequences, words, lowercase paths, numbers and integrity hashes.
ALLOW_LIST = (
    "(?i)example|sample|dummy|placeholder|changeme",
    "(?i)abcdefgh|01234567|12345678",
    "^[A-Za-z/_-]+$",
    "^(?=.*/.*/)[a-z0-9/_-]+$",
    "^[0-9]+$",
    "^sha(256|384|512)-",
)

ENTROPY_KIND = "entropy"
_FIXED_POINT = 2**40
_SEGMENT_WINDOWS = 1_024


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of structs with ``kind``, ``start`` and ``end``.

    Each rule yields its leftmost non-overlapping matches. Overlapping high-entropy windows of one class are merged
    into an ``entropy`` span, unless an ``allow_list`` pattern matches within the enclosing run of characters. The
    allow list never suppresses rule matches. Spans of different kinds may overlap. They are sorted by start, rule
    order (``entropy`` last) and end. Each row is scanned in full, independently; null or empty text yields an empty
    array.

    By default a rule's span covers only the secret, as needed for redaction. With ``whole_matches`` it covers the
    full match, so an assignment starts at its keyword.
    """
    kinds = lit([*(rule.kind for rule in rules), ENTROPY_KIND])

    def add_rank(spans: Column, rank: int) -> Column:
        sort_keys = transform(
            spans, lambda span: struct(span.start, lit(rank), span.end)
        )
        return sort_keys.cast("array<struct<start:bigint,rank:int,end:bigint>>")

    def scan(text: Column) -> Column:
        span_arrays = [
            add_rank(_rule_spans(text, rule, whole_matches), rank)
            for rank, rule in enumerate(rules)
        ]
        span_arrays += [
            add_rank(_entropy_spans(text, char_class, allow_list), len(rules))
            for char_class in classes
        ]
        return sort_array(concat(*span_arrays))

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        )

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return docs.withColumn(
        "secrets",
        transform(bind(bind(sanitized_text(text_col), scan), deduplicate), label_span),
    )


def redact_secrets(
    scanned_df: DataFrame, text_col: str = "text", mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the ``secrets`` spans from ``find_secrets`` with ``mask``, merging overlapping or adjacent spans.

    Text without secrets, including null, is left unchanged.
    """
    secrets = col("secrets")

    def redact(utf32: Column, max_ends: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark so the decoder does not strip one that is part of the text.
            chunk = utf32.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span.start > prev_end),
                concat(decode_range(prev_end, span.start), lit(mask)),
            )

        tail = decode_range(array_max(max_ends), floor(length(utf32) / 4))
        return concat(array_join(transform(secrets, render_gap_and_mask), ""), tail)

    # Slicing UTF-8 by code point would rescan the text from the start for each span; UTF-32 allows direct indexing.
    utf32 = encode(sanitized_text(text_col), "UTF-32")
    max_ends = prefix_scan(secrets.end, greatest)
    redacted = bind(
        utf32, lambda utf32: bind(max_ends, lambda max_ends: redact(utf32, max_ends))
    )
    text = when(size(secrets) > 0, redacted).otherwise(quoted_column(text_col))
    return with_struct_fields(scanned_df, struct(text.alias(text_col)))


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end`` offset. Offsets are a cumulative sum of gap and match lengths."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(
            size(matches) > 0, prefix_scan(lengths, lambda a, b: a + b)
        ).otherwise(array())
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _rule_spans(text: Column, rule: SecretRule, whole_matches: bool) -> Column:
    def extract_secret(match: Column) -> Column:
        return (
            regexp_extract(match.value, rule.pattern, rule.group)
            if rule.group
            else match.value
        )

    def to_span(match: Column) -> Column:
        return _span(
            match.end - length(match.value if whole_matches else extract_secret(match)),
            match.end,
        )

    valid_matches = F.filter(
        _find_matches(text, rule.pattern),
        lambda m: length(extract_secret(m)) >= rule.min_length,
    )
    return transform(valid_matches, to_span)


def _entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate.value.rlike(allow_pattern)
        )

    stride = max(_SEGMENT_WINDOWS, char_class.window)

    def scan_candidate(candidate: Column) -> Column:
        """Scan in overlapping segments to keep the aggregation state small, as a run can be an entire embedded file."""

        def scan_segment(offset: Column, parts: Column, i: Column) -> Column:
            overlap = left(get(parts, i + 1), lit(char_class.window - 1))
            return _sliding_entropy_spans(
                concat_ws("", parts[i], overlap), offset + i * stride, char_class
            )

        def scan_all_segments(offset: Column) -> Column:
            parts = regexp_extract_all(candidate.value, lit(f"(?s).{{1,{stride}}}"), 0)
            return bind(
                parts,
                lambda parts: flatten(
                    transform(parts, lambda _, i: scan_segment(offset, parts, i))
                ),
            )

        return bind(candidate.end - length(candidate.value), scan_all_segments)

    return bind(flatten(transform(candidates, scan_candidate)), _merge_spans)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: ~(get(spans, i - 1).end >= span.start).eqNullSafe(True)
    )
    last_spans = F.filter(
        spans, lambda span, i: ~(get(spans, i + 1).start <= span.end).eqNullSafe(True)
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: _span(first.start, last.end)
    )


def _sliding_entropy_spans(
    segment: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Return the merged spans of the windows in ``segment`` that meet the class's entropy threshold.

    For symbol counts c in a window of size w, the entropy is log w - sum(c log c) / w. Each step updates only the
    counts of the incoming and outgoing symbols and their two terms in the sum. The sum uses fixed-point arithmetic
    to avoid accumulating rounding error over a long run.
    """
    window = char_class.window
    counters = _PackedCounters(char_class.alphabet, char_class.window)
    terms = [
        0,
        *(
            round(count * math.log2(count) * _FIXED_POINT)
            for count in range(1, window + 1)
        ),
    ]
    deltas = expr(
        "array("
        + ", ".join(f"{after - before}L" for before, after in pairwise(terms))
        + ")"
    )
    max_total = (
        round(window * (math.log2(window) - char_class.min_entropy) * _FIXED_POINT)
        + window
    )

    def make_state(
        counts: Column, total: Column, closed: Column, latest: Column
    ) -> Column:
        return struct(
            counts.alias("counts"),
            total.alias("total"),
            closed.alias("closed"),
            latest.alias("latest"),
        )

    def step(slots: Column, acc: Column, i: Column) -> Column:
        incoming = slots[i]
        outgoing = get(slots, i - window)
        end = offset + i + 1
        decrement = coalesce(
            get(deltas, counters.count(acc.counts, outgoing) - 1), lit(0)
        )
        total = acc.total + when(incoming == outgoing, 0).otherwise(
            deltas[counters.count(acc.counts, incoming)] - decrement
        )
        counts = counters.moved(acc.counts, incoming, outgoing)
        return (
            when(
                (i < window - 1) | (total > max_total),
                make_state(counts, total, acc.closed, acc.latest),
            )
            .when(
                acc.latest.end >= end - window,
                make_state(counts, total, acc.closed, _span(acc.latest.start, end)),
            )
            .otherwise(
                make_state(counts, total, get_spans(acc), _span(end - window, end))
            )
        )

    def get_spans(acc: Column) -> Column:
        return when(acc.latest.isNull(), acc.closed).otherwise(
            array_append(acc.closed, acc.latest)
        )

    def scan_windows(slots: Column) -> Column:
        initial = make_state(
            counters.zeros(),
            lit(0).cast("bigint"),
            array().cast(SPANS_SCHEMA),
            get(array().cast(SPANS_SCHEMA), 0),
        )
        return aggregate(
            sequence(lit(0), size(slots) - 1),
            initial,
            lambda acc, i: step(slots, acc, i),
            get_spans,
        )

    return bind(counters.slots(segment), scan_windows)


class _PackedCounters:
    """Per-symbol counters up to ``max_count``, bit-packed into a few bigints because each update copies the array.

    A symbol's *slot* is 64 times the index of its bigint, plus its bit offset within that bigint.
    """

    def __init__(self, alphabet: str, max_count: int):
        self._alphabet = alphabet
        self._bits = max_count.bit_length()
        self._abreast = 63 // self._bits

    def zeros(self) -> Column:
        return array_repeat(
            lit(0).cast("bigint"), math.ceil(len(self._alphabet) / self._abreast)
        )

    def slots(self, text: Column) -> Column:
        symbols = transform(
            split(text, ""), lambda symbol: position(symbol, lit(self._alphabet)) - 1
        )
        return transform(
            symbols,
            lambda s: 64 * (s / self._abreast).cast("int")
            + s % self._abreast * self._bits,
        )

    def count(self, counts: Column, slot: Column) -> Column:
        shifted = call_function(
            "shiftright", get(counts, shiftright(slot, 6)), slot % 64
        )
        return shifted.bitwiseAND(2**self._bits - 1).cast("int")

    def moved(self, counts: Column, incoming: Column, outgoing: Column) -> Column:
        """Return ``counts`` with the ``incoming`` slot incremented and the ``outgoing`` slot, if not null, decremented."""

        def get_delta(slot: Column, i: Column) -> Column:
            bit = call_function("shiftleft", lit(1).cast("bigint"), slot % 64)
            return when(shiftright(slot, 6) == i, bit).otherwise(0)

        return transform(
            counts,
            lambda packed, i: packed - get_delta(outgoing, i) + get_delta(incoming, i),
        )
