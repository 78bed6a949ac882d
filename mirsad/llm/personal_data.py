"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their score.

Every step uses row-level built-in functions, so there is no shuffle. The patterns use possessive quantifiers and
only match at the start of a run of their characters. They match the same text as their backtracking equivalents,
but in linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once, let, or_empty, or_zero

_CONTEXT_CHARACTERS = 48
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.25

# Words suggesting that a nearby number is a false positive.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "invoice",
    "isbn",
    "order",
    "part",
    "sample",
    "serial",
    "sku",
    "version",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "handy",
    "mobile",
    "móvil",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)


def _extract_characters(match: Column, char_class: str) -> Column:
    return F.regexp_extract_all(match, F.lit(char_class), 0)


def _digit_count(match: Column) -> Column:
    return F.regexp_count(match, F.lit("[0-9]"))


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in a string pass the Luhn checksum used by payment cards."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = F.reverse(_extract_characters(number, "[0-9]")).cast("array<int>")
    terms = F.transform(
        digits,
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: (total + term) % 10) == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN passes the mod-97 checksum, which maps the letters A-Z to 10-35."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        _extract_characters(rotated, "[0-9A-Z]"),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII: its regex, match validator, base ``score`` and positive context words."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: Sequence[str]


# These reach the default threshold even with a negative context word nearby.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        ("contact", "correo", "courriel", "email", "kontakt", "mail"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        0.75,
        ("client", "host", "ip", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda match: _digit_count(match).between(13, 19) & passes_luhn(match),
        0.8,
        (
            "card",
            "carte",
            "credit",
            "debit",
            "karte",
            "kreditkarte",
            "payment",
            "tarjeta",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: _digit_count(match).between(9, 15),
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)

# Recognizers without a checksum need a positive context word to reach the default threshold.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda match: F.size(_extract_characters(match, "[0-9A-Z]")).between(15, 34)
        & passes_mod_97(match),
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        0.3,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![+(0-9].)(?<![0-9)][ .-].)[0-9]{1,4}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?![ ./-]?[0-9])",
        lambda match: _digit_count(match).between(9, 12)
        & ~match.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum from 0. Uses doubling strides, because appending to an array copies it."""

    def build_strides(length: Column) -> Column:
        powers = F.sequence(
            F.lit(0), F.ceil(F.log2(F.greatest(length, F.lit(1)))).cast("int")
        )
        return F.transform(powers, lambda power: F.pow(2, power).cast("int"))

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, index: combine(value, or_zero(F.get(acc, index - stride))),
        )

    return let(
        values,
        lambda bound: F.aggregate(build_strides(F.size(bound)), bound, scan_step),
    )


def _has_context_word(context: Column, words: Sequence[str]) -> Column:
    return context.rlike(
        rf"(?iu)(?<![\p{{L}}@])(?:{'|'.join(words)})(?!\p{{L}}|\.\p{{L}})"
    ).cast("int")


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated spans. Offsets are derived from the lengths of all matches and the gaps between them."""
    context_length = F.lit(_CONTEXT_CHARACTERS)

    def compute_score(context: Column) -> Column:
        has_positive = _has_context_word(context, recognizer.context)
        has_negative = _has_context_word(context, _NEGATIVE_CONTEXT_WORDS)
        return F.round(
            F.least(
                recognizer.score
                + _CONTEXT_BOOST * has_positive
                - _CONTEXT_PENALTY * has_negative,
                F.lit(1.0),
            ),
            6,
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context = F.concat_ws(
                " ",
                F.right(gaps[index], context_length),
                F.left(gaps[index + 1], context_length),
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                let(context, compute_score).alias("score"),
            )
            return F.when(recognizer.confirms(matches[index]), span)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(
            F.transform(
                _prefix_scan(segment_lengths, lambda left, right: left + right),
                build_span,
            )
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, recognizer.pattern))
        return let(gaps, lambda bound: build_spans(matches, bound))

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of every PII match in the full ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are ordered by recognizer, then by
    start. Matches of one kind are leftmost and non-overlapping, and a match that fails validation is not retried
    in a shorter form; spans of different kinds may overlap. Null or empty text has no spans. Rows are processed
    independently, so duplicate rows and nulls in other columns do not affect the result.
    """
    candidates = F.concat(
        *(_find_spans(or_empty("text"), recognizer) for recognizer in recognizers)
    )
    return docs.withColumn(
        "spans",
        evaluate_once(F.filter(candidates, lambda span: span["score"] >= min_score)),
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with ``[kind]``. Overlapping spans share one placeholder; null text becomes ''."""

    def replace_spans(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that belongs to the text.
            return F.decode(
                F.concat(
                    F.lit(b"\0\0\xfe\xff"),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = or_zero(F.get(max_ends, index - 1))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), span["mark"]),
            )

        suffix = slice_text(or_zero(F.array_max(max_ends)), F.length(utf32) / 4)
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def add_placeholder(span: Column) -> Column:
        placeholder = F.concat(F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            placeholder.alias("mark"),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
        inputs = F.struct(
            F.encode(or_empty(text), "UTF-32"),
            _prefix_scan(sorted_spans["end"], F.greatest),
        )
        return let(
            inputs,
            lambda bound: replace_spans(bound["col1"], sorted_spans, bound["col2"]),
        )

    return let(F.sort_array(F.transform(spans, add_placeholder)), redact_sorted)
