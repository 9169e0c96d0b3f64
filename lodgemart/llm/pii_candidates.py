"""Generate candidate PII spans and extract the features used to classify them.

The patterns favour recall and may overlap. All run in time linear in the text length: character
runs use possessive quantifiers, and a match cannot restart inside a run that has just failed.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    right,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from lodgemart.llm.arrays import between, bind, prefix_scan
from lodgemart.llm.text import null_to_empty, words

CONTEXT_CHARS = 32


def _digit_count(value: Column) -> Column:
    return length(regexp_replace(value, "[^0-9]+", ""))


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(words(value, "[0-9]")), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: (total + term) % 10) == 0


def _is_email(_: Column) -> Column:
    return lit(True)


def _is_ip(value: Column) -> Column:
    return forall(
        F.split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return _digit_count(value).between(12, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return _digit_count(value).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII, with an optional validator that marks matches as certain."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] | None = None


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_UNICODE_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?:@| ?[\[(](?i:at)[\])] ?)"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
_KEY_CHAR = "[A-Za-z0-9_+/-]"
# Placed after a number's first and last characters to reject matches inside a longer identifier.
_START_BOUNDARY = "(?<![A-Za-z0-9].)"
_END_BOUNDARY = "(?![A-Za-z0-9])"

# Order matters: for identical spans, the earlier generator takes precedence.
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _is_email,
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    # Email addresses with non-ASCII letters, or obfuscated with "[at]" and "[dot]".
    CandidateGenerator(
        "email",
        rf"(?<!{_UNICODE_LOCAL_CHAR}){_UNICODE_LOCAL_CHAR}++{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++",
    ),
    # Numbers that the greedy patterns above merge with adjacent digits.
    CandidateGenerator(
        "card",
        "[0-9]"
        + _START_BOUNDARY
        + "(?:[0-9]{11,18}|[0-9]{3}(?:[ .-][0-9]{4}){3})"
        + _END_BOUNDARY,
    ),
    CandidateGenerator("phone", r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}?" + _END_BOUNDARY),
    CandidateGenerator(
        "national_id",
        "[0-9]"
        + _START_BOUNDARY
        + r"[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}"
        + _END_BOUNDARY,
    ),
    CandidateGenerator(
        "phone",
        "[(0-9]"
        + _START_BOUNDARY
        + r"[0-9]{1,4}\)?(?:[ ./-]?[0-9]){4,9}"
        + _END_BOUNDARY,
    ),
    CandidateGenerator(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?" + _END_BOUNDARY,
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "secret", rf"(?<!{_KEY_CHAR})(?=[A-Za-z_+/-]*+[0-9]){_KEY_CHAR}{{20,}}+={{0,2}}"
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Matches never span lines and always contain one of these characters. Other lines are only context.
_PREFILTER_PATTERN = r"[0-9@:)\]]"

# Keywords suggesting that the next value is personal data, a credential or a non-PII identifier.
_CONTEXT_KEYWORD_PATTERNS = (
    "call|phone|tel|tél|fax|mobil|handy|whatsapp|contact|reach",
    "card|visa|amex|karte|carte|tarjeta|account|konto|compte|cuenta|iban",
    "ssn|social security|passport|tax|mail|address|client",
    "key|token|secret|passw|bearer|auth|credential",
    "order|invoice|track|parcel|isbn|sku|serial|item|ticket|version|build|time|total|price",
    "commit|sha[0-9-]|md5|checksum|digest|hash|uuid|file",
)
# Character classes to count in a value, and formats to match it against.
_CHAR_COUNT_PATTERNS = (
    ".",
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    "[g-zG-Z]",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    "[(+]",
    "_",
)
_FORMAT_PATTERNS = (
    r"^(19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]|^[0-3]?[0-9][./-][0-3]?[0-9][./-](19|20)",
    r"^(1[5-9]|20)[0-9]{2}([ /-](1[5-9]|20)[0-9]{2})++$",
    r"^[0-9]{1,3}([ .][0-9]{3})++$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"[0-9]{3}[ .-][0-9]{4}$",
    r"^\(?0",
    "::",
)
# Patterns for the text immediately before and after a value.
_LEFT_CONTEXT_PATTERNS = (
    r"[\p{L}\p{N}]\z",
    r"[0-9][.,:/-]\z",
    r"""[=:] ?["']?\z""",
    r"(^|\s)[$€£#] ?\z",
)
_RIGHT_CONTEXT_PATTERNS = (r"^[\p{L}\p{N}]", r"^[.,:/-]\w")


def find_candidates(text: Column | str) -> Column:
    """Return the leftmost, non-overlapping matches of each generator in a text.

    Each candidate has a ``generator`` index, a ``kind``, a ``start`` and exclusive ``end`` in
    code points, the matched ``value``, the context ``before`` and ``after`` it, and a ``certain``
    flag. Context can span lines and stops at the same generator's adjacent match. Generators
    with a validator emit only the matches that pass it.

    Lines that cannot match and are long enough to fill the context window are skipped. Each passage
    between skipped lines is searched, padded with context from the skipped line on either side.
    """

    def search_lines(lines: Column) -> Column:
        def make_boundary(line_index: Column, end: Column) -> Column:
            return struct(line_index.alias("number"), end.alias("end"))

        def mark_skipped_line(end: Column, line_index: Column) -> Column:
            line = lines[line_index]
            is_skippable = (length(line) >= CONTEXT_CHARS) & ~line.rlike(
                _PREFILTER_PATTERN
            )
            return when(is_skippable, make_boundary(line_index, end))

        def search_passage(prev_boundary: Column, next_boundary: Column) -> Column:
            start = prev_boundary["number"] + 1
            stop = coalesce(next_boundary["number"], size(lines))
            passage = concat_ws(
                "\n",
                right(get(lines, start - 1), lit(CONTEXT_CHARS)),
                between(lines, start, stop),
                left(get(lines, stop), lit(CONTEXT_CHARS)),
            )
            offset = greatest(prev_boundary["end"] - 1 - CONTEXT_CHARS, lit(0))
            candidates = bind(
                passage,
                lambda p: when(
                    p.rlike(_PREFILTER_PATTERN), _find_passage_candidates(p, offset)
                ),
            )
            return when(start < stop, candidates)

        line_ends = prefix_scan(transform(lines, lambda line: length(line) + 1))
        return bind(
            array_compact(transform(line_ends, mark_skipped_line)),
            lambda boundaries: zip_with(
                concat(array(make_boundary(lit(-1), lit(0))), boundaries),
                boundaries,
                search_passage,
            ),
        )

    return flatten(
        array_compact(bind(F.split(null_to_empty(text), "\n"), search_lines))
    )


def features(candidate: Column) -> Column:
    """Return an integer feature vector encoding a candidate's kind, format and context."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    flags = [
        *(candidate["kind"] == kind for kind in KINDS),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        *(
            before.rlike(rf"(?iu)(?<!\p{{L}})(?:{pattern})")
            for pattern in _CONTEXT_KEYWORD_PATTERNS
        ),
        *(before.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(after.rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
    ]
    counts = [regexp_count(value, lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS]
    return concat(array(*flags).cast("array<int>"), array(*counts))


def _find_passage_candidates(passage: Column, offset: Column) -> Column:
    def split_on_pattern(pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = when(size(values) > 0, F.split(passage, pattern))
            return struct(values.alias("values"), gaps.alias("gaps"))

        return bind(words(passage, pattern), with_gaps)

    splits = array(*(split_on_pattern(generator.pattern) for generator in GENERATORS))
    candidates = transform(
        splits,
        lambda split, generator_index: _locate_matches(split, generator_index, offset),
    )
    return array_compact(flatten(candidates))


def _locate_matches(split: Column, generator_index: Column, offset: Column) -> Column:
    """Build one generator's candidates, deriving offsets from cumulative match and gap lengths."""
    values, gaps = split["values"], split["gaps"]
    validators = {
        i: generator.certain
        for i, generator in enumerate(GENERATORS)
        if generator.certain
    }

    def build_candidate(end: Column, index: Column) -> Column:
        value = values[index]
        has_validator = generator_index.isin(*validators)
        is_valid = when(~has_validator, True)
        for i, validator in validators.items():
            is_valid = is_valid.when(generator_index == i, validator(value))
        candidate = struct(
            generator_index.alias("generator"),
            lit([generator.kind for generator in GENERATORS])[generator_index].alias(
                "kind"
            ),
            (offset + end - length(value)).alias("start"),
            (offset + end).alias("end"),
            value.alias("value"),
            right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            has_validator.alias("certain"),
        )
        return when(is_valid, candidate)

    lengths = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    return transform(prefix_scan(lengths), build_candidate)
