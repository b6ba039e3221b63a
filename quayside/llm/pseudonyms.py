"""Format-preserving pseudonymization of PII using only Spark SQL functions.

A regex finds candidates. Each PII type validates its candidate and parses it as a mixed-radix
number, such that every number with those radices is also a valid value of that type. A keyed
Feistel network permutes the number, and the result is rendered in the candidate's original format.
Equal values therefore get equal pseudonyms in every document without a shuffle or a lookup table,
and distinct values never collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    greatest,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from quayside.llm.columns import let

FEISTEL_ROUNDS = 10

# There are exactly 17 * 4297 days from 1900 through 2099.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

# Supported date formats. An ambiguous date uses the first format that parses it.
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "MMMM d, yyyy": _MONTH_PATTERN + r" \d\d?, \d{4}",
    "d MMMM yyyy": r"\d\d? " + _MONTH_PATTERN + r" \d{4}",
}


class _PiiType(NamedTuple):
    """The regex, parser and formatter for one type of PII.

    ``read`` returns a match's digits and radices, or null if the match is invalid. ``write``
    renders new digits in the format of the match.
    """

    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(
    documents: DataFrame, key: str, *, kinds_column: str | None = None
) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms derived from the secret ``key``.

    Supports payment cards (Luhn check), IBANs (mod-97 check), US social security numbers, phone
    numbers, IPv4 addresses, dates from 1900 to 2099, and the local part of email addresses. A
    pseudonym passes the same validation as the original and, except for some dates, has the same
    length. Invalid candidates are left unchanged, and the leftmost of overlapping values takes
    precedence. A value from a very small domain may map to itself.

    ``kinds_column`` names a column to add or overwrite with the PII type of each replaced value.
    All other columns and all rows, including duplicates, are preserved. Null and empty texts are
    unchanged, and long texts are scanned in full. The query plan contains a digest of the key, so
    treat plans as being as sensitive as the key itself.
    """
    if not key:
        raise ValueError("a key is required")
    result = _pseudonymize_text(col("text"), hashlib.sha256(key.encode()).hexdigest())
    extra_columns = {kinds_column: col("text.kinds")} if kinds_column else {}
    return documents.withColumn("text", result).withColumns(
        {**extra_columns, "text": col("text.text")}
    )


def feistel(digits: Column, radices: Column, secret: Column) -> Column:
    """Apply a keyed Feistel permutation to a mixed-radix number with the given ``radices``.

    The two halves are the digits at even and odd indices. Each round adds a keyed hash of one half
    to the other, digit by digit and modulo each radix, so the result is always in range.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            hash_prefix = substring(sha2(concat_ws(":", seed, index), 256), 1, 15)
            shifted = (digit + conv(hash_prefix, 16, 10).cast("long")) % radices[index]
            return when(index % 2 == round_index % 2, shifted).otherwise(digit)

        other_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
        seed = sha2(
            concat_ws(
                ":",
                secret,
                round_index,
                _join_numbers(radices),
                _join_numbers(other_half),
            ),
            256,
        )
        return let(
            seed, lambda seed: transform(state, lambda d, i: shift_digit(seed, d, i))
        )

    return aggregate(sequence(lit(0), lit(FEISTEL_ROUNDS - 1)), digits, apply_round)


def _pseudonymize_text(text: Column, secret: str) -> Column:
    def pseudonymize_segment(segment: Column, overlap: Column) -> Column:
        value = segment["value"]
        tweaked_secret = concat_ws(":", lit(secret), value["kind"])
        digits = feistel(value["digits"], value["radices"], tweaked_secret)
        pseudonym = let(
            digits,
            lambda digits: _format_pseudonym(value["kind"], value["match"], digits),
        )
        should_replace = value.isNotNull() & (overlap == 0)
        skip_length = when(should_replace, length(value["match"])).otherwise(overlap)
        rest = substr(segment["text"], skip_length + 1)
        return struct(
            concat_ws("", when(should_replace, pseudonym), rest).alias("text"),
            when(should_replace, value["kind"]).alias("kind"),
        )

    def build_result(text: Column, kinds: Column) -> Column:
        return struct(text.alias("text"), kinds.alias("kinds"))

    def join_segments(segments: Column) -> Column:
        return build_result(
            array_join(segments["text"], ""), array_compact(segments["kind"])
        )

    segments = let(
        _split_at_candidates(text),
        lambda parts: zip_with(parts, _overlap_lengths(parts), pseudonymize_segment),
    )
    unchanged = build_result(text, array().cast("array<string>"))
    return when(text.rlike("[0-9@]"), let(segments, join_segments)).otherwise(unchanged)


def _split_at_candidates(text: Column) -> Column:
    """Split ``text`` at the start of each candidate into segments with their parsed ``value``.

    Candidates may overlap, so an invalid one cannot hide a valid value that starts inside it.
    """
    first_char_pattern = f"(?=({_CANDIDATE_PATTERN}))."

    def build_segment(match: Column, rest: Column) -> Column:
        segment_text = concat(substring(match, 1, 1), rest)
        return struct(
            segment_text.alias("text"), _parse_longest_match(match).alias("value")
        )

    matches = regexp_extract_all(text, lit(_BOUNDARY_PATTERN + first_char_pattern), 1)
    parts = split(text, _BOUNDARY_PATTERN + first_char_pattern, -1)
    return zip_with(array_prepend(matches, ""), parts, build_segment)


def _parse_longest_match(match: Column) -> Column:
    """Parse a candidate's longest valid word prefix, as trailing words may be unrelated text."""
    word_counts = sequence(size(split(match, " ")), lit(1))
    prefixes = transform(
        word_counts,
        lambda count: call_function("substring_index", match, lit(" "), count),
    )
    return get(array_compact(transform(prefixes, _parse_match)), 0)


def _overlap_lengths(segments: Column) -> Column:
    """Return how far an earlier match extends into each segment, matching from left to right."""

    # Accumulate the counts in a string, which is much faster to append to than an array.
    def build_state(counts: Column, overlap: Column) -> Column:
        return struct(counts.alias("counts"), overlap.alias("ahead"))

    def step(acc: Column, segment: Column) -> Column:
        overlap = acc["ahead"]
        match_end = when(overlap > 0, overlap).otherwise(
            length(segment["value"]["match"])
        )
        next_overlap = greatest(match_end - length(segment["text"]), lit(0))
        return build_state(concat_ws(" ", acc["counts"], overlap), next_overlap)

    initial_state = build_state(lit(""), lit(0))
    return aggregate(
        segments,
        initial_state,
        step,
        lambda acc: _extract_numbers(acc["counts"], r"\d+"),
    )


def _parse_match(match: Column) -> Column:
    """Return ``match``, ``kind``, ``digits`` and ``radices``, or null if no PII type accepts it."""

    def parse_as(type_name: str, pii_type: _PiiType) -> Column:
        def add_match_fields(value: Column) -> Column:
            return value.withField("kind", lit(type_name)).withField("match", match)

        return when(
            match.rlike(f"^(?:{pii_type.pattern})$"),
            let(pii_type.read(match), add_match_fields),
        )

    return coalesce(
        *(parse_as(name, pii_type) for name, pii_type in _PII_TYPES.items())
    )


def _format_pseudonym(type_name: Column, match: Column, digits: Column) -> Column:
    return coalesce(
        *(
            when(type_name == name, pii_type.write(match, digits))
            for name, pii_type in _PII_TYPES.items()
        )
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(text, pattern).cast("array<long>")


def _substitute(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of ``pattern`` with the elements of ``replacements``."""
    parts = split(text, pattern, -1)
    return array_join(
        zip_with(parts, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _replace_digits(match: Column, digits: Column) -> Column:
    """Replace the decimal digits in ``match`` with those in the string ``digits``."""
    return _substitute(match, r"\d", _extract_matches(digits, r"\d"))


def _join_numbers(numbers: Column, separator: str = ",") -> Column:
    return array_join(numbers.cast("array<string>"), separator)


def _mixed_radix_value(
    digits: Column, radices: Column, is_valid: Column | bool = True
) -> Column:
    """Return a mixed-radix number if ``is_valid`` and each digit is within its radix, else null."""
    digits = digits.cast("array<long>")
    radices = radices.cast("array<long>")
    in_range = array_min(
        zip_with(digits, radices, lambda d, radix: d.between(0, radix - 1))
    )
    return when(
        in_range & is_valid, struct(digits.alias("digits"), radices.alias("radices"))
    )


def _decimal_value(digits: Column, is_valid: Column | bool = True) -> Column:
    return _mixed_radix_value(digits, array_repeat(lit(10), size(digits)), is_valid)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            digit * 2 - 9 * (digit > 4).cast("long")
        )

    terms = transform(reverse(digits), weight_digit)
    return aggregate(terms, lit(0).cast("long"), lambda total, term: total + term)


def _parse_card(match: Column) -> Column:
    """Parse a card number, excluding the preserved network digit (2-6) and the check digit."""
    digits = _extract_numbers(match)
    return _decimal_value(
        F.slice(digits, 2, size(digits) - 2), _luhn_sum(digits) % 10 == 0
    )


def _format_card(match: Column, digits: Column) -> Column:
    payload = array_prepend(digits, _extract_numbers(match)[0])
    check_digit = pmod(-_luhn_sum(array_append(payload, lit(0).cast("long"))), lit(10))
    return _substitute(match, r"\d", array_append(payload, check_digit))


def _iban_remainder(iban: Column) -> Column:
    def step(remainder: Column, char: Column) -> Column:
        return concat_ws("", remainder, conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(_extract_matches(rotated, r"\w"), lit(0), step)


def _parse_iban(match: Column) -> Column:
    """Parse an IBAN. The country code and letters are preserved; check digits are recomputed."""
    return _decimal_value(
        _extract_numbers(substr(match, lit(5))), _iban_remainder(match) == 1
    )


def _format_iban(match: Column, digits: Column) -> Column:
    provisional_iban = _replace_digits(
        match, concat(lit("00"), _join_numbers(digits, ""))
    )
    return overlay(
        provisional_iban,
        format_string("%02d", 98 - _iban_remainder(provisional_iban)),
        3,
    )


def _parse_ssn(match: Column) -> Column:
    """Parse an SSN. Valid areas are 001 to 899 except 666, and no part may be all zeros."""
    area, group, serial = (_extract_numbers(match, r"\d+")[part] for part in range(3))
    digits = array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)
    return _mixed_radix_value(digits, lit([898, 99, 9999]), area != 666)


def _format_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("long")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _parse_nanp_phone(match: Column) -> Column:
    """Parse the last ten digits. The area code and exchange cannot start with 0 or 1."""
    minimums = lit([2, 0, 0, 2, 0, 0, 0, 0, 0, 0])
    digits = zip_with(
        F.slice(_extract_numbers(match), -10, 10),
        minimums,
        lambda digit, low: digit - low,
    )
    return _mixed_radix_value(digits, transform(minimums, lambda low: 10 - low))


def _format_nanp_phone(match: Column, digits: Column) -> Column:
    return _format_phone(
        match, transform(digits, lambda d, i: d + 2 * i.isin(0, 3).cast("long"))
    )


def _parse_phone(match: Column) -> Column:
    """Parse a number of 8 to 15 digits. The first two, roughly the country code, are preserved."""
    digits = _extract_numbers(match)
    return _decimal_value(F.slice(digits, 3, size(digits)), size(digits).between(8, 15))


def _format_phone(match: Column, digits: Column) -> Column:
    original_digits = _extract_numbers(match)
    prefix = F.slice(original_digits, 1, size(original_digits) - size(digits))
    return _substitute(match, r"\d", concat(prefix, digits))


def _lookup_by_octet_width(match: Column, values: list[int]) -> Column:
    return transform(split(match, r"\."), lambda octet: lit(values)[length(octet) - 1])


def _parse_ipv4(match: Column) -> Column:
    """Parse an IPv4 address so that each octet keeps its width: 0-9, 10-99 or 100-255."""
    minimums = _lookup_by_octet_width(match, [0, 10, 100])
    digits = zip_with(
        _extract_numbers(match, r"\d+"), minimums, lambda octet, low: octet - low
    )
    return _mixed_radix_value(digits, _lookup_by_octet_width(match, [10, 90, 156]))


def _format_ipv4(match: Column, digits: Column) -> Column:
    minimums = _lookup_by_octet_width(match, [0, 10, 100])
    return _join_numbers(
        zip_with(digits, minimums, lambda digit, low: digit + low), "."
    )


def _try_parse_date_format(match: Column, date_format: str) -> Column:
    return when(
        match.rlike(f"^{_DATE_FORMATS[date_format]}$"), try_to_date(match, date_format)
    )


def _parse_date(match: Column) -> Column:
    parsed_date = coalesce(
        *(_try_parse_date_format(match, date_format) for date_format in _DATE_FORMATS)
    )
    radix = _DAY_RADICES[1]
    return let(
        datediff(parsed_date, lit(_MIN_DATE)),
        lambda days: _mixed_radix_value(
            array(floor(days / radix), days % radix), lit(_DAY_RADICES)
        ),
    )


def _format_date(match: Column, digits: Column) -> Column:
    new_date = date_add(
        lit(_MIN_DATE), (digits[0] * _DAY_RADICES[1] + digits[1]).cast("int")
    )
    return coalesce(
        *(
            when(
                _try_parse_date_format(match, date_format).isNotNull(),
                F.date_format(new_date, date_format),
            )
            for date_format in _DATE_FORMATS
        )
    )


def _email_local_chars(match: Column) -> Column:
    return _extract_matches(substring_index(match, "@", 1), "[A-Za-z0-9]")


def _alphabet_start(char: Column) -> Column:
    return when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))


def _parse_email(match: Column) -> Column:
    """Parse the local part so each character keeps its class and case. The domain is preserved."""
    chars = _email_local_chars(match)
    digits = transform(chars, lambda char: F.ascii(char) - _alphabet_start(char))
    return _mixed_radix_value(
        digits, transform(chars, lambda c: when(c >= "A", 26).otherwise(10))
    )


def _format_email(match: Column, digits: Column) -> Column:
    chars = zip_with(
        _email_local_chars(match), digits, lambda c, d: F.char(_alphabet_start(c) + d)
    )
    local_part = _substitute(substring_index(match, "@", 1), "[A-Za-z0-9]", chars)
    return concat_ws("@", local_part, substring_index(match, "@", -1))


_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_CARD_PATTERN = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_SSN_PATTERN = r"\d{3}-\d\d-\d{4}"
_DATE_PATTERN = "|".join(dict.fromkeys(_DATE_FORMATS.values()))
_NANP_PHONE_PATTERN = (
    r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
)

# International numbers vary in length, so after eight digits a match stops where other PII begins.
_NEXT_DIGIT_PATTERN = r"[ ().-]{0,2}\d"
_NO_OTHER_PII_LOOKAHEAD = (
    f"(?! (?:{_CARD_PATTERN}|{_SSN_PATTERN}|{_DATE_PATTERN}|{_NANP_PHONE_PATTERN}))"
)
_INTERNATIONAL_PHONE_PATTERN = rf"\+[1-9](?:{_NEXT_DIGIT_PATTERN}){{7}}(?:{_NO_OTHER_PII_LOOKAHEAD}{_NEXT_DIGIT_PATTERN}){{0,7}}"

# If two types match at the same position, the one listed first takes precedence.
_PII_TYPES = {
    "email": _PiiType(
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}",
        _parse_email,
        _format_email,
    ),
    "iban": _PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _parse_iban,
        _format_iban,
    ),
    "card": _PiiType(_CARD_PATTERN, _parse_card, _format_card),
    "ssn": _PiiType(_SSN_PATTERN, _parse_ssn, _format_ssn),
    "ipv4": _PiiType(
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _parse_ipv4, _format_ipv4
    ),
    "date": _PiiType(_DATE_PATTERN, _parse_date, _format_date),
    "phone": _PiiType(_NANP_PHONE_PATTERN, _parse_nanp_phone, _format_nanp_phone),
    "international_phone": _PiiType(
        _INTERNATIONAL_PHONE_PATTERN, _parse_phone, _format_phone
    ),
}

# A candidate must not be part of a longer word or number, but a date may be followed by a time.
_BOUNDARY_PATTERN = r"(?<![A-Za-z\d])(?<!\d\.)"
_CANDIDATE_PATTERN = (
    "(?:"
    + "|".join(pii_type.pattern for pii_type in _PII_TYPES.values())
    + r")(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"
)
