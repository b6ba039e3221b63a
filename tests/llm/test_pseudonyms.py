"""Test that pseudonyms are valid, one-to-one, keyed and consistent. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from quayside.llm.pseudonyms import FEISTEL_ROUNDS, feistel, pseudonymize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_df_with_extra_columns,
    edge_case_documents,
    random_text,
)
from tests.samples import make_df

SECRET_KEY = "made up for the test"


def passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", text)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def format_mask(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def samples_by_kind() -> dict[str, tuple]:
    """Map each PII kind to a validator and a list of distinct valid values."""
    randrange = Random(0).randrange
    indices = range(150)
    candidates = (
        randrange(2 * 10**power, 7 * 10**power)
        for power in range(12, 19)
        for _ in indices
    )
    cards = filter(passes_luhn, map(str, candidates))
    ibans = (
        f"DE{checksum:02d}{account:018d}"
        for account in range(60)
        for checksum in range(2, 99)
    )
    return {
        "card": (passes_luhn, [*cards, "4111 1111 1111 1111", "3782-822463-10005"]),
        "iban": (is_iban, [*filter(is_iban, ibans), "GB82 WEST 1234 5698 7654 32"]),
        "ssn": (
            re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
            [f"{area:03d}-45-6789" for area in range(1, 900) if area != 666],
        ),
        "ipv4": (
            IPv4Address,
            [".".join(str(randrange(256)) for _ in range(4)) for _ in indices],
        ),
        "date": (
            date.fromisoformat,
            [str(date(1900, 1, 1) + timedelta(days)) for days in range(0, 73049, 184)],
        ),
        "phone": (
            re.compile(r"(\+1 ?)?\(?[2-9]\d\d\W*[2-9]\d\d\W?\d{4}").fullmatch,
            [
                *(f"+1 ({randrange(200, 999)}) 555-{n:04d}" for n in indices),
                "212.555.0199",
                "+12125550198",
            ],
        ),
        "international_phone": (
            re.compile(r"\+4[49][ \d]+").fullmatch,
            ["+44 20 7946 0958", "+4930901820", "+4915123456789"],
        ),
        "email": (
            re.compile(r".*@mail3\.example\.com").fullmatch,
            [f"Kim.o_lee+{n}@mail3.example.com" for n in indices],
        ),
    }


def collect_pseudonymized(
    spark, texts: list[str | None], key: str = SECRET_KEY
) -> list[tuple[str, list[str]]]:
    result_df = pseudonymize(
        make_df_with_extra_columns(spark, list(enumerate(texts))),
        key,
        kinds_column="kinds",
    )
    return [(row.text, row.kinds) for row in sorted(result_df.collect())]


def test_pseudonyms_are_unique_valid_and_format_preserving_for_every_kind(spark):
    cases = [
        (kind, is_valid, v)
        for kind, (is_valid, values) in samples_by_kind().items()
        for v in values
    ]
    results = collect_pseudonymized(spark, [f"({value})." for *_, value in cases])
    for (kind, is_valid, value), (text, kinds) in zip(cases, results):
        pseudonym = text[1:-2]
        assert kinds == [kind], value
        assert (
            is_valid(pseudonym)
            and format_mask(pseudonym) == format_mask(value)
            and pseudonym != value
        )
    assert len({text for text, _ in results}) == len(cases)


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_key(
    spark,
):
    cards = ["pay 4111111111111111", "4111-1111-1111-1111 again"]
    phones = ["(212) 555-0199", "call 212-555-0199"]
    date_formats = [
        "%Y-%m-%dT10:00",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    dates = [date(1984, 3, 25).strftime(fmt) for fmt in date_formats]
    texts = [text for text, _ in collect_pseudonymized(spark, cards + phones + dates)]

    assert len({re.sub(r"\D", "", text) for text in texts[:4]}) == 2
    (parsed_date,) = {
        datetime.strptime(text, fmt).date()
        for text, fmt in zip(texts[4:], date_formats)
    }
    assert parsed_date != date(1984, 3, 25)
    assert (
        collect_pseudonymized(spark, cards[:1], "another made-up key")[0][0] != texts[0]
    )


def test_values_failing_validation_are_unchanged(spark):
    texts = [
        "4111111111111112 x4111111111111111 0.4111111111111111 41111111111111110000000",
        "1700000000004 passes the Luhn check but is a time in milliseconds",
        "000-12-3456 666-12-3456 900-12-3456 123-00-4567 DE00000000000000000000",
        "256.1.1.1 1.2.3.4.5 01.2.3.4 version 2.0. (112) 555-0199",
        "2023-02-29 2023-13-01 1899-12-31 2100-01-01 31.04.2020 0000-00-00 a@b ...@example.com",
    ]
    assert collect_pseudonymized(spark, texts) == [(text, []) for text in texts]


def test_pii_is_detected_next_to_other_numbers_and_words(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    phone = "+49 30 901820"
    lines = [
        ["2024", card],
        [iban, "EUR"],
        [iban, "2024", "PAID"],
        [iban, card],
        ["AB12", card],
        [phone, card],
        [phone, "123-45-6789"],
        [phone, "1984-03-25"],
        # The 16 digits spanning the boundary between these two cards also pass the Luhn check.
        ["4242 4242 4242 4242"] * 2,
    ]
    parts = sorted({part for line in lines for part in line})
    results = collect_pseudonymized(spark, parts + [" ".join(line) for line in lines])
    by_part = dict(zip(parts, results))
    assert results[len(parts) :] == [
        (
            " ".join(by_part[part][0] for part in line),
            [k for part in line for k in by_part[part][1]],
        )
        for line in lines
    ]


def test_replaces_all_values_in_pii_only_text(spark):
    (single, _), (repeated, kinds) = collect_pseudonymized(
        spark, ["+1 (208) 555-1177 " * n for n in (1, 5000)]
    )
    assert repeated == single * 5000 and kinds == ["phone"] * 5000


def test_replaces_pii_at_both_ends_of_long_text(spark):
    filler = random_text(1, 200_000)
    values = "+1 (208) 555-1177 4111111111111111 10.20.30.40 kim@example.org"
    (short_text, kinds), (long_text, _) = collect_pseudonymized(
        spark, [values, f"{values} {filler} {values}"]
    )
    assert kinds == ["phone", "card", "ipv4", "email"]
    assert long_text == f"{short_text} {filler} {short_text}"


@pytest.mark.parametrize("rows", [edge_case_documents(), []])
def test_rows_without_pii_are_unchanged_and_schema_is_preserved(spark, rows):
    docs_df = make_df_with_extra_columns(spark, rows)
    result_df = pseudonymize(docs_df, SECRET_KEY)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.collect(), docs_df.collect())
    assert_no_python_udfs(result_df)


def test_feistel_is_a_permutation_and_matches_reference_implementation(spark):
    radices = [3, 7, 4]

    def sha256_hex(*parts) -> str:
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    def reference_feistel(digits: list[int]) -> list[int]:
        for round_idx in range(FEISTEL_ROUNDS):
            seed = sha256_hex(
                "s",
                round_idx,
                "3,7,4",
                ",".join(map(str, digits[1 - round_idx % 2 :: 2])),
            )
            for pos in range(round_idx % 2, len(digits), 2):
                digits[pos] = (
                    digits[pos] + int(sha256_hex(seed, pos)[:15], 16)
                ) % radices[pos]
        return digits

    inputs = [list(digits) for digits in product(*map(range, radices))]
    df = make_df(spark, "digits array<long>", zip(inputs))
    permuted_df = df.select(feistel(df.digits, lit(radices), lit("s")))
    actual = [row[0] for row in permuted_df.collect()]
    assert sorted(actual) == inputs
    assert actual == [reference_feistel(list(digits)) for digits in inputs]


def test_empty_key_is_rejected(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_df_with_extra_columns(spark, []), "")
