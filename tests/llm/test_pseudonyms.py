"""Tests for PII pseudonymisation. All personal data is synthetic."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from arbortally.llm.format_cipher import FormatPreservingCipher
from arbortally.llm.pseudonyms import PII_TYPES, pseudonymise
from tests.llm.support import documents, is_native_and_narrow, generate_text

PII_VALUES = {
    "email": [
        "jo.ann42@mail.example.com",
        "JO.ANN42@MAIL.EXAMPLE.COM",
        "zoë@example.org",
    ],
    "iban": ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "ssn": ["123-45-6789"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "+44 20 7946 0958"],
    "ip": ["192.0.2.17", "203.0.113.255"],
    "date": [
        "1990-03-04",
        "04.03.1990",
        "03/04/1990",
        "March 4, 1990",
        "25/12/2001",
        "3/4/1990",
    ],
}
PII_VALUES["email"] += ["pat.o'neil@example.com"]
PII_VALUES["iban"] += ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"]
PII_VALUES["iban"] += ["MU17 BOMM 0101 1010 3030 0200 000M UR"]
PII_VALUES["card"] += ["4111 1111 1111 1111"]
PII_VALUES["phone"] += ["+44 (0)20 7946 0958"]
INVALID_PII = "4111111111111112 666-45-6789 300.1.2.3 1.2.3.4.5 2023-02-29 GB83WEST12345698765432 v2.0"
LONG = (
    generate_text(1, 30_000)
    + " 😀 192.0.2.17 4111111111111111!! +1 (202) 555-0143 1990-03-04T10:00"
)
TEXTS = [
    None,
    "",
    INVALID_PII,
    LONG,
    LONG,
    *(value for values in PII_VALUES.values() for value in values),
]
# PII values next to words and numbers that could be matched as part of the value.
PII_IN_CONTEXT = [
    ("call ", "+44 20 7946 0958", " 2020 was good"),
    ("in 2020 ", "4111 1111 1111 1111", " paid"),
    ("", "ES91 2100 0418 4502 0005 1332", " 100 euros"),
    ("", "BE68 5390 0754 7034", " BANK"),
    ("", "GB82 WEST 1234 5698 7654 32", " EUR"),
    ("", "zoë@example.org", ".2020"),
    ("'", "zoë@example.org", "'"),
]
TEXTS += ["".join(parts) for parts in PII_IN_CONTEXT]


@pytest.fixture(scope="module")
def result(spark):
    return pseudonymise(
        documents(spark, [(None, text) for text in TEXTS], "n_ip", "row"), "test"
    )


@pytest.fixture(scope="module")
def rows(result):
    return dict(zip(TEXTS, result.collect(), strict=True))


def digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub(r"\d", "9", re.sub(r"[^\W\d]", lambda m: "aA"[m[0].isupper()], text))


def test_replaces_each_value_and_preserves_format(rows):
    for pii_type, values in PII_VALUES.items():
        for value in values:
            row = rows[value]
            assert row.text != value
            assert pii_type == "date" or shape(row.text) == shape(value)
            assert {t.name for t in PII_TYPES if row[f"n_{t.name}"]} == {pii_type}


def test_pseudonyms_are_valid_values(rows):
    for value in PII_VALUES["card"]:
        luhn_terms = [
            int(d) * (1 + i % 2) for i, d in enumerate(digits(rows[value].text)[::-1])
        ]
        assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    iban = rows[PII_VALUES["iban"][1]].text
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(ip_address(rows[value].text) for value in PII_VALUES["ip"])
    assert datetime.strptime(rows["25/12/2001"].text, "%d/%m/%Y")


def test_pseudonyms_are_consistent_across_formats(rows):
    for pii_type, n_variants in (("card", 2), ("iban", 2), ("phone", 3)):
        assert (
            len(
                {
                    digits(rows[value].text)[-10:]
                    for value in PII_VALUES[pii_type][:n_variants]
                }
            )
            == 1
        )
    assert (
        rows[PII_VALUES["email"][0]].text.upper() == rows[PII_VALUES["email"][1]].text
    )
    new_date = date.fromisoformat(rows["1990-03-04"].text)
    assert rows["04.03.1990"].text == f"{new_date:%d.%m.%Y}"
    assert rows["3/4/1990"].text == f"{new_date.month}/{new_date.day}/{new_date.year}"
    assert (
        rows["March 4, 1990"].text == f"{new_date:%B} {new_date.day}, {new_date.year}"
    )
    expected = LONG
    for value in ("192.0.2.17", "4111111111111111", "+1 (202) 555-0143", "1990-03-04"):
        expected = expected.replace(value, rows[value].text)
    assert rows[LONG].text == expected


@pytest.mark.parametrize("before, value, after", PII_IN_CONTEXT)
def test_detects_pii_in_ambiguous_context(rows, before, value, after):
    assert rows[before + value + after].text == before + rows[value].text + after


def test_preserves_non_pii_data(spark, result, rows):
    assert [rows[text].text for text in (None, "", INVALID_PII)] == [
        None,
        "",
        INVALID_PII,
    ]
    assert (rows[None].n_ip, rows[INVALID_PII].n_card, rows[None].row) == (0, 0, "mine")
    assert is_native_and_narrow(result)
    assert (
        pseudonymise(documents(spark, []), "test", kinds=PII_TYPES[-2:-1]).collect()
        == []
    )


def test_ciphers_are_keyed_permutations(spark):
    cipher = FormatPreservingCipher("test", "any")
    padded_id = F.format_string("%03d", "id")
    result_df = spark.range(1000).select(
        padded_id,
        cipher.digits(padded_id),
        cipher.name(padded_id),
        FormatPreservingCipher("other", "any").digits(padded_id),
    )
    plaintexts, *ciphertexts = zip(*result_df.collect())
    assert all(sorted(values) == list(plaintexts) for values in ciphertexts)
    for a, b in (
        (plaintexts, ciphertexts[0]),
        (plaintexts, ciphertexts[1]),
        (ciphertexts[0], ciphertexts[2]),
    ):
        assert sum(x == y for x, y in zip(a, b)) < 10
