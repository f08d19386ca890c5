import csv
import io
import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from arbortally.functions import csv_text, encoding, value_types
from arbortally.functions.names import fingerprint
from arbortally.functions.report_lines import parse_count_line, render_line
from tests.support import csv_fields


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, type_name="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {type_name}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def _random_record(rng, alphabet):
    """Generate a synthetic CSV record with random fields drawn from `alphabet`."""
    n_fields = rng.randrange(1, 6)
    fields = [
        "".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(n_fields)
    ]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if field.startswith('"')
            or "," in field
            or "\n" in field
            or rng.random() < 0.3
            else field
        )
        for field in fields
    )


def test_split_fields_matches_csv_module_on_complete_and_truncated_lines(apply):
    rng = random.Random(1)
    lines = [_random_record(rng, 'a é,"\\\t🌳') for _ in range(1500)]
    lines += [line[: rng.randrange(len(line) + 1)] for line in lines]
    assert apply(csv_text.split_fields, lines) == [csv_fields(line) for line in lines]


@pytest.mark.parametrize("width", [1, 3])
def test_fast_parser_with_fallback_matches_csv_module(spark, width):
    rng = random.Random(width)
    alphabets = ['a é,"\\\t#🌳'] * 3 + ['a,"' + chr(0) + chr(0xFFFF) + chr(0xFEFF)]
    lines = [_random_record(rng, rng.choice(alphabets)) for _ in range(6000)]
    lines += [line[: rng.randrange(len(line) + 1)] for line in lines] + ["," * 30_000]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    parsed_df = df.withColumn("parsed", csv_text.parse_if_plain(F.col("line"), width))
    actual = parsed_df.select(
        csv_text.parse_fields(F.col("line"), "parsed", width)
    ).collect()
    expected = [[field or None for field in csv_fields(line)] for line in lines]
    assert [row[0] for row in actual] == expected


def test_fast_and_fallback_parsers_match_on_lines_with_stray_quotes(spark):
    lines = [
        ("".join(chars),) for size in range(8) for chars in product('a ,"', repeat=size)
    ]
    line_col = F.col("line")
    df = spark.createDataFrame(lines, "line string")
    comparison_df = df.withColumn(
        "parsed", csv_text.parse_if_plain(line_col, 2)
    ).select(
        csv_text.parse_fields(line_col, "parsed", 2), csv_text.split_fields(line_col)
    )
    assert all(
        actual == [field or None for field in expected]
        for actual, expected in comparison_df.collect()
    )


def test_split_records_matches_csv_module_on_multiline_input(apply):
    rng = random.Random(2)
    texts = [
        "\n".join(_random_record(rng, 'a ,"\n') for _ in range(4)) for _ in range(500)
    ]
    texts += [text[: rng.randrange(len(text) + 1)] for text in texts]

    def parse_records(text):
        return F.transform(csv_text.split_records(text), csv_text.split_fields)

    expected = [
        [record for record in csv.reader(io.StringIO(text)) if record] for text in texts
    ]
    assert apply(parse_records, texts) == expected


def test_very_long_fields_and_records_are_not_truncated(apply):
    long_field = '"' + 'a"",' * 200_000 + '",b'
    many_fields = "x," * 200_000
    assert apply(csv_text.split_fields, [long_field]) == [['a",' * 200_000, "b"]]
    assert apply(csv_text.split_records, [many_fields + "\ny"]) == [[many_fields, "y"]]


def test_decoding_matches_python(apply):
    # Synthetic byte sequences, including surrogates, overlong encodings and out-of-range code points.
    fragments = [
        b"a",
        b"\r",
        b"\n",
        "é🌳�".encode(),
        b"\xef\xbb\xbf",
        b"\xe9",
        b"\x80",
        b"\x00",
    ]
    fragments += [b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80", b"\xe2\x82"]
    rng = random.Random(3)
    contents = [
        b"".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(1500)
    ]

    def decode_in_python(content):
        try:
            result = (
                "UTF-8",
                content.startswith(b"\xef\xbb\xbf"),
                content.decode("utf-8-sig"),
            )
        except UnicodeDecodeError:
            result = "ISO-8859-1", False, content.decode("latin-1")
        return result[0], result[1], result[2].replace("\r\n", "\n")

    def decode_in_spark(content):
        column_fns = (
            encoding.detect_encoding,
            encoding.has_byte_order_mark,
            encoding.decode_text,
        )
        return F.struct(*[column_fn(content) for column_fn in column_fns])

    assert list(map(tuple, apply(decode_in_spark, contents, "binary"))) == list(
        map(decode_in_python, contents)
    )


@pytest.mark.parametrize(
    ("type_name", "cases"),
    [
        (
            "int",
            {
                "007": 7,
                "-1": -1,
                "2147483648": None,
                "1.0": None,
                " 1": None,
                "1\n": None,
            },
        ),
        ("bigint", {"2147483648": 2147483648, "9" * 20: None, "": None}),
        ("double", {"1e2": 100.0, ".5": 0.5, "31,5": None, "12D": None, "NaN": None}),
        ("date", {"2016-02-29": date(2016, 2, 29), "2015-02-29": None, "2016": None}),
    ],
)
def test_type_parsing_is_strict(apply, type_name, cases):
    assert apply(lambda text: value_types.try_parse_as(text, type_name), cases) == list(
        cases.values()
    )


def test_infers_narrowest_compatible_type(apply):
    cases = {
        "0042": "int",
        "2147483648": "bigint",
        "9" * 20: "double",
        "2016-06-01": "date",
    }
    cases |= {"1.5": "double", "12A": "string", None: "string"}
    actual = apply(
        lambda text: value_types.narrowest_type(value_types.compatible_type_mask(text)),
        cases,
    )
    assert actual == list(cases.values())


def test_fingerprints(apply):
    cases = {
        "Parc du Pré": "DU PARC PRE",
        "PRE\N{COMBINING ACUTE ACCENT},\N{NO-BREAK SPACE}PARC DU": "DU PARC PRE",
        "l'œil (T3) l": "L L T3 ŒIL",
        "Straße_2": "2 STRASSE",
        "한": "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG NIEUN}",
        " -🌳²": "",
        None: None,
    }
    assert apply(fingerprint, cases) == list(cases.values())


def test_report_line_renders_null_as_empty_field(apply):
    assert apply(lambda value: render_line(F.lit(1), value, F.lit("a, b")), [None]) == [
        "1,,a, b"
    ]


def test_count_lines_split_at_the_last_comma(apply):
    cases = {
        "A, B,7": ("A, B", 7),
        ",,007": (",", 7),
        "🌳," + "9" * 18: ("🌳", 10**18 - 1),
    }
    cases |= dict.fromkeys(
        ["A, 7", "A,1.0", ",7", "7", "A,", "", "A,7\n", "A," + "9" * 19]
    )
    assert apply(parse_count_line, cases) == list(cases.values())
