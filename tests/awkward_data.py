"""Generators for edge-case test tables. All data, including the corrupt text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_LINES = {"file_name": _TEXT, "line_no": _LONG, "line": _TEXT}

TABLE_SCHEMAS = {
    "trees_2015_lines": _LINES,
    "trees_2016_lines": _LINES,
    "treatments": {
        "tree_id": _LONG,
        "campaign": _INT,
        **dict.fromkeys(
            ["borough", "no_civiq", "street", "species", "nom_parc"], _TEXT
        ),
        **dict.fromkeys(["dbh", "x", "y"], _DOUBLE),
        **dict.fromkeys(["treated_at", "received_at"], _TIME),
        "remark": _TEXT,
    },
    "treatment_changes": {
        "change_id": _LONG,
        "changed_at": _TIME,
        "change_kind": _TEXT,
        "campaign": _INT,
        "tree_id": _LONG,
        "borough": _TEXT,
        "nom_parc": _TEXT,
        "dbh": _DOUBLE,
    },
    "crew_uploads": {
        "upload_id": _LONG,
        "file_name": _TEXT,
        "sent_at": _TIME,
        "content": pa.binary(),
    },
    "park_register": {
        "park_id": _LONG,
        "nom_parc": _TEXT,
        "borough": _TEXT,
        "area_m2": _DOUBLE,
    },
    "archived_reports": {
        "edition_id": _LONG,
        "campaign": _INT,
        "report": _TEXT,
        "line_no": _LONG,
        "line": _TEXT,
    },
    "name_pairs": {
        "pair_id": _LONG,
        "name_a": _TEXT,
        "name_b": _TEXT,
        "same_park": pa.bool_(),
        "held_out": pa.bool_(),
    },
}

NAMES = [
    *["ORME", "ORME (S2)", "ORME, PARC", "ORME-EST", "ORMEAU", "Orme", "ORNE", "ORME "],
    *[
        "Parc du Pré",
        "PRE, PARC DU",
        "PRE\N{COMBINING ACUTE ACCENT}, PARC DU",
        "ÉRABLE",
        "ZONE",
    ],
    *[
        'LE "GRAND", PARC',
        '"',
        "BACK\\SLASH",
        "A, B, C",
        "ŒIL",
        "12,34",
        "Nom_parc",
        "9E AVENUE",
    ],
    *[
        "NA",
        "null",
        " ",
        "-",
        "\N{DECIDUOUS TREE}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    ],
    *["LONG " * 80 + "A", "LONG " * 80 + "B"],
]
_HOT_NAME = "ORME, PARC"
_BOROUGHS = ["Nord", "nord", "Sud, bas", "", None]
_START = datetime(2016, 7, 25, tzinfo=UTC)

_HEADER_2015 = "borough,tree_id,street,No_Civiq,species,dbh,Nom_parc,treated_on,x,y"
_HEADER_2016 = (
    "tree_id,borough,crew,No_Civiq,street,species,Nom_parc,dbh,treated_on,x,y,remark"
)
_OTHER_HEADERS = [
    '"Nom_parc","tree_id",remark',
    "tree_id,NOM_PARC",
    "x,Nom_parc,Nom_parc,,a.b",
]
_CSV_VALUES = {
    "tree_id": ["7", "0042", "-3", "10000000000", ""],
    "crew": ["1", "+2", "2147483647", ""],
    "No_Civiq": ["0042", "12", ""],
    "dbh": ["31.5", "31,5", "n/d", "12D", " 4", "1e2", ".5", "NaN", ""],
    "treated_on": ["2016-06-01", "2016-02-30", "2016", "2016-6-1", ""],
    "x": ["1", "2.5", "99999999999999999999"],
    "y": ["2015-01-01", ""],
    "species": [""],
}


def generate_tables(seed=7):
    rng = random.Random(seed)
    return {
        "trees_2015_lines": _generate_delivery(rng, _HEADER_2015),
        "trees_2016_lines": _generate_delivery(rng, _HEADER_2016),
        "treatments": _generate_treatments(rng),
        "treatment_changes": _generate_changes(rng),
        "crew_uploads": _generate_uploads(rng),
        "park_register": [
            (i, name, rng.choice(_BOROUGHS), None)
            for i, name in enumerate([*NAMES[::3], "ORME", "UNTREATED", "", None])
        ],
        "archived_reports": _generate_archived_reports(rng),
        "name_pairs": [
            (
                i,
                _random_name(rng),
                _random_name(rng),
                rng.choice([True, False, None]),
                i % 4 == 0,
            )
            for i in range(60)
        ],
    }


def to_arrow(table_name, rows):
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, rows_by_table):
    """Write every table to `data_dir`; tables missing from `rows_by_table` are written empty."""
    for table_name in TABLE_SCHEMAS:
        arrow_table = to_arrow(table_name, rows_by_table.get(table_name, []))
        pq.write_table(
            arrow_table, f"{data_dir}/{table_name}.parquet", row_group_size=100
        )
    return str(data_dir)


def _random_name(rng):
    return rng.choice(
        [_HOT_NAME, rng.choice([None, ""]), rng.choice(NAMES), rng.choice(NAMES)]
    )


def _quote(value):
    return '"' + value.replace('"', '""') + '"'


def _generate_record(rng, header, text_values):
    """Generate a CSV record, sometimes with a wrong field count or an unquoted park name comma."""
    fields = []
    for column in header.replace('"', "").split(","):
        is_park = column.lower() == "nom_parc"
        value = (
            (_random_name(rng) or "")
            if is_park
            else rng.choice(_CSV_VALUES.get(column, text_values))
        )
        needs_quotes = value.startswith('"') or "," in value or "\n" in value
        omit_quotes = is_park and '"' not in value and rng.random() < 0.1
        is_quoted = (needs_quotes or rng.random() < 0.2) and not omit_quotes
        fields.append(_quote(value) if is_quoted else value)
    return ",".join(
        rng.choice([fields] * 10 + [fields[:-1], fields[:2], [*fields, ""]])
    )


def _generate_delivery(rng, default_header):
    files = {"only_header.csv": [default_header + ",unused"], "blank.csv": ["", "  "]}
    file_names = ["usual.csv", "_odd name+%20=é/.csv", "", ".hidden", "0042"]
    for name, header in zip(
        file_names, [default_header] * 2 + _OTHER_HEADERS, strict=True
    ):
        body = [
            _generate_record(rng, header, ["", "a b", ' 5" ', "c\\", "d,e"])
            for _ in range(45)
        ]
        truncated = [
            line[: rng.randrange(1, len(line) + 1)] for line in body[:4] if line
        ]
        body += [
            *truncated,
            *body[:2],
            header,
            header,
            "",
            " ",
            "\t",
            "," * header.count(","),
        ]
        rng.shuffle(body)
        files[name] = [""] * rng.choice([0, 1, 30]) + [header, *body]
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows += [
        ("gaps.csv", 3 + 7 * i, line) for i, line in enumerate(files["usual.csv"][:40])
    ]
    rng.shuffle(rows)
    return rows


def _generate_treatments(rng):
    rows = []
    for _ in range(500):
        campaign = rng.choice([2009, 2010, 2012, 2014, 2015, 2015, 2016, 2016, 2017])
        park_name = rng.choice([_random_name(rng)] * 20 + ["TWO\nLINES", "CR\rINSIDE"])
        treated_at = _START + timedelta(hours=rng.randrange(0, 96, 6))
        delay = timedelta(
            hours=rng.choice([-3, 0, 168]), microseconds=rng.choice([0, 1])
        )
        rows.append(
            (
                rng.choice([None, 0, 9, 10, *rng.sample(range(300), 30)]),
                campaign,
                rng.choice(_BOROUGHS),
                rng.choice(["0042", "42", "12A", "9", "10", "", None]),
                rng.choice(["Rue A", "rue a", "", None]),
                rng.choice(["ASH", None]),
                park_name,
                rng.choice([31.5, 0.0, None]),
                1.0,
                None,
                rng.choice([treated_at] * 9 + [None]),
                treated_at + delay,
                rng.choice([None, None, "", "a\nb"]),
            )
        )
    redelivered_rows = [
        (*row[:11], row[11] + timedelta(days=30), row[12]) for row in rows[:25]
    ]
    return rows + rows[15:40] + redelivered_rows


def _generate_changes(rng):
    rows = [
        (
            change_id,
            _START + timedelta(days=rng.randrange(3)),
            rng.choice(
                ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", None]
            ),
            rng.choice([2015, 2016, 2016, 2020, None]),
            rng.choice([None, *range(14)]),
            rng.choice(_BOROUGHS),
            _random_name(rng),
            rng.choice([1.5, None]),
        )
        for change_id in rng.sample(range(1000), 150)
    ]
    return rows + rows[:20]


def _generate_uploads(rng):
    contents = [
        b"",
        b"\xef\xbb\xbf",
        b"\n\r\n",
        b" \nx",
        b"Nom_parc",
        b'Nom_parc\n"never\nclosed',
    ]
    contents += [b"\xef\xbb\xbfNom_parc\n\xc9RABLE", b'Nom_parc\n""\n \n\nA\rB\r\r\n']
    for _ in range(40):
        header = rng.choice([_HEADER_2016, *_OTHER_HEADERS])
        body = [
            _generate_record(rng, header, ["", "a\nb", "c\r\n\r\nd", '5" é'])
            for _ in range(5)
        ]
        text = rng.choice(["\n", "\r\n"]).join(
            [*rng.choice([[], [""]]), header, *body, "", ""]
        )
        encoding = rng.choice(["utf-8", "utf-8-sig", "latin-1"])
        contents.append(rng.choice([text, text.rstrip()]).encode(encoding, "replace"))
    upload_ids = rng.sample(range(1000), len(contents))
    return [
        (
            i,
            f"sheet{rng.randrange(25)}.csv",
            _START + timedelta(days=rng.randrange(2)),
            content,
        )
        for i, content in zip(upload_ids, contents, strict=True)
    ]


def _generate_archived_reports(rng):
    malformed = [
        "",
        "A, 7",
        "A,1.0",
        ",5",
        "A,",
        "7",
        "A," + "9" * 19,
        "A,\N{THAI DIGIT ONE}",
    ]
    rows = [
        (100, 2005, "other", 1, "A,1"),
        (101, 2005, "counts", 1, "A"),
        (102, 2005, "parks", 1, ""),
        (103, 2016, "counts", 1, f"{_HOT_NAME},1"),
    ]
    for edition in range(16):
        counts = [(name, rng.randrange(1, 5)) for name in sorted(rng.sample(NAMES, 13))]
        top_counts = sorted(counts, key=lambda entry: -entry[1])[:10]
        reports = {
            "parks": [name for name, _ in counts],
            "counts": [f"{name},{n:02}" for name, n in counts],
            "top": [f"{name},{n:02}" for name, n in top_counts],
        }
        lines = reports[rng.choice(list(reports))]
        index = rng.randrange(len(lines) - 1)
        first, second = lines[index : index + 2]
        mutations = [[first, second], [second, first], [first], [first, first, second]]
        lines[index : index + 2] = rng.choice([*mutations, [first, *malformed, second]])
        for report, lines in reports.items():
            rows += [
                (edition, 2006, report, 1 + 3 * i, line) for i, line in enumerate(lines)
            ]
    rng.shuffle(rows)
    return rows
