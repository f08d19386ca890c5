"""Column expressions for parsing spreadsheet-style CSV.

Fields are comma-delimited. A quoted field extends to its closing quote, or to the end of the input
if unterminated, and embedded quotes are escaped by doubling. Whitespace is preserved, and a
backslash is not an escape character.

Spark's `from_csv` is fast, but requires a fixed schema and cannot report the field count of a
ragged record. It therefore handles well-formed records, with a regex fallback for the rest. To
extract a single field, the same regex skips the other fields without allocating their strings.
Records without quotes are simply split on commas.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arbortally.functions.encoding import BYTE_ORDER_MARK
from arbortally.functions.keys import null_if_empty

# Maximum number of fields that Spark's CSV parser accepts.
MAX_COLUMNS = 20_480

# The possessive quantifier keeps matching linear and avoids stack overflows on long inputs.
_QUOTED = r'(?:"[^"]*"?)*+'
_FIELD = rf"{_QUOTED}[^,]*+"
_FIELD_AFTER_COMMA = rf",({_FIELD})"
_RECORD = rf"(?=[^\n]){_QUOTED}[^,\n]*(?:,{_QUOTED}[^,\n]*)*+"
# Matches records in which every quote belongs to a fully quoted field.
_WELL_QUOTED = r'\A[^"]*+(?:(?<![^,])(?:"[^"]*+")++(?![^,])[^"]*+)*+\z'


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_records(text: Column) -> Column:
    """Split file contents into records on unquoted LFs, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split any record into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def has_field_count(record: Column, n_fields: Column) -> Column:
    """Return true if `split_fields` would yield exactly `n_fields` fields (must be at least 1)."""
    n_commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    matches_regex = F.rlike(record, _skip_fields_pattern(n_fields - 1, rf"{_FIELD}\z"))
    return F.when(record.contains('"'), matches_regex).otherwise(
        n_commas == n_fields - 1
    )


def extract_field(record: Column, position: Column) -> Column:
    """Return the field at a zero-based position with its quotes; empty or null if out of range."""
    regex_field = F.call_function(
        "regexp_extract", record, _skip_fields_pattern(position, f"({_FIELD})")
    )
    delimiter = F.lit(",")
    index = position.cast("int")
    padded = F.concat(record, F.repeat(delimiter, index))
    prefix = F.call_function("substring_index", padded, delimiter, index + 1)
    field = F.when(record.contains('"'), regex_field).otherwise(
        F.substring_index(prefix, ",", -1)
    )
    return F.when(position >= 0, field)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.substr(field, F.lit(2))
    has_only_closing_quote = F.instr(inner, '"') == F.length(inner)
    return (
        F.when(~field.startswith('"'), field)
        .when(has_only_closing_quote, F.substring_index(inner, '"', 1))
        .otherwise(F.regexp_replace(inner, '"("?)', "$1"))
    )


def parse_if_plain(record: Column, n_fields: int) -> Column:
    """Parse a record with `from_csv` for `parse_fields`; return null if Spark would misparse it.

    Spark's parser finds no fields in an empty record, handles stray quotes differently, drops NUL
    and a leading U+FEFF, treats U+FFFF as a line ending, and fails on more than `MAX_COLUMNS`
    fields. It matches the regex fallback on all other records, so the choice of parser never
    affects the result.
    """
    is_supported = (
        F.octet_length(record).between(2, MAX_COLUMNS - 1)
        & ~record.startswith(BYTE_ORDER_MARK)
        & ~record.contains(chr(0))
        & ~record.contains(chr(0xFFFF))
        & (~record.contains('"') | record.rlike(_WELL_QUOTED))
    )
    schema = "".join(f"c{i} string, " for i in range(n_fields)) + "ragged string"
    options = {"escape": '"', "columnNameOfCorruptRecord": "ragged"}
    return F.when(is_supported, F.from_csv(record, schema, options))


def parse_fields(record: Column, parsed_col: str, n_fields: int) -> Column:
    """Return all field values of any record, converting empty fields (quoted or not) to null.

    `parsed_col` names the column holding the result of `parse_if_plain(record, n_fields)`.
    """
    is_well_formed = F.isnotnull(parsed_col) & F.isnull(f"{parsed_col}.ragged")
    parsed_fields = F.array(*[f"{parsed_col}.c{i}" for i in range(n_fields)])
    return F.when(is_well_formed, parsed_fields).otherwise(
        F.transform(split_fields(record), null_if_empty)
    )


def _skip_fields_pattern(n_fields: Column, suffix: str) -> Column:
    """Build a regex that skips `n_fields` fields and then matches `suffix`.

    Spark recompiles the regex only when it changes.
    """
    return F.concat(
        F.lit(rf"\A(?:{_FIELD},){{"), n_fields.cast("string"), F.lit(f"}}+{suffix}")
    )
