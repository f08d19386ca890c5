"""Format-preserving pseudonymisation of PII using only built-in Spark functions.

Each value is validated, then mapped to a valid value of the same type by a keyed permutation: a
card number becomes another number with a valid check digit, and a date becomes another date. The
mapping is deterministic across documents and runs, even for values that are punctuated differently.
It needs no lookup table and therefore no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.llm.expressions import (
    array_sum,
    let,
    find_matches,
    int_div,
    replace_matches,
)
from arbortally.llm.format_cipher import FormatPreservingCipher
from arbortally.llm.frames import with_struct_fields

# The date domain: 73,049 days covering the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_FACTORS = (17, 4297)
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# The first format that parses a date is also used to format its pseudonym.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, {_YEAR}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} {_YEAR}",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Countries whose IBANs end in a full group of four, keyed by the number of groups after the first.
# These must be matched by exact length, or the match could run into the next number or word.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN = "|".join(
    [rf"(?:{codes})\d\d(?: ?[A-Z\d]{{4}}){{{n}}}" for n, codes in _IBAN_GROUPS.items()]
    + [r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"]
)
_EMAIL = (
    r"(?:[\p{IsLatin}.]{1,32}'(?=\p{IsLatin}))?[\p{IsLatin}\d._%+-]{1,64}"
    r"@(?:[\p{IsLatin}\d-]+\.){1,8}[A-Za-z]{2,}"
)
# No 16-digit card number starts with 19xx or 20xx, so skip a preceding year as the first group.
_CARD = rf"\d{{13,19}}|(?!{_YEAR})\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}"
# An international number is matched up to the last complete group within 15 digits.
_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{9,15}|\+\d(?:(?:[ .-]| ?\(|\) ?)?\d){8,14}"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, preserving punctuation."""
    return replace_matches(value, r"\d", F.split(digits, ""))


def _permute_suffix(
    digits: Column, prefix_len: Column, cipher: FormatPreservingCipher
) -> Column:
    return F.concat(
        F.left(digits, prefix_len), cipher.digits(F.substr(digits, prefix_len + 1))
    )


def _append_luhn_digit(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    total = array_sum(F.transform(F.split(F.reverse(digits), ""), luhn_term))
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _pseudonymise_card(value: Column, cipher: FormatPreservingCipher) -> Column:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    digits = _extract_digits(value)
    payload = F.left(digits, F.length(digits) - 1)
    new_digits = let(_permute_suffix(payload, F.lit(1), cipher), _append_luhn_digit)
    return F.when(
        _append_luhn_digit(payload) == digits, _replace_digits(value, new_digits)
    )


def _pseudonymise_iban(value: Column, cipher: FormatPreservingCipher) -> Column:
    """Permute up to the last 18 digits of an IBAN, preserving the country code and any letters."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def with_check_digits(bban: Column) -> Column:
        def update_mod97(remainder: Column, character: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast(
                    "int"
                )
                % 97
            )

        characters = find_matches(F.concat(bban, country, F.lit("00")), r"\w")
        check_digits = 98 - F.aggregate(characters, F.lit(0), update_mod97)
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), bban)

    digits = _extract_digits(account)
    permuted = _permute_suffix(
        digits, F.greatest(F.length(digits) - 18, F.lit(0)), cipher
    )
    is_valid = (with_check_digits(account) == value) & (F.length(digits) >= 2)
    return F.when(is_valid, let(_replace_digits(account, permuted), with_check_digits))


def _pseudonymise_phone(value: Column, cipher: FormatPreservingCipher) -> Column:
    """Permute the ten digits of a North American number, or all but the first three of others."""
    digits = _extract_digits(value)
    length = F.length(digits)
    is_nanp = ~value.startswith("+") | (digits.startswith("1") & (length == 11))
    permuted = _permute_suffix(
        digits, F.when(is_nanp, length - 10).otherwise(3), cipher
    )
    return F.when(length.between(9, 15), _replace_digits(value, permuted))


def _pseudonymise_ssn(value: Column, cipher: FormatPreservingCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (F.split(value, "-")[i].cast("bigint") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def format_ssn(new_rank: Column) -> Column:
        new_area = int_div(new_rank, 99 * 9999) + 1
        new_area += (new_area >= 666).cast("int")
        new_group = int_div(new_rank, 9999) % 99 + 1
        new_serial = new_rank % 9999 + 1
        return F.format_string("%03d-%02d-%04d", new_area, new_group, new_serial)

    return F.when(is_valid, let(cipher.number(rank, 898 * 99, 9999), format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: FormatPreservingCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = [F.split(value, r"\.")[i] for i in range(4)]
    lower_bounds = [
        F.element_at(F.lit([0, 10, 100]), F.length(octet)) for octet in octets
    ]
    sizes = [F.element_at(F.lit([10, 90, 156]), F.length(octet)) for octet in octets]
    rank = F.lit(0)
    for octet, lower_bound, size in zip(octets, lower_bounds, sizes):
        rank = rank * size + octet.cast("int") - lower_bound

    def format_address(new_rank: Column) -> Column:
        new_octets = []
        for lower_bound, size in zip(reversed(lower_bounds), reversed(sizes)):
            new_octets.insert(0, lower_bound + new_rank % size)
            new_rank = int_div(new_rank, size)
        return F.concat_ws(".", *new_octets)

    return let(
        cipher.number(rank, sizes[0] * sizes[1], sizes[2] * sizes[3]), format_address
    )


def _pseudonymise_date(value: Column, cipher: FormatPreservingCipher) -> Column:
    def try_parse(date_format: str) -> Column:
        day = F.try_to_date(value, date_format)
        parsed = F.struct(day.alias("day"), F.lit(date_format).alias("layout"))
        return F.when(
            value.rlike(f"^{_DATE_LAYOUTS[date_format]}$") & day.isNotNull(), parsed
        )

    def permute_date(parsed: Column) -> Column:
        rank = cipher.number(
            F.datediff(parsed["day"], F.lit(_FIRST_DAY)), *_DAY_FACTORS
        )
        day = F.date_add(F.lit(_FIRST_DAY), rank.cast("int"))
        return F.call_function("date_format", day, parsed["layout"])

    return let(F.coalesce(*map(try_parse, _DATE_LAYOUTS)), permute_date)


def _pseudonymise_email(value: Column, cipher: FormatPreservingCipher) -> Column:
    """Pseudonymise the local part of an email address, preserving the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat_ws("@", let(local_part, cipher.name), domain)


@dataclass(frozen=True)
class PiiType:
    """A PII type and its regex. `pseudonym` returns null for a match that fails validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FormatPreservingCipher], Column]


# Every value contains a digit or "@". If several types match at one position, the first is used.
PII_TYPES = (
    PiiType("email", _EMAIL, _pseudonymise_email),
    PiiType("iban", _IBAN, _pseudonymise_iban),
    PiiType("card", _CARD, _pseudonymise_card),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType("phone", _PHONE, _pseudonymise_phone),
    PiiType("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    PiiType(
        "date", "|".join(dict.fromkeys(_DATE_LAYOUTS.values())), _pseudonymise_date
    ),
)


def pseudonymise(
    docs: DataFrame,
    secret: str,
    text_col: str = "text",
    kinds: Sequence[PiiType] = PII_TYPES,
) -> DataFrame:
    """Pseudonymise PII throughout `text_col` and add replacement counts (`n_email`, `n_card`, ...).

    Matches that fail validation, such as 16 digits with a bad check digit, are left unchanged. A
    key derived from `secret` is embedded in the query plan, so treat plans and event logs as being
    as sensitive as the secret itself.

    Null and empty texts pass through with counts of 0. Returns one row per input row, so duplicates
    are preserved and empty input gives empty output. Existing columns with the same names as the
    count columns are overwritten.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    text = named(text_col).cast("string")
    # Don't match inside a longer word or dotted number, but allow a time to follow a date.
    any_pii = "|".join(pii_type.pattern for pii_type in kinds)
    pattern = rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{any_pii})(?:(?=T\d)|(?![0-9A-Za-z]|(?<=\d)\.\d))"

    def pseudonymise_match(value: Column) -> Column:
        def try_type(pii_type: PiiType) -> Column:
            new = pii_type.pseudonym(
                value, FormatPreservingCipher(secret, pii_type.name)
            )
            edit = F.struct(
                F.lit(pii_type.name).alias("kind"), value.alias("old"), new.alias("new")
            )
            return F.when(value.rlike(f"^(?:{pii_type.pattern})$"), edit)

        return F.coalesce(*map(try_type, kinds))

    def apply_edits(edits: Column) -> Column:
        def count_replaced(pii_type: PiiType) -> Column:
            applied = F.filter(
                edits, lambda e: (e["kind"] == pii_type.name) & e["new"].isNotNull()
            )
            return F.size(applied).alias(f"n_{pii_type.name}")

        values = F.transform(edits, lambda edit: F.coalesce(edit["new"], edit["old"]))
        new_text = F.when(
            F.size(edits) > 0, replace_matches(text, pattern, values)
        ).otherwise(text)
        return F.struct(new_text.alias(text_col), *map(count_replaced, kinds))

    matches = F.when(text.rlike("[0-9@]"), find_matches(text, pattern)).otherwise(
        F.array()
    )
    return with_struct_fields(
        docs, let(F.transform(matches, pseudonymise_match), apply_edits)
    )
