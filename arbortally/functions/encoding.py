"""Encoding detection and decoding for files with no declared encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def detect_encoding(content: Column) -> Column:
    """Return UTF-8 if the content is valid UTF-8, otherwise ISO-8859-1, which accepts any bytes."""
    return F.when(_is_utf8(content), UTF_8).otherwise(LATIN_1)


def has_byte_order_mark(content: Column) -> Column:
    return content.cast("string").startswith(BYTE_ORDER_MARK) & _is_utf8(content)


def decode_text(content: Column) -> Column:
    """Decode bytes using the detected encoding, strip a leading BOM and normalize CRLF to LF."""
    utf8_text = content.cast("string")
    text = (
        F.when(~_is_utf8(content), F.decode(content, LATIN_1))
        .when(utf8_text.startswith(BYTE_ORDER_MARK), F.substr(utf8_text, F.lit(2)))
        .otherwise(utf8_text)
    )
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))
