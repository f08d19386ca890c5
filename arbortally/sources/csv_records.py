"""Extract records from CSV lines with headers attached.

Each record is a single line, and an unclosed quote ends at the end of that line.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.csv_text import is_blank


class Reading(Enum):
    """Controls which lines are records. Blank lines and the header itself are always dropped."""

    LENIENT = "lenient"
    """Keep all remaining lines regardless of field count, including repeated headers."""
    STRICT = "strict"
    """Keep lines that match the header's field count, including repeated headers."""
    POSITIONAL = "positional"
    """Keep all lines except repeated headers, as needed for concatenated exports."""
    CLEAN = "clean"
    """Keep lines that match the header's field count, excluding repeated headers."""

    @property
    def keeps_header_copies(self) -> bool:
        return self in (Reading.LENIENT, Reading.STRICT)

    def keeps(self, fits_header: Column | None = None) -> Column:
        """Return a predicate matching the lines that this mode treats as records.

        For lines without `fields`, `fits_header` indicates whether the field count matches the header.
        """
        if fits_header is None:
            fits_header = extra_field_count() == 0
        if self.keeps_header_copies:
            is_data = F.col("line_no") != F.col("header_line_no")
        else:
            is_data = F.col("line") != F.col("header")
        is_record = is_data & ~is_blank(F.col("line"))
        return (
            is_record & fits_header
            if self in (Reading.STRICT, Reading.CLEAN)
            else is_record
        )


def records(lines_df: DataFrame, mode: Reading) -> DataFrame:
    return lines_df.filter(mode.keeps())


def field_by_name(name: Column | str) -> Column:
    """Return the first field whose header exactly matches `name`, or null if missing or empty."""
    return field_at(F.array_position("header_names", name).cast("int") - 1)


def field_at(index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if missing or empty."""
    return F.get("fields", index)


def extra_field_count() -> Column:
    """Return the line's field count minus its header's; negative if the line has fewer fields."""
    return F.array_size("fields") - F.array_size("header_names")


LINE_KINDS = ("blank", "header", "short", "long", "good")


def line_kind() -> Column:
    """Classify the line as the first match in `LINE_KINDS`. Repeated headers count as `header`."""
    return (
        F.when(is_blank(F.col("line")), "blank")
        .when(F.col("line") == F.col("header"), "header")
        .when(extra_field_count() < 0, "short")
        .when(extra_field_count() > 0, "long")
        .otherwise("good")
    )
