"""Formatting and parsing of report lines, which are comma-delimited and never quoted.

Park names can contain commas, so reports are not valid CSV. The count follows the last comma.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arbortally.functions.keys import ColumnOrName, as_column


def render_line(*values: ColumnOrName) -> Column:
    """Join values with commas, rendering nulls as empty fields to preserve field positions."""
    fields = [
        F.coalesce(as_column(value).cast("string"), F.lit("")) for value in values
    ]
    return F.concat_ws(",", *fields)


def parse_count_line(line: Column) -> Column:
    """Parse a `<name>,<count>` line into a struct of `name` and `count`, or null if malformed.

    The count must have 1 to 18 ASCII digits, so it always fits in a bigint.
    """
    count_text = F.substring_index(line, ",", -1)
    name_length = F.length(line) - F.length(count_text) - 1
    name = F.left(line, name_length)
    count = count_text.try_cast("bigint")
    parsed = F.struct(name.alias("name"), count.alias("count"))
    return F.when((name_length > 0) & count_text.rlike(r"\A[0-9]{1,18}\z"), parsed)
