"""Key column helpers. Valid keys are non-null, non-empty and compared without normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def named(name: str) -> Column:
    """Reference a column by literal name, escaping the dots and backticks CSV headers may have."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(column: ColumnOrName) -> Column:
    return named(column) if isinstance(column, str) else column


def is_present(text: ColumnOrName) -> Column:
    """Return true unless `text` is null or empty. " ", "NA" and "null" all count as present."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching the optional `condition`, defaulting to 0."""
    value = as_column(value)
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )
