"""Ordered text reports: UTF-8, no header, no quoting, and LF after every line.

A report is stored as a folder of part files written in parallel. Concatenating them in file name
order gives the report text. An existing report is never overwritten.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.filesystem import Location
from arbortally.functions.keys import ColumnOrName, as_column
from arbortally.functions.report_lines import render_line
from arbortally.operators.ordering import (
    Order,
    range_partition_and_sort,
    with_row_number,
)

_SUCCESS_MARKER = "_SUCCESS"


def report_text(
    df: DataFrame,
    order_by: Order,
    fields: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    row_filter: Column | bool = True,
) -> DataFrame:
    """Render the report as a single `report_text` value, or one value per `group_by` group.

    Each value is built in one task, so use this for reports of bounded length, such as a top ten,
    and `write_report` for longer ones. A report is empty if none of its rows match `row_filter`.
    """
    line = F.when(F.lit(row_filter), F.concat(render_line(*fields), F.lit("\n"))).alias(
        "line"
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(F.struct(*map(as_column, order_by)), line))
    )
    return (
        _table(df)
        .groupBy(*group_by)
        .agg(F.array_join(sorted_entries["line"], "").alias("report_text"))
    )


def write_report(
    df: DataFrame, order_by: Order, fields: Sequence[ColumnOrName], folder: str
) -> None:
    """Write one line per row, sorted by `order_by` rather than by the rendered text."""
    range_partition_and_sort(_table(df), order_by).select(
        render_line(*fields)
    ).write.text(folder)


def write_numbered_report(
    df: DataFrame, order_by: Order, fields: Sequence[ColumnOrName], folder: str
) -> DataFrame:
    """Like `write_report`, but also return the rows with `line_no` and `line` from the same sort."""
    report_df = with_row_number(_table(df), order_by, "line_no").withColumn(
        "line", render_line(*fields)
    )
    report_df.select("line").write.text(folder)
    return report_df


class ReportFolders:
    """Reports partitioned by key into `<column>=<value>/...` folders under a common root.

    Key values must be integers or plain words. Reports are written to a staging folder and moved
    into place. A report is complete only once its `_SUCCESS` marker exists.
    """

    def __init__(self, spark: SparkSession, folder: str, key_columns: Sequence[str]):
        self._root = Location(spark, folder)
        self._key_columns = list(key_columns)

    def path(self, key: tuple) -> str:
        return self._under(self._root, key).path

    def is_finished(self, key: tuple) -> bool:
        return (self._under(self._root, key) / _SUCCESS_MARKER).exists()

    def write(
        self, lines_df: DataFrame, order_by: Order, keys: Sequence[tuple]
    ) -> None:
        """Write the `line` column as one report per key in `keys`, in a single Spark job.

        A key with no rows gets an empty report. Incomplete output from an earlier run is moved
        to `_unfinished` for inspection.
        """
        for key in keys:
            if self.is_finished(key):
                raise FileExistsError(self.path(key))
        run_id = uuid.uuid4().hex
        staging_root = self._root / "_staging" / run_id
        (
            range_partition_and_sort(lines_df, [*self._key_columns, *order_by])
            .select(*self._key_columns, "line")
            .write.partitionBy(*self._key_columns)
            .text(staging_root.path)
        )
        for key in keys:
            staged_dir = self._under(staging_root, key)
            target_dir = self._under(self._root, key)
            if not staged_dir.exists():
                (staged_dir / "part-00000.txt").create_empty()
            if target_dir.exists():
                target_dir.move_to(
                    self._under(self._root / "_unfinished" / run_id, key)
                )
            staged_dir.move_to(target_dir)
            (target_dir / _SUCCESS_MARKER).create_empty()

    def _under(self, parent: Location, key: tuple) -> Location:
        segments = [
            f"{column}={value}"
            for column, value in zip(self._key_columns, key, strict=True)
        ]
        return parent / "/".join(segments)


def _table(df: DataFrame) -> DataFrame:
    if not isinstance(df, DataFrame):
        raise TypeError(
            f"a report is made from a DataFrame, not from {type(df).__name__}"
        )
    return df
