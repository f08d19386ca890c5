"""Export the treatments table to the yearly CSV files consumed by the six reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.functions.days import utc_day
from arbortally.functions.keys import null_if_empty
from arbortally.layouts import LAYOUT_EXPORT
from arbortally.sources.csv_lines import parse_scanned_lines, shared_header
from arbortally.sources.csv_records import Reading, field_by_name, records
from arbortally.sources.text_splits import locate_lines


def export_campaigns(treatments_df: DataFrame, export_dir: str) -> None:
    """Write all rows to `<export_dir>/campaign=<year>` as CSV files with headers.

    Embedded line breaks are replaced with spaces to keep each record on one line. Nulls and empty
    strings are both written as empty fields. There is no shuffle: each task writes its own files.
    """

    def build_export_column(header: str) -> Column:
        if header == "treated_on":
            return utc_day("treated_at").cast("string")
        if LAYOUT_EXPORT[header] == "string":
            return null_if_empty(F.regexp_replace(header.lower(), r"\r\n?|\n", " "))
        return F.col(header.lower())

    export_df = treatments_df.select(
        "campaign", *[build_export_column(h).alias(h) for h in LAYOUT_EXPORT]
    )
    export_df.write.partitionBy("campaign").csv(
        export_dir,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as typed records, deriving `campaign` from the partition directory.

    An initial pass reads only each file's header. If all headers match, the data is scanned once.
    """
    raw_df = locate_lines(spark.read.text(export_dir, recursiveFileLookup=True))
    campaign = F.regexp_extract("path", r"/campaign=(-?[0-9]+)/[^/]+$", 1).cast("int")
    common_header = shared_header(spark, export_dir, len(raw_df.inputFiles()))
    lines_df = parse_scanned_lines(
        raw_df.withColumn("campaign", campaign), common_header
    )
    # Spark wrote these values, so a plain cast parses all of them, including NaN and infinities.
    columns = [
        field_by_name(h).cast(type_name).alias(h.lower())
        for h, type_name in LAYOUT_EXPORT.items()
    ]
    # tree_id is always numeric or empty, so a line equal to the header is never a data record.
    return records(lines_df, Reading.POSITIONAL).select("campaign", *columns)
