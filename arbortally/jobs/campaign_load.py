"""Load raw campaign CSV files into a single typed table and quarantine malformed lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.functions.encoding import UTF_8
from arbortally.functions.value_types import try_parse_as
from arbortally.layouts import LAYOUT_2016, to_ddl_schema
from arbortally.sinks.tables import PartitionedTable
from arbortally.sources.csv_lines import read_lines_with_headers
from arbortally.sources.csv_records import Reading, field_by_name, line_kind, records

_LINEAGE_COLUMNS = {"campaign": "int", "file_name": "string", "line_no": "bigint"}
_DATA_COLUMNS = {header.lower(): type_name for header, type_name in LAYOUT_2016.items()}
_QUARANTINE_COLUMNS = {"quarantined": "boolean", "reason": "string", "line": "string"}
_QUARANTINE_REASONS = {
    "header": "repeated_header",
    "short": "too_few_fields",
    "long": "too_many_fields",
}


class CampaignTable:
    """Valid records and quarantined lines for all loaded campaigns, partitioned by campaign.

    Both come from a single parse and are committed together, so they are always consistent. Each
    campaign is overwritten atomically; rerun the load to recover from an interruption.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        schema = to_ddl_schema(
            {**_LINEAGE_COLUMNS, **_DATA_COLUMNS, **_QUARANTINE_COLUMNS}
        )
        self._spark = spark
        self.table = PartitionedTable(
            spark, table_path, schema, ["campaign", "quarantined"]
        )

    def load(
        self, campaign_paths: Mapping[int, str], encoding: str = UTF_8, run_id: str = ""
    ) -> None:
        """Overwrite each listed campaign with the files at its path, leaving others unchanged.

        Reusing a `run_id` resumes an interrupted run, skipping the campaigns it already committed.
        """
        for campaign, path in campaign_paths.items():
            commit_label = f"{run_id}/{campaign}" if run_id else ""
            if not self.table.has(commit_label):
                lines_df = read_lines_with_headers(self._spark, path, encoding)
                parsed_df = _parse_and_validate(lines_df).withColumn(
                    "campaign", F.lit(campaign)
                )
                self.table.replace_partitions(
                    parsed_df, also_if_empty=[campaign], label=commit_label
                )

    def records(self) -> DataFrame:
        """Return well-formed records with their lineage columns. Unparseable values are null."""
        return (
            self.table.read()
            .filter(~F.col("quarantined"))
            .select(*_LINEAGE_COLUMNS, *_DATA_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return quarantined lines with their lineage columns and rejection `reason`."""
        return (
            self.table.read()
            .filter("quarantined")
            .select(*_LINEAGE_COLUMNS, "reason", "line")
        )


def _parse_and_validate(lines_df: DataFrame) -> DataFrame:
    raw_df = records(lines_df, Reading.LENIENT).select(
        "file_name",
        "line_no",
        "line",
        line_kind().alias("kind"),
        *[field_by_name(header).alias(header.lower()) for header in LAYOUT_2016],
    )
    is_invalid = F.col("kind") != "good"
    reasons = [
        F.when(F.col("kind") == kind, reason)
        for kind, reason in _QUARANTINE_REASONS.items()
    ]
    return raw_df.withColumns(
        {
            **{
                name: try_parse_as(F.col(name), type_name)
                for name, type_name in _DATA_COLUMNS.items()
            },
            "quarantined": is_invalid,
            "reason": F.coalesce(*reasons),
            "line": F.when(is_invalid, F.col("line")),
        }
    )
