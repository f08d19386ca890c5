"""Corpus pipeline: filter by language, deduplicate, decontaminate, pseudonymise PII and tokenise.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the Parquet tables. All
stages but the last preserve their input columns, regardless of column names. Empty input produces
empty output at every stage, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.llm import bpe, decontamination, jaccard_join, language_id, pseudonyms
from arbortally.llm.frames import pack_rows, unpack_rows
from arbortally.llm.queries import (
    PSEUDONYM_SECRET_CONF,
    load_tokenizer,
    get_pseudonym_secret,
)
from arbortally.llm.stages import StagedRun
from arbortally.scratch import new_scratch_path
from arbortally.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the languages labelled in `docs`.

    Rows with a null label are classified like any other row.
    """
    models = language_id.train_language_models(docs)
    classified_df = language_id.identify_languages(
        pack_rows(docs, text=F.col("text")), models
    )
    return unpack_rows(classified_df.filter("accepted"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near duplicates, keeping the lowest id per group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.flag_contamination(
        pack_rows(docs, text=F.col("text")), benchmark_df
    )
    return unpack_rows(flagged_df.filter(~F.col("contaminated")))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and update `n_chars` for changed texts. No rows are dropped."""
    pseudonymised_df = pseudonyms.pseudonymise(
        pack_rows(docs, text=F.col("text")), get_pseudonym_secret(spark)
    )
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        updated_cols["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unpack_rows(pseudonymised_df, **updated_cols).select(
        *map(named, docs.columns)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether it round-trips. Null text has no tokens."""
    encoded_df = bpe.encode(docs, load_tokenizer(), with_decoded=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_items),
    ("pii", replace_personal_data),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared storage for the next stage."""
    return StagedRun(spark, new_scratch_path(spark, "corpus")).complete(STAGES, sf_dir)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Turn a corpus into token ids. After a stop, the same command goes on where it left off."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a folder on shared storage for the result of each stage"
    )
    args = parser.parse_args(argv)
    spark = (
        spark or SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    )
    if not spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        parser.error(f"set {PSEUDONYM_SECRET_CONF}, the key of the pseudonyms")
    staged_run = StagedRun(spark, args.output)
    staged_run.complete(STAGES, args.data_dir)
    for name, n_rows in staged_run.row_counts().items():
        print(f"{name}: {n_rows} rows in {staged_run.paths()[name]}")


if __name__ == "__main__":
    main()
