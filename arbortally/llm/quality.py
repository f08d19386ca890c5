"""Document quality filtering by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import null_if_empty
from arbortally.llm.kneser_ney import KneserNeyModel, compute_perplexities
from arbortally.operators.joins import lookup_join, with_group_totals
from arbortally.operators.ordering import with_row_number
from arbortally.scratch import materialize, minimize_disk_usage


def classify(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return `doc_id`, `lang`, `perplexity`, `threshold` and `keep` for each input row.

    Perplexities are not comparable across languages, so each language has its own threshold: the
    exact `quantile` over all of its documents. `keep` is true at or below it, including all ties.

    Texts are scored without truncation. A null or empty text has null perplexity and is not kept.
    Languages with no training text get null `perplexity`, `threshold` and `keep`. Null and empty
    languages are grouped together and returned as null. Duplicate rows are counted separately,
    empty input gives empty output, and other columns are ignored.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    with minimize_disk_usage(docs.sparkSession):
        scored = materialize(
            compute_perplexities(docs, model, id_col, text_col, lang_col)
        ).frame
    languages = model.counts.filter(F.col("gram") == "").select(
        "lang", F.lit(True).alias("judged")
    )
    thresholds = languages.join(_compute_thresholds(scored, quantile), "lang", "left")
    within_threshold = F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.lit(False)
    )
    return lookup_join(scored, thresholds, ["lang"], "left").select(
        "doc_id",
        null_if_empty("lang").alias("lang"),
        "perplexity",
        "threshold",
        F.when(F.col("judged"), within_threshold).alias("keep"),
    )


def _compute_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the lowest perplexity per language whose cumulative fraction reaches `quantile`."""
    perplexities = scored.select("lang", "perplexity").dropna()
    ranked = with_group_totals(
        with_row_number(perplexities, ["lang", "perplexity"], "position"),
        ["lang"],
        F.min("position").alias("first"),
        F.count("*").alias("n_docs"),
    )
    cumulative_fraction = (F.col("position") - F.col("first") + 1) / F.col("n_docs")
    upper_tail = ranked.filter(cumulative_fraction >= quantile)
    return upper_tail.groupBy("lang").agg(F.min("perplexity").alias("threshold"))
