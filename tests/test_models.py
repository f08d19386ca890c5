import math

import pytest
from pyspark.sql import functions as F

from arbortally.models.forecast import backtest, forecast_campaign
from arbortally.models.name_matcher import NameMatcher
from arbortally.queries import models
from arbortally.sources.tables import read_table
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def pairs(spark, sample_dir):
    return read_table(spark, sample_dir, "name_pairs")


@pytest.fixture(scope="module")
def matcher(pairs):
    return NameMatcher.fit(pairs)


def _score_pairs(matcher, pairs):
    return dict(collect_tuples(matcher.score(pairs).select("pair_id", "score")))


def test_holdout_balanced_accuracy_meets_threshold_and_matches_evaluate(matcher, pairs):
    holdout = matcher.score(pairs).filter("held_out AND same_park IS NOT NULL")
    outcomes = collect_tuples(holdout.select("same_park", "is_match"))
    recalls = [
        outcomes.count((label, label))
        / sum(true_label == label for true_label, _ in outcomes)
        for label in (True, False)
    ]
    assert sum(recalls) / 2 >= 0.9
    metrics = matcher.evaluate(pairs).filter("held_out").first()
    assert metrics["n_pairs"] == len(outcomes)
    assert metrics["balanced_accuracy"] == pytest.approx(sum(recalls) / 2)


def test_distinguishing_tokens_are_not_treated_as_generic_words(spark, matcher):
    name_pairs = [
        ("PARC B", "PARC J"),
        ("???", "!!!"),
        ("MARC, PARC", "GLACE, PARC DE LA"),
    ]
    name_pairs += [
        ("PARC D", "PARC L"),
        ("BELLEFONTAINE, PRAC", "BELLEFONTAINE, PRAC DE"),
    ]
    scored = matcher.score(
        spark.createDataFrame(name_pairs, "name_a string, name_b string")
    )
    assert [row["is_match"] for row in scored.collect()] == [False] * 4 + [True]


def test_fit_learns_all_frequent_tokens_as_generic_words(spark):
    prefix = " ".join(f"W{n}" for n in range(210))
    rows = [(f"{prefix} A{n}", f"{prefix} B{n}", True, False) for n in range(2)]
    schema = "name_a string, name_b string, same_park boolean, held_out boolean"
    assert len(NameMatcher.fit(spark.createDataFrame(rows, schema)).kinds) == 210


def test_holdout_labels_do_not_leak_into_training(matcher, pairs):
    flipped = pairs.withColumn("same_park", F.col("same_park") != F.col("held_out"))
    assert NameMatcher.fit(flipped) == matcher


def test_scores_are_symmetric(matcher, pairs):
    swapped = pairs.withColumns({"name_a": F.col("name_b"), "name_b": F.col("name_a")})
    assert _score_pairs(matcher, swapped) == _score_pairs(matcher, pairs)


@pytest.mark.parametrize("verdicts", ["same_park", "true", "CAST(NULL AS BOOLEAN)"])
def test_edge_case_pairs_get_valid_scores_for_any_label_distribution(
    spark, awkward_dir, verdicts
):
    pairs = read_table(spark, awkward_dir, "name_pairs").withColumn(
        "same_park", F.expr(verdicts)
    )
    scored = NameMatcher.fit(pairs).score(pairs).collect()
    assert len(scored) == pairs.count()
    for pair in scored:
        assert 0 <= pair["score"] <= (1 if pair["name_a"] and pair["name_b"] else 0)
        assert pair["is_match"] == (pair["score"] >= 0.5)


def test_forecast_beats_naive_baseline_and_matches_backtest(spark, sample_dir):
    rows = collect_tuples(models.park_count_forecast(spark, sample_dir))
    forecast_error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    baseline_error = sum(abs(previous - actual) for _, previous, actual, _ in rows)
    assert forecast_error <= 0.7 * baseline_error
    metrics = (
        models.forecast_backtest(spark, sample_dir).filter("campaign = 2016").first()
    )
    assert (metrics["n_parks"], metrics["repeat_error"]) == (len(rows), baseline_error)
    assert metrics["forecast_error"] == pytest.approx(forecast_error)


def test_forecast_uses_only_earlier_campaigns(spark, awkward_dir):
    treatments = read_table(spark, awkward_dir, "treatments")
    history = treatments.filter("campaign < 2016")
    forecasts = [
        dict(collect_tuples(forecast_campaign(df, 2016).select("nom_parc", "forecast")))
        for df in (treatments, history)
    ]
    assert forecasts[0] == forecasts[1]
    assert forecasts[0].keys() == {
        name for (name,) in collect_tuples(history.select("nom_parc")) if name
    }
    assert all(math.isfinite(value) and value >= 0 for value in forecasts[0].values())


def test_forecast_learns_annual_and_biennial_cycles(spark):
    years = {
        "EVEN": (2010, 2012, 2014),
        "ODD": (2011, 2013, 2015),
        "ALWAYS": range(2010, 2016),
    }
    rows = [(year, name) for name in years for year in years[name] for _ in range(4)]
    treatments = spark.createDataFrame(rows, "campaign int, nom_parc string")
    assert sorted(collect_tuples(forecast_campaign(treatments, 2016))) == [
        ("ALWAYS", 4, 0, 4.0),
        ("EVEN", 0, 0, 4.0),
        ("ODD", 4, 0, 0.0),
    ]
    assert backtest(treatments).filter("campaign = 2015").first()["error_ratio"] == 0


@pytest.mark.parametrize(
    "query",
    [
        models.name_match_model,
        models.name_match_quality,
        models.park_count_forecast,
        models.forecast_backtest,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
