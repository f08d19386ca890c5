"""Classify whether two names refer to the same park, trained on pairs labelled by clerks.

Each name is split into place types (`kinds`), such as PARC or JARDIN, and a core of distinguishing
words. Place types are learned from the words that occur in many names. A logistic regression then
combines the edit distance between the cores with whether the place types agree. All features are
symmetric, so the order of the two names does not matter.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present, total
from arbortally.functions.names import tokenize_name
from arbortally.operators.projection import with_column_once
from arbortally.scratch import materialize

_log = logging.getLogger(__name__)

MATCH_THRESHOLD = 0.5

# French articles and prepositions, which appear inconsistently in names.
_STOPWORDS = ("D", "DE", "DES", "DU", "L", "LA", "LE", "LES")

# A word is a place type if it occurs in at least this fraction and this number of distinct names.
_MIN_KIND_FRACTION = 0.01
_MIN_KIND_NAMES = 4

_WORD_COLUMNS = ("words_a", "words_b")
_FEATURE_COLUMNS = (
    "edits",
    "edit_share",
    "edits_beyond_cut",
    "kinds_agree",
    "kinds_differ",
)


@dataclass(frozen=True)
class NameMatcher:
    """A fitted name-matching model, JSON-serialisable via `dataclasses.asdict`."""

    kinds: Sequence[str]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(cls, pairs: DataFrame) -> "NameMatcher":
        """Fit on the (`name_a`, `name_b`) pairs that have a `same_park` label and are not `held_out`."""
        same_park = F.col("same_park")
        is_training = ~F.col("held_out") & same_park.isNotNull() & _has_both_names()
        examples = materialize(
            _with_words(pairs.filter(is_training)).select(*_WORD_COLUMNS, "same_park")
        ).frame
        kinds = _learn_kinds(examples)
        # Collapse pairs with identical features into one weighted row to keep solver iterations cheap.
        grouped = materialize(
            _with_features(examples, kinds)
            .groupBy("same_park", *_FEATURE_COLUMNS)
            .count(),
            n_same=total("count", same_park),
            n_different=total("count", ~same_park),
        )
        n_same = grouped.metrics["n_same"]
        n_different = grouped.metrics["n_different"]
        if not (n_same and n_different):
            _log.warning(
                "no verdicts of both kinds to learn from; matching on up to two edits"
            )
            return cls(kinds, {"edits": -4.0, "kinds_differ": -6.0}, intercept=5.0)

        # Give both classes equal total weight, so 0.5 is the right threshold for balanced accuracy.
        weight = F.col("count") / F.when(same_park, n_same).otherwise(n_different)
        training = VectorAssembler(
            inputCols=list(_FEATURE_COLUMNS), outputCol="features"
        ).transform(
            grouped.frame.withColumns(
                {"label": same_park.cast("double"), "weight": weight}
            )
        )
        model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
            training
        )
        weights = dict(
            zip(_FEATURE_COLUMNS, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(kinds, weights, model.intercept)

    def with_core(self, df: DataFrame, name: Column) -> DataFrame:
        """Add a `core` column containing the name without place types or stopwords."""
        tokenized = df.withColumn("core", _tokenize(name))
        return tokenized.withColumn(
            "core", _split_name(F.col("core"), self.kinds)["core"]
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `is_match` columns. Pairs with a missing name score 0."""
        terms = (weight * F.col(feature) for feature, weight in self.weights.items())
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        score = F.when(_has_both_names(), probability).otherwise(0.0)
        return (
            _with_features(_with_words(pairs), self.kinds)
            .select(*pairs.columns, score.alias("score"))
            .withColumn("is_match", F.col("score") >= MATCH_THRESHOLD)
        )

    def evaluate(self, pairs: DataFrame) -> DataFrame:
        """Compute classification metrics separately for training and `held_out` pairs."""
        label = F.col("same_park")
        is_correct = F.col("is_match") == F.col("same_park")
        return (
            self.score(pairs.filter(label.isNotNull()))
            .groupBy("held_out")
            .agg(
                F.count("*").alias("n_pairs"),
                F.avg(F.when(label, is_correct.cast("int"))).alias("match_recall"),
                F.avg(F.when(~label, is_correct.cast("int"))).alias("non_match_recall"),
                F.avg(F.when(F.col("is_match"), is_correct.cast("int"))).alias(
                    "match_precision"
                ),
            )
            .withColumn(
                "balanced_accuracy", F.expr("(match_recall + non_match_recall) / 2")
            )
        )


def _has_both_names() -> Column:
    return is_present("name_a") & is_present("name_b")


def _with_words(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {f"words_{side}": _tokenize(F.col(f"name_{side}")) for side in "ab"}
    )


def _tokenize(name: Column) -> Column:
    """Split a name into words. A name with no letters or digits is kept unchanged as one word."""
    words = tokenize_name(name)
    return F.when(F.array_size(words) > 0, words).otherwise(F.array(name))


def _learn_kinds(examples: DataFrame) -> list[str]:
    names = examples.select(
        F.explode(F.array(*_WORD_COLUMNS)).alias("words")
    ).distinct()
    min_count = max(_MIN_KIND_NAMES, _MIN_KIND_FRACTION * names.count())
    frequent_words = (
        names.select(F.explode(F.array_distinct("words")).alias("word"))
        .filter(~F.col("word").isin(*_STOPWORDS))
        .groupBy("word")
        .count()
        .filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
    )
    return [row["word"] for row in frequent_words.collect()]


def _split_name(words: Column, kinds: Sequence[str]) -> Column:
    """Split a name into its place types (`kinds`) and a non-empty `core`.

    Misspelt or truncated place types are also recognised, but only if the name has no exact match:
    in "MARC, PARC" the first word is not treated as a typo for PARC.
    """
    known_kinds = F.lit(list(kinds)).cast("array<string>")
    has_exact_kind = F.arrays_overlap(words, known_kinds)

    def is_fuzzy_match(word: Column, kind: Column) -> Column:
        is_similar = kind.startswith(word) | (F.levenshtein(word, kind, 1) >= 0)
        return is_similar & ~word.isin(*_STOPWORDS)

    def match_kind(word: Column) -> Column:
        fuzzy_match = F.get(
            F.filter(known_kinds, lambda kind: is_fuzzy_match(word, kind)), 0
        )
        return F.when(F.array_contains(known_kinds, word), word).when(
            ~has_exact_kind, fuzzy_match
        )

    other_words = F.filter(words, lambda word: match_kind(word).isNull())
    candidates = F.array(
        F.filter(other_words, lambda word: ~word.isin(*_STOPWORDS)), other_words, words
    )
    core = F.get(F.filter(candidates, lambda candidate: F.array_size(candidate) > 0), 0)
    return F.struct(
        F.array_compact(F.transform(words, match_kind)).alias("kinds"),
        F.array_join(core, "").alias("core"),
    )


def _with_features(pairs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    for side in "ab":
        pairs = with_column_once(
            pairs, f"parts_{side}", _split_name(F.col(f"words_{side}"), kinds)
        )
    a, b = F.col("parts_a"), F.col("parts_b")
    same_words = F.sort_array("words_a") == F.sort_array("words_b")
    distance = F.when(same_words, 0).otherwise(F.levenshtein(a["core"], b["core"]))
    length_a = F.length(a["core"])
    length_b = F.length(b["core"])
    kinds_agree = F.arrays_overlap(a["kinds"], b["kinds"])
    both_have_kinds = (F.array_size(a["kinds"]) > 0) & (F.array_size(b["kinds"]) > 0)
    return with_column_once(pairs, "distance", distance).withColumns(
        {
            "edits": F.log1p("distance"),
            "edit_share": F.col("distance") / F.greatest(length_a, length_b, F.lit(1)),
            # Names are truncated to a fixed width in some years, so discount the length difference.
            "edits_beyond_cut": F.log1p(F.col("distance") - F.abs(length_a - length_b)),
            "kinds_agree": kinds_agree.cast("double"),
            "kinds_differ": (both_have_kinds & ~kinds_agree).cast("double"),
        }
    )
