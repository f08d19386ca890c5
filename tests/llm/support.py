"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "vo", "ni"],
    "bb": ["sch", "ub", "erg", "pf", "ö", "tz", "ung", "ie"],
    "cc": ["жа", "ми", "ро", "ту", "ле", "ск", "ов", "да"],
}


def generate_text(seed, n_words, lang="aa"):
    """Generate lowercase, unpunctuated text in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, rows, *extra_columns, schema="doc_id bigint, text string"):
    """Create a DataFrame from `rows`, filling `extra_columns` with "mine" to test name collisions."""
    extra_schema = "".join(f", `{name}` string" for name in extra_columns)
    extended_rows = [(*row, *["mine"] * len(extra_columns)) for row in rows]
    return spark.createDataFrame(extended_rows, schema + extra_schema).coalesce(3)


def make_numbered_documents(spark, texts, *extra_columns):
    return documents(spark, list(enumerate(texts)), *extra_columns)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))


def find_plan_nodes(df, pattern):
    return re.findall(pattern, df._jdf.queryExecution().executedPlan().toString())


def is_native_and_narrow(df):
    return not find_plan_nodes(df, "EvalPython|InPandas|InArrow|Exchange")
