"""Park name normalization and fingerprinting."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def tokenize_name(name: Column) -> Column:
    """Split a name into uppercase alphanumeric tokens, preserving order and stripping accents."""
    normalized = F.upper(F.regexp_replace(_normalize_nfd(name), r"\p{M}+", ""))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def fingerprint(name: Column) -> Column:
    """Join the sorted tokens: "Parc du Pré" and "PRE, PARC DU" both give "DU PARC PRE"."""
    return F.array_join(F.sort_array(tokenize_name(name)), " ")


def _normalize_nfd(text: Column) -> Column:
    """Apply Unicode NFD normalization with a pandas UDF, since Spark has no built-in for it.

    This is the only Python code that runs on executors.
    """

    # A nested function is serialized by value, so executors do not need this package installed.
    def decompose(series: pd.Series) -> pd.Series:
        return series.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        )

    return F.pandas_udf(decompose, StringType())(text)
