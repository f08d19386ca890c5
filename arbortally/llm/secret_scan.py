"""Credential scanning using only built-in Spark functions, with no shuffle.

Three regexes detect secrets in known formats. Other secrets are detected by entropy: a window
slides over each candidate string, and the Shannon entropy of its characters is compared with the
threshold for the candidate's character class.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.llm.expressions import array_offsets, let, find_matches
from arbortally.llm.frames import text_or_empty

SECRET_KINDS = ("assign", "access", "hex", "entropy")

# Known formats: an assignment to a name like "password", a cloud access key, and a long hex string.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"

# High-entropy false positives: UUIDs, integrity hashes, placeholders, and sequential characters.
ALLOW_LIST = (
    r"^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|redacted",
    r"(?i)abcdefgh|01234567",
)

_SYMBOLS = string.digits + string.ascii_letters + "+/_-"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates matching `pattern` are secrets if any `window` has entropy >= `min_bits`/char."""

    pattern: str
    window: int
    min_bits: float


# A candidate uses the first class it matches. Each threshold is slightly below the mean entropy of
# a random window of that class. Every class requires a digit, which rules out long words.
CHARACTER_CLASSES = (
    CharacterClass(
        r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f-]+$", window=20, min_bits=3.0
    ),
    CharacterClass(
        r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9A-Z]+|[0-9a-z]+)$", window=20, min_bits=3.6
    ),
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", window=24, min_bits=4.1),
)


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace `secrets`: the `kind`, `start` and `end` of every finding in the full text.

    Offsets are zero-based code point positions, and `end` is exclusive. An assignment's span runs
    from its name to the end of its value. Findings of different kinds may overlap; they are sorted
    by start, then in SECRET_KINDS order. `allow_list` suppresses only entropy findings; the three
    known formats are always reported.

    Null and empty texts have no findings. Returns one row per input row, so duplicates are
    preserved and empty input gives empty output.
    """
    text = text_or_empty(text_col)

    def length_if_long_value(match: Column) -> Column:
        value = F.regexp_extract(match, ASSIGNMENT, 2)
        return F.when(F.length(value) >= MIN_ASSIGNED_LENGTH, F.length(match))

    def length_if_high_entropy(match: Column) -> Column:
        is_secret = F.when(
            match.rlike("|".join(f"(?:{p})" for p in allow_list) or "(?!)"), False
        )
        for char_class in char_classes:
            entropy = max_window_entropy(match, char_class.window)
            is_secret = is_secret.when(
                match.rlike(char_class.pattern), entropy >= char_class.min_bits
            )
        return F.when(is_secret, F.length(match))

    symbol = "[0-9A-Za-z+/_-]"
    candidate_pattern = (
        f"(?<!{symbol}){symbol}{{{min(c.window for c in char_classes)},}}"
    )
    spans = F.concat(
        _find_spans(text, "assign", ASSIGNMENT, length_if_long_value),
        _find_spans(text, "access", ACCESS_KEY, F.length),
        _find_spans(text, "hex", HEX_RUN, F.length),
        _find_spans(text, "entropy", candidate_pattern, length_if_high_entropy),
    )
    secrets = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *[span[field].alias(field) for field in ("kind", "start", "end")]
        ),
    )
    return docs.withColumn("secrets", secrets)


def max_window_entropy(candidate: Column, window_size: int) -> Column:
    """Return the maximum window entropy in bits per character, or null if no full window fits.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its symbol counts c. Each slide
    changes only two counts, so the sum is updated incrementally.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window_size + 1)]
    term_lookup = F.expr(f"array({', '.join(f'{value!r}D' for value in terms)})")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state["counts"][symbol]
        return make_state(
            F.transform(
                state["counts"],
                lambda c, i: F.when(i == symbol, c + delta).otherwise(c),
            ),
            state["total"] + term_lookup[count + delta] - term_lookup[count],
            state["least"],
        )

    def compute_min_total(symbols: Column) -> Column:
        def close_window(state: Column, start: Column) -> Column:
            updated = state.withField("least", F.least(state["least"], state["total"]))
            return F.when(
                start >= 0, update_count(updated, symbols[start], -1)
            ).otherwise(state)

        def slide_window(state: Column, end: Column) -> Column:
            extended = update_count(state, symbols[end], 1)
            return let(extended, lambda s: close_window(s, end - window_size + 1))

        zeros = F.array_repeat(F.lit(0), len(_SYMBOLS))
        initial = make_state(zeros, F.lit(0.0), F.lit(None).cast("double"))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, slide_window
        )["least"]

    symbol_ids = F.transform(
        F.split(candidate, ""), lambda c: F.instr(F.lit(_SYMBOLS), c) - 1
    )
    return math.log2(window_size) - let(symbol_ids, compute_min_total) / window_size


def format_spans(secrets: Column) -> Column:
    """Format findings as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _find_spans(
    text: Column, kind: str, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Return the span of the last `length_fn(match)` characters of each match, skipping nulls.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """

    def make_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - length_fn(match)).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
        )

    def locate_matches(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(F.concat_ws("", gap, match)),
        )
        spans = F.zip_with(
            matches, F.slice(array_offsets(lengths), 2, F.size(matches)), make_span
        )
        valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return let(find_matches(text, pattern), locate_matches)
