"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Texts are normalized to templates: case and punctuation are removed, and numbers, names and units
become typed placeholders (slots). Sliding windows over the templates are joined on their hashes.
The windows that align a document with an item give the document's value for each slot. A
re-parameterised question substitutes values consistently, whereas a coincidental match does not.

Only built-in Spark functions are used. The first pass over the corpus uses only window hashes, and
slot values are extracted in a second pass over the texts that matched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.llm.expressions import find_matches
from arbortally.llm.frames import pack_rows, text_key, text_or_empty, unpack_rows
from arbortally.operators.joins import lookup_join
from arbortally.scratch import materialize, minimize_disk_usage, steps_of_about

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

# English numerals.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch
    inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce
    ounces oz pound pounds lb lbs ml liter liters litre litres gallon gallons cup cups second
    seconds minute minutes hour hours day days week weeks month months year years mph kph cent
    cents dollar dollars euro euros percent degree degrees""".split()
# Words that often start a sentence and should not be treated as names when capitalised.
SENTENCE_START_WORDS = (
    """after an and are as at but by calculate can did do does each find for from given
    he her his how if in is it of on she so suppose that the then there they this to we what when
    where which who why with you""".split()
)

# Items with fewer fixed (non-placeholder) words, such as "12 + 7", would match almost any text.
MIN_ITEM_WORDS = 4

_NAME_STOPWORDS = NUMBER_WORDS + UNIT_WORDS + SENTENCE_START_WORDS
_LETTER = r"[\p{L}\p{M}&&[^぀-鿿]]"
_CAPITALISED = r"\p{Lu}\p{Ll}"
_NAME_WORD = (
    rf"(?!(?:{'|'.join(map(str.title, _NAME_STOPWORDS))})\b){_CAPITALISED}{_LETTER}*+"
)
# Matches a multi-word name, a word, a number, or one character of a script written without spaces.
_TOKEN = (
    rf"(?={_CAPITALISED}{_LETTER}*+ {_CAPITALISED}){_NAME_WORD}(?: {_NAME_WORD}){{1,3}}"
    rf"|{_LETTER}++|\d++(?:[.,]\d++){{0,6}}|[぀-鿿]"
)
# Matches a run of capitalised words long enough to be a title-cased item.
_TITLE_CASE = rf"(?:\p{{Lu}}\S{{0,40}}+\P{{L}}++){{{MIN_ITEM_WORDS - 1}}}\p{{Lu}}"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_coverage: float = 0.7,
    min_matched_words: int = 13,
    min_consistency: float = 0.75,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Flag documents that contain a benchmark item, scanning each text without truncation.

    An item matches if shared windows cover at least `min_coverage` of its fixed words, or at least
    `min_matched_words` of them. Windows count only if the mapping between item and document slot
    values is one-to-one, to at least the ratio `min_consistency`. An item shorter than
    `window_size` forms a single window. Uppercase, lowercase and title-case copies also match.

    - `contaminated`, `item_ids`: whether any item matched, and the sorted ids of those that did.
    - `coverage`: the fraction of fixed words covered for the best-matching item, or 0.
    - `reparameterised`: whether any slot of that item has a different value in the document.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Items with fewer
    than MIN_ITEM_WORDS fixed words are ignored. An item with a null id can match but is not listed,
    and duplicate items count once. There is one output row per input row, so duplicates are kept
    and empty input produces empty output. Existing columns with the same names are overwritten.
    """
    texts = docs.select(
        text_key(text).alias("text_key"), text_or_empty(text).alias("text")
    )
    items = benchmark.select(named(item_id), text_or_empty(item_text)).toDF(
        "item_id", "text"
    )
    with minimize_disk_usage(docs.sparkSession):
        index = materialize(
            _item_windows(items, window_size), widths=F.collect_set("width")
        )
        widths = sorted(index.metrics["widths"]) or [window_size]
        with steps_of_about(index.n_rows):
            item_hashes = materialize(index.frame.select("window").distinct())
        doc_hashes = _explode_windows(_with_case_variants(texts), widths).select(
            "text_key", "window"
        )
        candidate_keys = materialize(
            lookup_join(doc_hashes, item_hashes, ["window"], "left_semi")
            .drop("window")
            .distinct()
        )

    with minimize_disk_usage(docs.sparkSession), steps_of_about(candidate_keys.n_rows):
        candidates = lookup_join(texts, candidate_keys, ["text_key"], "left_semi")
        doc_windows = _explode_windows(
            _with_case_variants(candidates.distinct()), widths
        ).select(
            "text_key",
            "window",
            F.col("start").alias("found_at"),
            F.col("words").alias("fillers"),
        )
        item_coverage = _compute_item_coverage(
            lookup_join(doc_windows, index, ["window"]), min_consistency
        )
        best_match = F.max(F.struct("coverage", "is_verbatim"))
        matches = materialize(
            item_coverage.filter(
                (F.col("coverage") >= min_coverage)
                | (F.col("n_words") >= min_matched_words)
            )
            .groupBy("text_key")
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                best_match.alias("best"),
            )
        )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, text_key=text_key(text)), matches, ["text_key"], "left"
        ),
        contaminated=F.col("best").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        coverage=F.coalesce("best.coverage", F.lit(0.0)),
        reparameterised=F.coalesce(~F.col("best.is_verbatim"), F.lit(False)),
    )


def tokenize(text: Column) -> Column:
    return find_matches(text, _TOKEN)


def to_template(tokens: Column) -> Column:
    """Replace numbers, names and units with typed placeholders, and uppercase all other tokens.

    A name is one or more consecutive capitalised words. This also matches most sentence-initial
    words, which is harmless because the item's template has a slot at the same position.
    """

    def is_in_word_list(word: Column, word_list: Sequence[str]) -> Column:
        return word.isin([entry.upper() for entry in word_list])

    def mask_name_or_uppercase(token: Column) -> Column:
        # The range check short-circuits the regex for most tokens.
        is_capitalised = ~token.between("a", "{") & token.rlike(f"^{_CAPITALISED}")
        is_name = is_capitalised & ~is_in_word_list(F.upper(token), _NAME_STOPWORDS)
        return F.when(is_name, NAME).otherwise(F.upper(token))

    def mask_number_or_unit(word: Column) -> Column:
        is_number = word.between("0", ":") | is_in_word_list(word, NUMBER_WORDS)
        return (
            F.when(is_number, NUMBER)
            .when(is_in_word_list(word, UNIT_WORDS), UNIT)
            .otherwise(word)
        )

    return F.transform(F.transform(tokens, mask_name_or_uppercase), mask_number_or_unit)


def _with_case_variants(texts: DataFrame) -> DataFrame:
    """Add a lowercase copy of each `text` whose title-cased words would be mistaken for names."""
    text = F.col("text")
    variants = F.when(text.rlike(_TITLE_CASE), F.array(text, F.lower(text))).otherwise(
        F.array(text)
    )
    return texts.withColumn("text", F.explode_outer(variants))


def _explode_windows(texts: DataFrame, widths: Sequence[int] | Column) -> DataFrame:
    """Explode each `text` into sliding windows with `start`, `width`, `window` (hash) and `words`."""
    start = F.col("start")
    width = F.col("width")
    length = F.size("hashes")
    starts = F.when(length >= width, F.sequence(F.lit(1), length - width + 1))
    return (
        texts.withColumn("tokens", tokenize(F.col("text")))
        .withColumn("template", to_template(F.col("tokens")))
        .withColumn("hashes", F.transform("template", lambda token: F.xxhash64(token)))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("start", F.explode(starts))
        .withColumn("window", F.xxhash64(F.slice("hashes", start, width)))
        .withColumn("words", F.slice("tokens", start, width))
    )


def _item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Build windows for each item as is and lowercased, as single-case copies have no name slots."""

    def count_fixed_words(template_col: str) -> Column:
        return F.size(F.filter(template_col, lambda token: ~token.isin(*PLACEHOLDERS)))

    variants = items.withColumn(
        "text", F.explode(F.array("text", F.lower("text")))
    ).distinct()
    return (
        _explode_windows(
            variants, F.array(F.least(F.lit(window_size), F.size("hashes")))
        )
        .select(
            "item_id",
            F.xxhash64("text").alias("form"),
            count_fixed_words("template").alias("n_fixed"),
            "window",
            "width",
            "start",
            "words",
            F.slice("template", F.col("start"), F.col("width")).alias("types"),
        )
        .filter((F.col("n_fixed") >= MIN_ITEM_WORDS) & (count_fixed_words("types") > 0))
    )


def _compute_item_coverage(
    shared_windows: DataFrame, min_consistency: float
) -> DataFrame:
    """Compute fixed-word coverage per text and item variant, using only consistent alignments."""
    group_keys = ["text_key", "item_id", "form", "n_fixed"]
    offset = F.col("step")
    is_slot = F.col("type").isin(*PLACEHOLDERS)
    substitution = F.struct(
        F.upper(F.col("words")[offset]).alias("old"),
        F.upper(F.col("fillers")[offset]).alias("new"),
    )
    # Windows with the same shift between document and item positions form one alignment.
    alignments = (
        shared_windows.select("*", F.posexplode("types").alias("step", "type"))
        .groupBy(*group_keys, (F.col("found_at") - F.col("start")).alias("shift"))
        .agg(
            F.collect_set(F.when(~is_slot, F.col("start") + offset)).alias("places"),
            F.collect_set(F.when(is_slot, substitution)).alias("slots"),
        )
    )
    n_paired = F.least(
        *[F.size(F.array_distinct(field)) for field in ("slots.old", "slots.new")]
    )
    return (
        alignments.filter(n_paired >= min_consistency * F.size("slots"))
        .groupBy(*group_keys)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias(
                "n_words"
            ),
            F.every(F.forall("slots", _is_unchanged)).alias("is_verbatim"),
        )
        .withColumn("coverage", F.col("n_words") / F.col("n_fixed"))
    )


def _is_unchanged(slot: Column) -> Column:
    """Check whether the slot's new value contains every word of its old value.

    Equality is too strict: a name at an item's boundary may be tokenized together with an adjacent
    capitalised word in the document.
    """
    return (
        F.size(F.array_except(F.split(slot["old"], " "), F.split(slot["new"], " ")))
        == 0
    )
