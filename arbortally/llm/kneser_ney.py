"""Character n-gram language models with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
The models operate on characters rather than words, so no writing system needs a word tokenizer,
and markup, symbols and all-caps text are modelled instead of being lost in tokenization.

The model is a DataFrame and is never collected. To score a corpus, documents are hash-partitioned
into blocks of bounded size. Each block emits its distinct n-grams, a join keyed on n-gram looks up
their counts, and the results are regrouped by block. This limits skew: a frequent n-gram
contributes only one row per block.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arbortally.functions.keys import named
from arbortally.llm.frames import text_or_empty
from arbortally.llm.text_arrays import (
    TextBlock,
    block_slices,
    to_python_strings,
    window_hashes,
)
from arbortally.operators.joins import lookup_join
from arbortally.scratch import materialize, minimize_disk_usage

START, END = "\x02", "\x03"
# The lowest-order model backs off to a uniform distribution over all code points.
BASE_PROBABILITY = 1 / (sys.maxunicode + 1)
# Discounts for counts of 1, 2, and 3 or more, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_RESERVED = re.compile(f"[\0{START}{END}]")
_COUNT_COLUMNS = ("kept", "total", "freed")
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class KneserNeyModel:
    """Per-language models. `counts` has one row per `lang` and `gram` of length up to `order`.

    `kept` is the n-gram's discounted count. For the n-gram as a context, `total` is the sum of its
    continuations' counts and `freed` is the sum of their discounts (the backoff mass).
    """

    order: int
    counts: DataFrame


def train(
    reference_docs: DataFrame, order: int = 5, text: str = "text", lang: str = "lang"
) -> KneserNeyModel:
    """Train a model on all n-grams in the reference documents, without sampling or pruning.

    Null and empty texts are ignored, and duplicate rows are counted each time. Rows with a null or
    empty language are grouped as one additional language.
    """
    if order < 1:
        raise ValueError("order must be at least 1")

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                chunks = block_slices(pc.binary_length(texts), _BATCH_BYTES)
                counts = _count_ngrams(
                    (to_python_strings(texts[chunk]) for chunk in chunks), order
                )
                counts = counts.append_column("lang", pa.repeat(language, len(counts)))
                yield from counts.to_batches()

    texts = reference_docs.select(
        text_or_empty(lang).alias("lang"), text_or_empty(text).alias("text")
    )
    with minimize_disk_usage(reference_docs.sparkSession):
        max_order_counts = (
            texts.filter(F.col("text") != "")
            .mapInArrow(count_batch_ngrams, "gram string, count bigint, lang string")
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
        )
        adjusted = _with_continuation_counts(materialize(max_order_counts).frame, order)
        return KneserNeyModel(
            order, materialize(_apply_discounts(materialize(adjusted).frame)).frame
        )


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    block_bytes: int = 1 << 25,
) -> DataFrame:
    """Return each row's `doc_id`, `lang` and per-character `perplexity` over its full text.

    Perplexity is null for null or empty texts and for languages missing from the model. A null
    language is returned as an empty string. Duplicate rows are preserved, empty input yields empty
    output, and other columns are ignored. `block_bytes` is the target text size per task and does
    not affect the result.
    """
    order = model.order

    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(value.as_buffer()) for value in texts], pa.binary())

    def extract_lookup_keys(block: pa.Table) -> pa.Table:
        max_order_grams = _count_ngrams(_iter_text_batches(block), order)["gram"]
        arrays = [
            array.unique()
            for pair in _backoff_path(max_order_grams, order)
            for array in pair
        ]
        grams = pa.concat_arrays(arrays).unique()
        keys = {key: pa.repeat(block[key][0], len(grams)) for key in ("lang", "block")}
        return pa.table({**keys, "gram": grams})

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        perplexities = _block_perplexities(block, counts, order)
        return block.select(["doc_id", "lang"]).append_column(
            "perplexity", perplexities
        )

    rows = docs.select(
        named(doc_id).alias("doc_id"),
        text_or_empty(lang).alias("lang"),
        text_or_empty(text).alias("text"),
    ).withColumn("n_bytes", F.octet_length("text"))
    n_blocks = F.ceil(F.sum(F.col("n_bytes") + 64) / block_bytes).alias("n_blocks")
    # Salt the hash with the input partition id so heavily duplicated rows also spread over blocks.
    block_id = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.col("n_blocks")
    )
    # Compress the texts, since they stay in shuffle storage while their counts are looked up.
    blocks = (
        lookup_join(rows, rows.groupBy("lang").agg(n_blocks), ["lang"])
        .withColumn("block", block_id)
        .withColumn("text", F.arrow_udf(compress_texts, "binary")("text"))
        .select("lang", "block", "doc_id", "n_bytes", "text")
        .groupBy("lang", "block")
    )
    lookup_keys = blocks.applyInArrow(
        extract_lookup_keys, "lang string, block bigint, gram string"
    )
    counts = lookup_keys.join(model.counts.hint("merge"), ["lang", "gram"], "left")
    schema = StructType([rows.schema["doc_id"], rows.schema["lang"]]).add(
        "perplexity", "double"
    )
    return blocks.cogroup(counts.groupBy("lang", "block")).applyInArrow(
        score_block, schema
    )


def _with_continuation_counts(max_order_counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams, each counted by its number of distinct preceding characters."""
    if order == 1:
        return max_order_counts
    suffixes = F.array(
        *[F.substring("gram", start, order) for start in range(1, order)]
    )
    grams = max_order_counts.select(
        "lang", F.explode(suffixes).alias("gram")
    ).distinct()
    lower_order_counts = grams.groupBy(
        "lang", F.substring("gram", 2, order).alias("gram")
    ).count()
    return max_order_counts.unionByName(lower_order_counts)


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted count and each context's total count and backoff mass."""
    counts = counts.withColumn("order", F.length("gram"))
    count = F.col("count")
    discounts = counts.groupBy("lang", "order").agg(
        _estimate_discounts(count).alias("discounts")
    )
    discount = F.element_at("discounts", F.least(count, F.lit(3)).cast("int"))

    def build_entry(gram: Column, **columns: Column) -> Column:
        values = [
            F.lit(columns.get(field)).cast("double").alias(field)
            for field in _COUNT_COLUMNS
        ]
        return F.struct(gram.alias("gram"), *values)

    entries = F.array(
        build_entry(F.col("gram"), kept=count - discount),
        build_entry(
            F.substring("gram", 1, F.col("order") - 1), total=count, freed=discount
        ),
    )
    return (
        lookup_join(counts, discounts, ["lang", "order"])
        .select("lang", F.inline(entries))
        .groupBy("lang", "gram")
        .agg(*[F.sum(field).alias(field) for field in _COUNT_COLUMNS])
    )


def _estimate_discounts(count: Column) -> Column:
    """Return an aggregate that estimates the three discounts from the counts of counts 1 to 4."""
    n = {k: F.count_if(count == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(n[1], n[1] + 2 * n[2])
    estimates = {
        k: k - (k + 1) * scale * F.try_divide(n[k + 1], n[k]) for k in (1, 2, 3)
    }
    return F.array(
        *[
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
            for (k, estimate), fallback in zip(estimates.items(), FALLBACK_DISCOUNTS)
        ]
    )


def _iter_text_batches(block: pa.Table) -> Iterator[list[str]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for chunk in block_slices(block["n_bytes"], _BATCH_BYTES):
        compressed = block["text"][chunk].to_pylist()
        yield [decompress(value).decode("utf-8", "replace") for value in compressed]


def _pad_texts(texts: list[str], order: int) -> TextBlock:
    """Pad each text with START and END markers.

    A window that spans two texts ends in START, which no valid n-gram does.
    """

    def replace_reserved(text: str) -> str:
        is_clean = not ("\0" in text or START in text or END in text)
        return text if is_clean else _RESERVED.sub("�", text)

    return TextBlock(
        [START * (order - 1) + replace_reserved(text) + END for text in texts]
    )


def _count_ngrams(batches: Iterator[list[str]], order: int) -> pa.Table:
    """Return each distinct `gram` and its `count` across one or more batches of texts."""
    hashes = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    gram_codes = np.empty((0, order), "<u4")
    for texts in batches:
        codes = _pad_texts(texts, order).codes
        # Dictionary ids are assigned in first-seen order, so known n-grams keep their ids.
        encoded = pa.array(
            np.concatenate([hashes, window_hashes(codes, order)])
        ).dictionary_encode()
        n_known = len(hashes)
        hashes = encoded.dictionary.to_numpy()
        gram_ids = encoded.indices.to_numpy()[n_known:]
        counts = np.pad(counts, (0, len(hashes) - n_known))
        counts += np.bincount(gram_ids, minlength=len(hashes))
        new_positions = np.flatnonzero(gram_ids >= n_known)
        starts = np.empty(len(hashes) - n_known, np.intp)
        starts[gram_ids[new_positions] - n_known] = new_positions
        gram_codes = np.vstack(
            [gram_codes, codes[starts[:, None] + np.arange(order)].astype("<u4")]
        )
    is_ngram = gram_codes[:, -1] != ord(START)
    grams = pa.array(gram_codes[is_ngram].view(f"<U{order}").ravel(), pa.string())
    return pa.table({"gram": grams, "count": counts[is_ngram]})


def _backoff_path(grams: pa.Array, order: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the n-grams' suffixes and their contexts, from lowest to highest order."""
    for start in reversed(range(order)):
        yield tuple(
            pc.utf8_slice_codeunits(grams, start, end) for end in (order, order - 1)
        )


def _block_perplexities(block: pa.Table, counts: pa.Table, order: int) -> pa.Array:
    if counts["total"].null_count == len(counts):
        return pa.nulls(len(block), pa.float64())
    discounted, total, backoff = (
        counts[name].fill_null(0).to_numpy() for name in _COUNT_COLUMNS
    )
    max_order_grams = counts["gram"].filter(
        pc.equal(pc.utf8_length(counts["gram"]), order)
    )
    probability = np.full(len(max_order_grams), BASE_PROBABILITY)
    for pair in _backoff_path(max_order_grams, order):
        gram_idx, context_idx = (
            pc.index_in(array, counts["gram"]).to_numpy() for array in pair
        )
        mass = discounted[gram_idx] + backoff[context_idx] * probability
        np.divide(
            mass, total[context_idx], out=probability, where=total[context_idx] > 0
        )

    hashes = pa.array(
        window_hashes(TextBlock(to_python_strings(max_order_grams)).codes, order)[
            ::order
        ]
    )
    # Only windows that span two texts are missing from the lookup; they get zero surprisal.
    gram_surprisals = np.append(-np.log(probability), 0.0)
    means = []
    for texts in _iter_text_batches(block):
        padded = _pad_texts(texts, order)
        indices = pc.index_in(window_hashes(padded.codes, order), hashes).fill_null(
            len(hashes)
        )
        window_surprisals = gram_surprisals.take(indices.to_numpy())
        # Exclude neighbouring texts' windows from each sum so identical texts get identical scores.
        spans = np.column_stack([padded.bounds[:-1], padded.bounds[1:] - order + 1])
        sums = np.add.reduceat(window_surprisals, spans.ravel()[:-1])[::2]
        means.append(sums / (spans[:, 1] - spans[:, 0]))
    return pa.array(
        np.exp(np.concatenate(means)), mask=block["n_bytes"].to_numpy() == 0
    )
