"""Write tokenised documents as binary shards, pre-shuffled into training order.

Documents are sorted by id, terminated with a separator token and concatenated into one stream,
which is split into fixed-length sequences. A keyed permutation assigns each sequence a global slot,
and each shard stores a contiguous range of slots. A trainer can therefore read the files
sequentially and resume from any slot by computing its offset.

The output directory contains `manifest/`, written last, and one file per `shards/shard=N/`. A record
is `sequence_length` little-endian token ids plus a token-sized zero terminator. To memory-map a shard:

    numpy.memmap(path, f"<u{token_bytes}", "r").reshape(-1, sequence_length + 1)[:, :-1]
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.filesystem import Location
from arbortally.functions.keys import named
from arbortally.llm.bpe import INDEX_BYTES, BytePairTokenizer
from arbortally.llm.expressions import let, int_div
from arbortally.llm.frames import text_or_empty
from arbortally.llm.permutation import FeistelPermutation
from arbortally.llm.text_arrays import block_slices, to_python_strings
from arbortally.operators.ordering import range_offset
from arbortally.scratch import materialize, scratch_scope, minimize_disk_usage

_MANIFEST_SCHEMA = (
    "n_tokens bigint, sequence_length int, sequences_per_shard int, token_bytes int,"
    " separator_id int, key string"
)
# Shard size is capped because a task reads each shard as a single binary value.
_MAX_SHARD_BYTES = 1 << 30


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that maps a slot to its storage location and its sequence."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    separator_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return (self.sequence_length + 1) * self.token_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard index and byte offset of a slot's record."""
        shard, record_index = divmod(slot, self.sequences_per_shard)
        return shard, record_index * self.stride


def write_shards(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    path: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    separator: str = "<|endoftext|>",
    passes: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ShardLayout:
    """Tokenise `docs` and write shards to the new directory `path`, shuffled according to `key`.

    The output bytes depend on the rows and the key, but not on partitioning or `passes`. Each pass
    shuffles and writes a subset of the shards, so more passes need less local disk.

    A null or empty text contributes only its separator, and a long text spans multiple sequences.
    Null ids sort first, ties are broken by a hash of the text, and duplicate rows are kept. The
    last sequence is padded with separators. Empty input produces a manifest and no shards. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    token_bytes = 2 if tokenizer.n_ids <= 1 << 16 else 4
    shard_bytes = sequences_per_shard * (sequence_length + 1) * token_bytes
    if (
        min(sequence_length, sequences_per_shard, passes) < 1
        or shard_bytes > _MAX_SHARD_BYTES
    ):
        raise ValueError("sizes and passes must be positive, and a shard at most 1 GiB")
    if Location(spark, path).exists():
        raise FileExistsError(path)

    separator_id = tokenizer.special_ids[separator]
    df = docs.select(named(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    with scratch_scope(), minimize_disk_usage(spark):
        stream, n_tokens = _build_token_stream(df, tokenizer, separator_id, token_bytes)
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            token_bytes,
            separator_id,
            key,
        )
        shards_per_pass = max(-(-layout.n_shards // passes), 1)
        for first_shard in range(0, layout.n_shards, shards_per_pass):
            shards = range(layout.n_shards)[first_shard : first_shard + shards_per_pass]
            _write_shard_range(
                _split_into_fragments(stream, layout), shards, layout, f"{path}/shards"
            )
    manifest = [F.lit(value).alias(name) for name, value in asdict(layout).items()]
    spark.range(1, numPartitions=1).select(*manifest).write.json(f"{path}/manifest")
    return layout


def read_layout(spark: SparkSession, path: str) -> ShardLayout:
    """Read the layout from the manifest. Fails after an interrupted write, which leaves no manifest."""
    return ShardLayout(
        **spark.read.schema(_MANIFEST_SCHEMA).json(f"{path}/manifest").first().asDict()
    )


def read_shards(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Read the records starting at `first_slot`, without opening earlier shards.

    The columns are `slot`, `shard`, `byte_offset`, `sequence` (its index in the stream) and
    `tokens` (the token ids as raw bytes).
    """
    layout = read_layout(spark, path)
    if not layout.n_shards:
        schema = (
            "slot bigint, shard int, byte_offset bigint, sequence bigint, tokens binary"
        )
        return spark.createDataFrame([], schema)

    def split_records(content: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(content), F.lit(layout.stride))
        payload_bytes = layout.stride - layout.token_bytes
        return F.transform(
            starts, lambda start: F.substring(content, start, payload_bytes)
        )

    shard = F.col("shard")
    record_index = F.col("record").cast("bigint")
    return (
        spark.read.load(f"{path}/shards", format="binaryFile")
        .filter(shard >= layout.locate(first_slot)[0])
        .select(
            shard,
            F.posexplode(let(F.col("content"), split_records)).alias(
                "record", "tokens"
            ),
        )
        .withColumn(
            "slot", shard.cast("bigint") * layout.sequences_per_shard + record_index
        )
        .filter(F.col("slot") >= first_slot)
        .withColumn(
            "sequence", _apply_permutation(F.col("slot"), layout.permutation.backward)
        )
        .select(
            "slot",
            shard,
            (record_index * layout.stride).alias("byte_offset"),
            "sequence",
            "tokens",
        )
    )


def _build_token_stream(
    df: DataFrame, tokenizer: BytePairTokenizer, separator_id: int, token_bytes: int
) -> tuple[DataFrame, int]:
    """Return each document's `tokens` with global `start` and `end` offsets, and the token count."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for block in block_slices(pc.binary_length(batch["text"]), INDEX_BYTES):
                ids = tokenizer.encode(to_python_strings(batch["text"][block]))
                offsets = ids.offsets.to_numpy()
                flat_ids = ids.values.to_numpy().astype(f"<u{token_bytes}")
                bounds = offsets + np.arange(len(offsets))
                documents = np.split(
                    np.insert(flat_ids, offsets[1:], separator_id), bounds[1:-1]
                )
                yield pa.record_batch(
                    {
                        "range": np.full(
                            len(ids), TaskContext.get().partitionId(), np.int32
                        ),
                        "start": token_offset + bounds[:-1],
                        "end": token_offset + bounds[1:],
                        "tokens": [document.tobytes() for document in documents],
                    }
                )
                token_offset += bounds[-1]

    # The input partition id is the last sort key so heavily duplicated rows can span partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    tokenized = materialize(
        df.withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("text")
        .mapInArrow(
            tokenize_partition, "range int, start bigint, end bigint, tokens binary"
        )
    ).frame
    token_counts = dict(tokenized.groupBy("range").agg(F.max("end")).collect())
    partition_offset = range_offset(token_counts, "range")
    stream = tokenized.withColumns(
        {bound: partition_offset + F.col(bound) for bound in ("start", "end")}
    )
    return stream, sum(token_counts.values())


def _split_into_fragments(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and tag each fragment with its sequence's `slot`."""
    length = layout.sequence_length
    width = layout.token_bytes
    start, end = F.col("start"), F.col("end")
    sequence_ids = F.sequence(int_div(start, length), int_div(end - 1, length))

    def slice_tokens(tokens: Column, sequence: Column) -> Column:
        lower = F.greatest(start, sequence * length)
        upper = F.least(end, (sequence + 1) * length)
        part = F.substring(tokens, (lower - start) * width + 1, (upper - lower) * width)
        return F.struct(sequence.alias("sequence"), part.alias("part"))

    fragments = let(
        F.col("tokens"),
        lambda tokens: F.transform(sequence_ids, lambda n: slice_tokens(tokens, n)),
    )
    slot = _apply_permutation(F.col("sequence"), layout.permutation.forward)
    return stream.select(start, F.inline(fragments)).withColumn("slot", slot)


def _write_shard_range(
    fragments: DataFrame, shards: range, layout: ShardLayout, path: str
) -> None:
    """Repartition to one partition per shard and write the records in slot order."""
    concatenated = F.expr("listagg(part) WITHIN GROUP (ORDER BY start)")
    padding = layout.separator_id.to_bytes(layout.token_bytes, "little")
    record = F.rpad(concatenated, layout.stride - layout.token_bytes, F.lit(padding))
    shard = int_div(F.col("slot"), layout.sequences_per_shard).cast("int")
    # The text sink writes bytes unchanged and commits a file only if its task succeeds.
    (
        fragments.withColumn("shard", shard)
        .filter(F.col("shard").between(shards[0], shards[-1]))
        .repartitionById(len(shards), "shard")
        .groupBy("shard", "slot")
        .agg(record.alias("record"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("record").cast("string"))
        .write.partitionBy("shard")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(path, compression="none", lineSep="\0" * layout.token_bytes)
    )


def _apply_permutation(
    index: Column, permutation_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    def permute(indices: pa.Array) -> pa.Array:
        return pa.array(permutation_fn(indices.to_numpy()))

    return F.arrow_udf(permute, "bigint").asNondeterministic()(index)
