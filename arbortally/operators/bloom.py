"""A Bloom filter stored as a DataFrame, so it can be built in parallel and scale to any size.

This is a blocked Bloom filter: all bits for a key are in one row's bitmap of up to 4 KiB, so a
probe is a single equi-join. At 15 bits per key, the false positive rate is about 8 in 10,000.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.operators.joins import lookup_join
from arbortally.scratch import Measured, materialize

_BITS_PER_KEY = 15
_NUM_HASHES = 10
# The size of Spark's built-in bitmaps.
_MAX_BLOCK_BYTES = 4096


@dataclass(frozen=True)
class BloomFilter:
    blocks: Measured
    n_blocks: int
    block_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter over the `key` column, sized by its approximate distinct count."""
        n_keys = df.agg(F.approx_count_distinct(key, 0.03)).first()[0]
        n_bytes = n_keys * _BITS_PER_KEY // 8 + 1
        n_blocks = math.ceil(n_bytes / _MAX_BLOCK_BYTES)
        block_bytes = math.ceil(n_bytes / n_blocks)
        bitmap = F.substring(F.bitmap_construct_agg("place"), 1, block_bytes)
        blocks = (
            df.select(
                _block(key, n_blocks),
                F.explode(_bit_positions(key, block_bytes)).alias("place"),
            )
            .groupBy("_block")
            .agg(bitmap.alias("_bitmap"))
        )
        return cls(materialize(blocks), n_blocks, block_bytes)

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose `key` may be in the filter. Its type must match the filter's key type."""

        def is_bit_set(position: Column) -> Column:
            byte = F.substring("_bitmap", F.shiftright(position, 3) + 1, 1)
            return F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        probed = lookup_join(
            df.select("*", _block(key, self.n_blocks)), self.blocks, ["_block"]
        )
        candidates = probed.filter(
            F.forall(_bit_positions(key, self.block_bytes), is_bit_set)
        )
        return candidates.drop("_block", "_bitmap")


def _block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(n_blocks)).alias("_block")


def _bit_positions(key: str, block_bytes: int) -> Column:
    seeds = F.sequence(F.lit(1), F.lit(_NUM_HASHES))
    return F.transform(
        seeds, lambda seed: F.pmod(F.xxhash64(key, seed), block_bytes * 8).cast("int")
    )
