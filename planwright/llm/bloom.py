"""A blocked Bloom filter in built-in functions, to keep rows without a partner out of a join."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter has at most so many 64-bit blocks. Ten million members let 6% of other values pass.
BLOCKS, BITS = 2**20, 3


@dataclass(frozen=True)
class BloomFilter:
    """A set of 64-bit hashes, broadcast as at most ``BLOCKS`` rows however many it holds."""

    blocks: DataFrame

    @classmethod
    def of(cls, members: DataFrame, hashed: Column) -> "BloomFilter":
        by_block = members.groupBy(_block_index(hashed).alias("block"))
        return cls(by_block.agg(F.bit_or(_bit_mask(hashed)).alias("set_bits")))

    def probable(self, rows: DataFrame, hashed: Column) -> DataFrame:
        """All rows whose hash is a member, and a few others."""
        return self._join(rows, hashed, "left_semi")

    def impossible(self, rows: DataFrame, hashed: Column) -> DataFrame:
        """The rows that are not ``probable``."""
        return self._join(rows, hashed, "left_anti")

    def _join(self, rows: DataFrame, hashed: Column, how: str) -> DataFrame:
        mask = _bit_mask(hashed)
        all_set = mask.bitwiseAND(self.blocks["set_bits"]) == mask
        passes = (_block_index(hashed) == self.blocks["block"]) & all_set
        return rows.join(F.broadcast(self.blocks), passes, how)


def _block_index(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BLOCKS))


def _bit_mask(hashed: Column) -> Column:
    one = F.lit(1).cast("long")
    places = (F.shiftright(hashed, 32 + 6 * bit).bitwiseAND(63) for bit in range(BITS))
    bits = (F.call_function("shiftleft", one, place.cast("int")) for place in places)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
