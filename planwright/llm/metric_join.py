"""Exact Jaccard similarity self-join of sets, using recursive Voronoi partitioning.

Based on Jacox and Samet, "Metric space similarity joins" (2008), and Silva and Reed, "Exploiting
MapReduce-based similarity joins" (2012). Each recursion level is one Spark pass:

1. Pivots are sampled from each oversized region, and each member is assigned to its nearest
   pivot's region. Members far from all pivots form one outer region.
2. By the triangle inequality, a member can have a match in another region only if that pivot is at
   most twice the join radius farther than its own. It is replicated to these boundary windows as a
   guest, towards the earlier region only. Guests are never paired with each other, so each pair is
   compared exactly once.
3. A region that pivots cannot split is a ball of near-duplicates. Its core members, within half
   the radius of the centre, are all linked without comparison. The remaining members (the rim) are
   compared in tiles of bounded size.

A region with few tiles is shuffled once per tile. A larger region is materialized once and its rim
is broadcast in bounded batches (waves), so disk usage for the sets is linear in the region size.

Links are never materialized as pairs. Each tile returns link counts and a spanning forest.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.llm import arrays
from planwright.llm.frames import broadcast_if_small
from planwright.llm.voronoi import JaccardSpace
from planwright.operators.joins import lookup_join, anti_join
from planwright.sources.scratch import materialize

MIN_CANDIDATES, MAX_CANDIDATES = 8, 64
# Stop splitting at this depth, or when a region retains over this fraction of its parent's members.
MAX_DEPTH, STALLED = 16, 0.9
TILE_SHINGLES = 500_000
SHUFFLED_TILES = 3
# Target size of a broadcast wave and per-set overhead beyond its shingles, both in 64-bit values.
WAVE_VALUES, SET_VALUES = 2_000_000, 10
TILE_PAIR_KEYS = ("region", "low", "high")
LINKS_SCHEMA = "node long, root long, n_links long"


@dataclass(frozen=True)
class MetricJoin:
    """A self-join that links sets with a Jaccard similarity of at least ``min_percent``.

    Regions with at most ``leaf_sets`` sets are not split, and each task holds two tiles of about
    ``tile_sets`` sets at a time. Neither setting affects the result.
    """

    min_percent: int
    leaf_sets: int = 24
    tile_sets: int = 512

    @property
    def space(self) -> JaccardSpace:
        return JaccardSpace(self.min_percent)

    def links(self, sets: DataFrame) -> DataFrame:
        """Self-join non-empty sets within each initial region.

        The input needs the columns ``region``, ``node``, ``copies``, ``size`` and ``shingles``.
        Each output row maps a ``node`` to a ``root`` in the same connected component. Summing
        ``n_links`` over a node's rows gives the total ``copies`` of its direct matches.
        """
        members = sets.select(
            "region", "node", "copies", "size", "shingles"
        ).withColumns(
            {
                "guest_levels": F.lit(0).cast("long"),
                "parent_sets": F.lit(None).cast("long"),
                "core": F.lit(None).cast("boolean"),
            }
        )
        leaves = []
        for depth in itertools.count():
            members = materialize(members)
            splittable = members.filter(F.col("core").isNull())
            oversized = broadcast_if_small(self._crowded(splittable, depth))
            if oversized.isEmpty():
                leaves.append(members)
                break
            leaves.append(anti_join(members, oversized, ["region"]))
            members = self._divide(splittable, oversized, depth)
        members = reduce(DataFrame.unionByName, leaves).fillna({"core": False})
        return materialize(self._tile_links(members).unionByName(_core_links(members)))

    def _tiles(self, condition: Column) -> Column:
        """Return the number of tiles needed for a region's members that satisfy ``condition``."""
        tile_fraction = F.greatest(
            F.lit(1 / self.tile_sets), F.col("size") / TILE_SHINGLES
        )
        return F.ceil(
            F.sum(F.when(condition, F.least(tile_fraction, F.lit(1.0))).otherwise(0))
        )

    def _crowded(self, members: DataFrame, depth: int) -> DataFrame:
        """Find oversized regions. Guest-majority ones also count as stalled, to cap replication."""
        count = F.count("*")
        stalled = F.coalesce(count > STALLED * F.max("parent_sets"), F.lit(False))
        stalled |= 2 * F.count_if(F.col("guest_levels") != 0) > count
        return (
            members.groupBy("region")
            .agg(
                count.alias("n_sets"),
                self._tiles(F.lit(True)).alias("tiles"),
                (stalled | F.lit(depth >= MAX_DEPTH)).alias("stalled"),
            )
            .filter(F.col("n_sets") > self.leaf_sets)
        )

    def _divide(
        self, members: DataFrame, oversized: DataFrame, depth: int
    ) -> DataFrame:
        """Split oversized regions. All tiles of a region receive the same pivot candidates."""
        schema, space = members.schema, self.space
        members = lookup_join(members, oversized, ["region"], "inner")
        sample_window = Window.partitionBy("region").orderBy(
            F.xxhash64("node", F.lit(depth)), "node"
        )
        candidates = (
            members.withColumn("draw", F.row_number().over(sample_window))
            .filter(F.col("draw") <= MAX_CANDIDATES)
            .filter(
                F.col("draw") <= F.greatest(F.sqrt("n_sets"), F.lit(MIN_CANDIDATES))
            )
            .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        )
        tiled = members.withColumns(
            {"draw": F.lit(0), "tile": F.pmod(F.xxhash64("node"), "tiles")}
        )

        def assign_regions(tile: pa.Table) -> pa.Table:
            return space.place(tile, depth).select(schema.names)

        return (
            tiled.unionByName(candidates)
            .groupBy("region", "tile")
            .applyInArrow(assign_regions, schema)
        )

    def _tile_links(self, members: DataFrame) -> DataFrame:
        """Compare each rim tile with every tile of its region. A small region is one rim tile."""
        is_core = F.col("core")
        rim_tiles = F.col("rim_tiles")
        counts = members.groupBy("region").agg(
            self._tiles(~is_core).alias("rim_tiles"),
            self._tiles(is_core).alias("core_tiles"),
        )
        counts = broadcast_if_small(counts.filter(rim_tiles > 0))
        node_hash = F.xxhash64("node")
        n_tiles = rim_tiles + F.col("core_tiles")
        tile = F.when(is_core, rim_tiles + F.pmod(node_hash, "core_tiles"))
        tiled = lookup_join(members, counts, ["region"], "inner").withColumn(
            "tile", tile.otherwise(F.pmod(node_hash, rim_tiles))
        )
        is_large = n_tiles > SHUFFLED_TILES
        link_dfs = [self._compare_shuffled(tiled.filter(~is_large))]
        if n_stored_tiles := counts.filter(is_large).agg(F.sum(n_tiles)).first()[0]:
            link_dfs += self._compare_in_waves(tiled.filter(is_large), n_stored_tiles)
        return reduce(DataFrame.unionByName, link_dfs)

    def _compare_shuffled(self, tiled: DataFrame) -> DataFrame:
        """Compare tiles by shuffling a copy of each set to every tile pair it belongs to."""
        n_pairs = F.col("rim_tiles") + F.when(F.col("core"), 0).otherwise(
            F.col("core_tiles")
        )
        space = self.space

        def compare(tile_pair: pa.Table) -> pa.Table:
            return space.compare(tile_pair)

        return (
            tiled.withColumn("partner", F.explode(F.sequence(F.lit(0), n_pairs - 1)))
            .withColumns(
                {
                    "low": F.least("tile", "partner"),
                    "high": F.greatest("tile", "partner"),
                }
            )
            .groupBy(*TILE_PAIR_KEYS)
            .applyInArrow(compare, LINKS_SCHEMA)
        )

    def _compare_in_waves(self, tiled: DataFrame, n_tiles: int) -> Iterator[DataFrame]:
        """Yield the links of each broadcast wave. Joined tile pairs are never written to disk."""
        member = F.struct("node", "copies", "size", "guest_levels", "tile", "shingles")
        weight = F.sum(F.size("shingles") + SET_VALUES)
        space = self.space
        tiles = materialize(
            tiled.repartition(math.ceil(n_tiles / 2), "region", "tile")
            .groupBy("region", "tile", "core")
            .agg(F.collect_list(member).alias("sets"), weight.alias("weight"))
            .withColumnRenamed("tile", "high")
        )
        rim = tiles.filter(~F.col("core")).withColumnsRenamed(
            {"high": "low", "sets": "low_sets"}
        )
        n_waves = math.ceil(rim.agg(F.sum("weight")).first()[0] / WAVE_VALUES)
        low, high = F.col("low"), F.col("high")
        pair_sets = F.when(low == high, F.col("sets")).otherwise(
            F.concat("low_sets", "sets")
        )

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile_pair in _group_by_tile_pair(batches):
                yield from space.compare(tile_pair).to_batches()

        for wave in range(n_waves):
            rim_batch = rim.filter(
                F.pmod(F.hash("region") + low, F.lit(n_waves)) == wave
            )
            pairs = tiles.join(
                F.broadcast(rim_batch.select("region", "low", "low_sets")), "region"
            )
            pair_members = pairs.filter(low <= high).select(
                *TILE_PAIR_KEYS, F.inline(pair_sets)
            )
            yield materialize(pair_members.mapInArrow(compare, LINKS_SCHEMA))


def _group_by_tile_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows into one table per tile pair. Each pair's rows must be contiguous."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = reduce(
                np.union1d,
                (arrays.run_offsets(batch[key].to_numpy()) for key in TILE_PAIR_KEYS),
            )
            yield from (batch[start:end] for start, end in itertools.pairwise(bounds))

    for _, runs in itertools.groupby(
        iter_runs(), lambda run: [run[key][0].as_py() for key in TILE_PAIR_KEYS]
    ):
        yield pa.Table.from_batches(list(runs))


def _core_links(members: DataFrame) -> DataFrame:
    core = members.filter("core").select("region", "node", "copies")
    totals = core.groupBy("region").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    n_links = F.col("all") - F.col("copies")
    return lookup_join(core, totals, ["region"]).select(
        "node", "root", n_links.alias("n_links")
    )
