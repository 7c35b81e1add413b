"""Set similarity join over size-banded tiles, filtering by bitmap signature before computing exact intersections.

Similar sets have similar sizes, so they fall in the same or adjacent size *bands*. Sets with the same family and band
form a *cell*, each cell is hash-partitioned into *slices* of bounded weight, and a *tile* is one slice or a pair of
slices. A task therefore holds at most two slices, regardless of family size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    binary_search,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from forecourt.llm.shingles import SimilarityConfig, ShingleSets
from forecourt.llm.tables import materialize

# Fixed overhead added to each set's shingle count. It also bounds the number of pairs in a tile of tiny sets.
_SET_WEIGHT = 512
_VERIFY_BATCH_SIZE = 16
_EDGE_COLUMNS = ("doc_id", "other_id", "intersection", "union")


def weight() -> Column:
    """Return a set's contribution to the weight of its slice."""
    return F.col("n_shingles") + _SET_WEIGHT


def bitmap_signatures(sets: ShingleSets) -> np.ndarray:
    """Build one bitmap per set, in which each shingle flips the bit that it hashes to (Sandes et al., 2020)."""
    words_per_bitmap = -(-int(sets.sizes.max()) // 64)
    bitmaps = np.zeros(len(sets.sizes) * words_per_bitmap, np.uint64)
    word_idx = ((sets.values >> 6) % words_per_bitmap).astype(int)
    bit_idx = sets.values % 64
    np.bitwise_xor.at(
        bitmaps, parent_indices(sets.sizes) * words_per_bitmap + word_idx, 1 << bit_idx
    )
    return bitmaps.reshape(-1, words_per_bitmap)


def overlap_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Upper-bound the overlap of set ``probe`` with each candidate. Every differing bit implies an unshared shingle."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=int
    )
    return np.minimum(
        (sizes[probe] + sizes[candidates] - hamming_distances) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


def _find_tile_edges(
    tile: pa.Table, rule: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Find edges across a tile's two sides, or within its only side. Skip connected pairs unless ``every_link``."""
    tile = tile.sort_by([("side", "ascending"), ("doc_id", "ascending")])
    sets = ShingleSets.of(tile["text"].combine_chunks(), rule.shingle_words)
    ids = tile["doc_id"].to_numpy()
    sides = tile["side"].to_numpy()
    sizes = sets.sizes
    offsets = lengths_to_offsets(sets.sizes)
    bitmaps = bitmap_signatures(sets)
    components = np.arange(len(ids))
    edges = [np.empty((len(_EDGE_COLUMNS), 0), np.int64)]
    right_idx = np.flatnonzero(sides >= 0)
    for probe in np.flatnonzero(sides <= 0):
        candidates = right_idx[
            (right_idx > probe) & (components[right_idx] != components[probe])
        ]
        candidates = candidates[
            rule.holds(
                overlap_bounds(bitmaps, sizes, probe, candidates),
                sizes[probe] + sizes[candidates],
            )
        ]
        while len(candidates):
            batch = candidates[:_VERIFY_BATCH_SIZE]
            candidates = candidates[_VERIFY_BATCH_SIZE:]
            batch_shingles = sets.values[concat_ranges(offsets[batch], sizes[batch])]
            match_positions = binary_search(
                sets.values[offsets[probe] : offsets[probe + 1]], batch_shingles
            )
            overlap = np.add.reduceat(
                match_positions >= 0, lengths_to_offsets(sizes[batch])[:-1], dtype=int
            )
            size_sums = sizes[probe] + sizes[batch]
            is_similar = rule.holds(overlap, size_sums)
            endpoints = np.minimum(ids[probe], ids[batch]), np.maximum(
                ids[probe], ids[batch]
            )
            edges.append(
                np.stack([*endpoints, overlap, size_sums - overlap])[:, is_similar]
            )
            if is_similar.any() and not every_link:
                should_merge = np.zeros(len(ids), bool)
                should_merge[components[batch[is_similar]]] = True
                components[should_merge[components]] = components[probe]
                candidates = candidates[components[candidates] != components[probe]]
    return pa.table(list(np.concatenate(edges, axis=1)), names=list(_EDGE_COLUMNS))


class Tiling:
    """Shingle sets (``doc_id``, ``text``, ``n_shingles``, ``family``, ``group``) partitioned into slices.

    Sets with the same non-null ``group`` are known to be connected, and are not compared with each other.
    """

    def __init__(self, sets: DataFrame, rule: SimilarityConfig, slice_weight: int):
        # The 1.001 margin prevents rounding errors from putting two similar sizes two bands apart.
        band = F.floor(
            F.log("n_shingles") / math.log(100 / rule.percent * 1.001)
        ).alias("band")
        self._rule = rule
        self._sets = sets.withColumn("cell", F.struct("family", band, "group"))
        n_slices = F.ceil(F.sum(weight()) / slice_weight).alias("slices")
        self._cells = materialize(
            self._sets.groupBy("cell").agg(n_slices, F.count("*").alias("sets"))
        )
        self._slices = self._cells.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )

    def is_crowded(self) -> bool:
        """Return whether any cell needs more than one slice."""
        return not self._cells.filter("slices > 1").isEmpty()

    def tree_links(self) -> DataFrame:
        """Return edges that connect most near-duplicates in each multi-slice cell, using only one tile per slice."""
        child_slices = self._slices.filter("number > 0")
        tiles = child_slices.selectExpr(
            "struct(cell, number DIV 2 AS number) AS one",
            "struct(cell, number) AS other",
        )
        return self._compare(tiles, F.lit(False), every_link=False)

    def links(self, every_link: bool) -> DataFrame:
        """Return edges from all tiles: all of them if ``every_link``, otherwise enough to preserve connectivity."""
        slices = self._slices.selectExpr(
            "cell.family", "cell.band", "sets", "struct(cell, number) AS one"
        )
        left_slices = slices.withColumn(
            "band", F.explode(F.array("band", F.col("band") + 1))
        )
        pairs = left_slices.join(
            slices.selectExpr("family", "band", "one AS other"), ["family", "band"]
        )
        candidate_pairs = pairs.filter(
            "(one.cell.group = other.cell.group) IS NOT TRUE"
        )
        tiles = candidate_pairs.filter("one < other OR one = other AND sets > 1")
        return self._compare(tiles, F.col("one") != F.col("other"), every_link)

    def _compare(
        self, tiles: DataFrame, is_two_sided: Column, every_link: bool
    ) -> DataFrame:
        rule, side = self._rule, is_two_sided.cast("int")

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, rule, every_link)

        sides = F.array(
            F.struct("one.*", (-side).alias("side")),
            F.struct("other.*", side.alias("side")),
        )
        tile_slices = tiles.select(
            F.md5(F.to_json(F.struct("one", "other"))).alias("tile"),
            F.inline(F.array_distinct(sides)),
        )
        partitioned_sets = self._sets.join(self._cells, "cell").withColumn(
            "number", F.pmod(F.xxhash64("text"), "slices")
        )
        tile_rows = partitioned_sets.join(tile_slices, ["cell", "number"]).select(
            "tile", "side", "doc_id", "text"
        )
        return tile_rows.groupBy("tile").applyInArrow(
            find_edges, ", ".join(f"`{name}` long" for name in _EDGE_COLUMNS)
        )
