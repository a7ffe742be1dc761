"""Link similar sets within each group without materializing all pairs or loading a large group into one task.

Each task compares the members of one bounded-size tile and returns a spanning forest of their links. A small group
is one tile. A larger group is first hash-partitioned into small tiles, and its most central member, the anchor, is
replicated to each. This handles a large cluster of near-duplicates in linear time, because members connected to the
anchor need not be compared with each other. Unanchored members are then compared with all others, block by block, so
no link is missed. That is quadratic if there are many, so callers can opt to handle such ``crowded`` groups themselves.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges
from assaylens.llm.batches import Batches, as_objects, map_batches, shuffle_partitions
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize

_TILE_KEY = ("group", "row", "column")
_LINK_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "doc_id": pa.int64(),
        "root": pa.int64(),
        "anchored": pa.bool_(),
    }
)
_LINKS_PER_BATCH = 10_000
# The first pass replicates only the anchor, so its tiles can be much smaller than the blocks compared pairwise.
_TILES_PER_BLOCK = 8
# Floating-point tolerance, so that a similarity exactly at the threshold still counts as a match.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Links:
    """The ``edges`` (``node``, ``neighbour``) and the ``doc_id`` of each member of a ``crowded`` group, if any."""

    edges: DataFrame
    crowded: DataFrame | None = None


@dataclass(frozen=True)
class JaccardLinks:
    """Links members whose sets, decoded from their payloads by ``elements_of``, meet the Jaccard ``threshold``."""

    elements_of: Callable[[bytes], np.ndarray]
    threshold: float
    block_bytes: int

    def within_groups(
        self, members: DataFrame, max_unanchored_blocks: float = math.inf
    ) -> Links:
        """Return edges with the same connected components as the full set of within-group links.

        ``members`` must have non-null ``group``, ``doc_id``, binary ``payload`` and ``centrality`` columns.
        ``centrality`` is any estimate of how many others a member resembles; it affects only performance.

        A group is ``crowded`` if its unanchored members fill more than ``max_unanchored_blocks`` blocks. Some of its
        links are then missing from the edges, and the caller must find them.
        """
        members = materialize(members)
        num_tiles = F.least(
            F.ceil(F.sum(F.length("payload")) * _TILES_PER_BLOCK / self.block_bytes),
            F.count("*") - 1,
        )
        anchor = F.max_by("doc_id", F.struct("centrality", "doc_id"))
        group_stats = members.groupBy("group").agg(
            num_tiles.alias("tiles"), anchor.alias("anchor")
        )
        large_groups = Lookup.of(group_stats.where("tiles > 1"), ["group"])
        small_group_members = large_groups.attach(members, "anti", salt_by=["doc_id"])
        edges = _links_to_edges(
            self._link(
                _assign_tiles(small_group_members, F.lit(0), F.lit(0), F.lit(False))
            )
        )
        if not large_groups.row_count:
            return Links(edges)

        anchor_edges, marked = self._link_to_anchors(
            large_groups.attach(members, salt_by=["doc_id"])
        )
        anchored = F.col("anchored")
        edges = edges.union(anchor_edges)
        block_counts = self._blocks(~anchored).alias("loose"), self._blocks(
            anchored
        ).alias("tied")
        unresolved = Lookup.of(
            marked.groupBy("group").agg(*block_counts).where("loose > 0"), ["group"]
        )
        if not unresolved.row_count:
            return Links(edges)

        marked = unresolved.attach(marked, salt_by=["doc_id"])
        over_limit = F.col("loose") > max_unanchored_blocks
        deferred = (
            None
            if unresolved.table.where(over_limit).isEmpty()
            else marked.where(over_limit).select("doc_id")
        )
        return Links(
            edges.union(self._link_blocks(marked.where(~over_limit))), deferred
        )

    def _link_to_anchors(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Link tiles that share their group's anchor. Return the edges and the members with an ``anchored`` flag."""
        is_anchor = F.col("doc_id") == F.col("anchor")
        num_tiles = F.col("tiles")
        anchors = (
            members.where(is_anchor)
            .groupBy("group", "doc_id", "tiles")
            .agg(F.min("payload").alias("payload"))
        )
        tiled_members = _assign_tiles(
            members, F.pmod(_member_hash(), num_tiles), F.lit(0), is_anchor
        )
        replicas = _assign_tiles(
            anchors.withColumn("tile", _explode_range(num_tiles)),
            F.col("tile"),
            F.lit(0),
            F.lit(True),
        )
        links = materialize(self._link(tiled_members.union(replicas)))
        anchored_members = (
            links.where("anchored").select("group", "doc_id", "anchored").distinct()
        )
        marked = members.join(anchored_members, ["group", "doc_id"], "left")
        return _links_to_edges(links), materialize(
            marked.withColumn("anchored", F.coalesce("anchored", is_anchor))
        )

    def _link_blocks(self, members: DataFrame) -> DataFrame:
        """Return edges from comparing each unanchored (``loose``) block with all blocks, anchored (``tied``) or not."""
        anchored, n_unanchored, n_anchored, other_block = map(
            F.col, ("anchored", "loose", "tied", "partner")
        )
        block = F.when(
            anchored, n_unanchored + F.pmod(_member_hash(), n_anchored)
        ).otherwise(F.pmod(_member_hash(), n_unanchored))
        replicas = members.withColumn(
            "partner",
            _explode_range(
                F.when(anchored, n_unanchored).otherwise(n_unanchored + n_anchored)
            ),
        )
        tiles = _assign_tiles(
            replicas,
            F.least(block, other_block),
            F.greatest(block, other_block),
            anchored,
        )
        return materialize(_links_to_edges(self._link(tiles)))

    def _blocks(self, condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.length("payload")).otherwise(0))
            / self.block_bytes
        )

    def _link(self, tiles: DataFrame) -> DataFrame:
        """Return each member linked to an earlier one in its tile, its ``root`` and the root's ``anchored`` flag."""

        def iter_links(batches: Batches) -> Iterator[tuple]:
            rows = (
                row for batch in batches for row in zip(*map(as_objects, batch.columns))
            )
            for (group, _, _), tile in groupby(rows, itemgetter(0, 1, 2)):
                *_, anchored, doc_ids, payloads = zip(*tile)
                sets = [self.elements_of(payload) for payload in payloads]
                for member, root in spanning_links(sets, self.threshold, sum(anchored)):
                    yield group, doc_ids[member], doc_ids[root], anchored[root]

        def link_partition(batches: Batches) -> Batches:
            links = iter_links(batches)
            while chunk := list(islice(links, _LINKS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), _LINK_SCHEMA)

        # Set the partition count explicitly: a tile needs far more compute than Spark would estimate from its size.
        partitioned = tiles.repartition(
            shuffle_partitions(tiles.sparkSession), *_TILE_KEY
        )
        ordered = partitioned.sortWithinPartitions(
            *_TILE_KEY, F.desc("anchored"), "doc_id"
        )
        return map_batches(
            ordered,
            link_partition,
            "group bigint, doc_id bigint, root bigint, anchored boolean",
        )


def spanning_links(
    sets: Sequence[np.ndarray], threshold: float, num_connected: int = 0
) -> Iterator[tuple[int, int]]:
    """Yield ``(index, root)`` for each non-empty set that is not the root (first set) of its connected component.

    The first ``num_connected`` sets are known to be connected; they are neither compared with each other nor
    yielded. Each component is traversed from its root, and visited sets are removed from the candidates.
    """
    sizes = np.array([len(elements) for elements in sets])
    _, codes, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Elements unique to one set cannot add to an overlap, and a set with too many of them cannot meet the threshold.
    is_shared = frequencies[codes] > 1
    codes = codes[is_shared]
    lengths = np.bincount(lengths_to_segment_ids(sizes)[is_shared], minlength=len(sets))
    offsets = lengths_to_offsets(lengths)
    is_candidate = lengths >= threshold * sizes - _TOLERANCE
    frontier, root = np.flatnonzero(is_candidate[:num_connected]).tolist(), 0
    pending = np.flatnonzero(is_candidate[num_connected:]) + num_connected
    pending_codes = codes[ranges(offsets[pending], lengths[pending])]

    mask = np.zeros(len(frequencies), np.int32)
    while len(pending) > (0 if frontier else 1):
        if not frontier:
            root, pending = pending[0], pending[1:]
            frontier = [root]
            pending_codes = pending_codes[lengths[root] :]
        current = frontier.pop()
        current_codes = codes[offsets[current] : offsets[current + 1]]
        mask[current_codes] = 1
        overlaps = np.add.reduceat(
            mask.take(pending_codes),
            lengths_to_offsets(lengths[pending])[:-1],
            dtype=np.int32,
        )
        mask[current_codes] = 0
        is_linked = (
            overlaps
            >= threshold * (sizes[current] + sizes[pending] - overlaps) - _TOLERANCE
        )
        if is_linked.any():
            neighbours = pending[is_linked].tolist()
            frontier += neighbours
            pending, pending_codes = (
                pending[~is_linked],
                pending_codes[np.repeat(~is_linked, lengths[pending])],
            )
            yield from ((member, root) for member in neighbours)


def _assign_tiles(
    members: DataFrame, row: Column, column: Column, anchored: Column
) -> DataFrame:
    tile_coords = [row.cast("long").alias("row"), column.cast("long").alias("column")]
    return members.select(
        "group", *tile_coords, anchored.alias("anchored"), "doc_id", "payload"
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("doc_id").alias("node"), F.col("root").alias("neighbour"))


def _member_hash() -> Column:
    return F.xxhash64("group", "doc_id")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
