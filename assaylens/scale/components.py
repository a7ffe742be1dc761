"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import LoopState


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``node``, ``neighbour``) to a ``component``.

    A component is identified by one of its nodes. Nodes that have only self-loops are omitted.

    In each iteration, every node merges into the node with the lowest hash among itself and its neighbours.
    This shrinks the graph by a constant factor on average, so even a long chain takes a logarithmic number
    of iterations. High-degree nodes are reduced by partial aggregation, without collecting their neighbours.
    A leaf node uses its neighbour's merge target, so a star graph of any size contracts in one iteration.
    """
    mappings, graph_state = [], LoopState()
    for iteration in count():
        edges = graph_state.advance(_symmetrise_edges(edges))
        candidates = Lookup.of(_choose_merge_targets(edges, iteration), ["node"])
        mapping = candidates.with_table(candidates.table.select("node", "component"))
        if not mapping.row_count:
            break
        followers = candidates.table.select(
            F.col("node").alias("follower"), F.col("leader").alias("node")
        )
        targets = mapping.attach(followers, salt_by=["follower"]).select(
            F.col("follower").alias("node"), "component"
        )
        mapping = Lookup.of(targets, ["node"])
        mappings.append(mapping.table)
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, mapping), mapping
        )

    components = mappings.pop() if mappings else mapping.table
    for earlier_mapping in reversed(mappings):
        final_lookup = Lookup.of(
            components.toDF("component", "final_component"), ["component"]
        )
        components = final_lookup.attach(
            earlier_mapping, "left", salt_by=["node"]
        ).select("node", F.coalesce("final_component", "component").alias("component"))
    return components


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "neighbour")
    backward = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return (
        edges.where(F.col("node") != F.col("neighbour"))
        .select(F.inline(F.array(forward, backward)))
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's candidate merge target (``component``) and the ``leader`` whose target it uses."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(iteration), col), F.col(col).alias("end"))
        for col in ("node", "neighbour")
    ]
    leader = F.when(F.count("*") == 1, F.min("neighbour")).otherwise(F.col("node"))
    return edges.groupBy("node").agg(
        F.min(F.least(*endpoints))["end"].alias("component"), leader.alias("leader")
    )


def _relabel_and_reverse_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    """Relabel one endpoint of each edge and reverse the edge, so that two calls relabel both endpoints."""
    return mapping.attach(edges, salt_by=["neighbour"]).select(
        F.col("neighbour").alias("node"), F.col("component").alias("neighbour")
    )
