"""Connected components and PageRank as iterative joins, checkpointed to shared storage."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.rows import union_all
from tillworks.storage.scratch import Store, iterate, workspace

_log = logging.getLogger(__name__)

_STEPS_PER_ITERATION = 6

# Each task emits one partial sum per target per step, so fewer, larger tasks shuffle less data.
_FEWEST_MOVES_PER_TASK = 10_000
_MOST_MOVES_PER_TASK = 5_000_000
_BUCKETS_PER_TASK = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves have no row. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the iteration count is
    logarithmic in the path length, and adjacency lists are never collected.
    """
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    stars = iterate(
        edges.filter("high != low").distinct(),
        lambda current: _small_star(_large_star(current)).distinct(),
        lambda _, current: _is_star_forest(current),
        "edges",
    )
    return stars.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    joined = lookup(edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined = lookup(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the weighted PageRank score of each `node`. Nodes must be distinct and non-null.

    `edges` has one `weight` per `source` and `target`. The random walk follows an edge with
    probability `damping`; otherwise, or from a dangling node, it teleports to a random node.
    Converges when no score's relative change over an iteration exceeds `tolerance`.
    """
    if not 0 < damping < 1 or tolerance < 1e-13:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance be at least 1e-13"
        )

    def has_converged(previous: DataFrame | None, current: DataFrame) -> bool:
        return previous is not None and _mass_delta(previous, current) <= tolerance

    with workspace(nodes.sparkSession, "moves") as store:
        moves = store(_build_transitions(nodes, edges, damping))
        initial_mass = moves.groupBy("target").agg(F.sum("chance")).toDF("node", "mass")
        with _power_iteration_step(moves, store) as step:
            mass = iterate(initial_mass, step, has_converged, "mass")
    mass = mass.filter(F.isnotnull("node"))
    return mass.select(
        "node", (F.col("mass") / mass.agg(F.sum("mass")).scalar()).alias("score")
    )


@contextmanager
def _power_iteration_step(
    moves: DataFrame, store: Store
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs one PageRank iteration, valid within the `with` block.

    The transitions in `moves` are partitioned by source once and cached, so later steps shuffle
    only the probability mass. Skewed sources, such as the teleport hub, are salted into buckets
    across several tasks. There are at most `_BUCKETS_PER_TASK` such sources per task.
    """
    num_moves = moves.count()
    parallelism = moves.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(num_moves / _MOST_MOVES_PER_TASK)
    num_tasks = max(min_tasks, min(parallelism, num_moves // _FEWEST_MOVES_PER_TASK))
    num_buckets = F.ceil(
        F.count("*") / num_moves * num_tasks * _BUCKETS_PER_TASK
    ).alias("pieces")
    hot_sources = F.broadcast(
        store(moves.groupBy("source").agg(num_buckets).filter("pieces > 1"))
    )
    salted_key = (
        "(source, pmod(xxhash64(target), coalesce(pieces, 1)) AS piece) AS sender"
    )
    salted_moves = lookup(moves, hot_sources, ["source"]).selectExpr(
        salted_key, "target", "chance"
    )
    salted_moves = (
        salted_moves.repartition(num_tasks, "sender")
        .sortWithinPartitions("sender")
        .persist()
    )
    try:
        # Spark only knows a cached DataFrame's partitioning once the cache is materialised.
        salted_moves.count()
        yield lambda mass: _propagate_mass(mass, salted_moves, hot_sources)
    finally:
        salted_moves.unpersist()


def _propagate_mass(
    mass: DataFrame, salted_moves: DataFrame, hot_sources: DataFrame
) -> DataFrame:
    all_salts = "explode(sequence(0L, coalesce(pieces, 1) - 1)) AS piece"
    for _ in range(_STEPS_PER_ITERATION):
        salted_mass = lookup(
            mass.toDF("source", "mass"), hot_sources, ["source"]
        ).selectExpr("*", all_salts)
        salted_mass = salted_mass.selectExpr("(source, piece) AS sender", "mass")
        contributions = salted_moves.join(salted_mass.hint("merge"), "sender")
        mass = (
            contributions.groupBy("target")
            .agg(F.expr("sum(mass * chance)"))
            .toDF("node", "mass")
        )
    return mass


def _mass_delta(previous: DataFrame, current: DataFrame) -> float:
    joined = current.join(previous.toDF("node", "earlier"), "node")
    delta = joined.selectExpr("coalesce(max(abs(earlier / mass - 1)), 0)").first()[0]
    _log.info("A PageRank pass changed scores by a fraction of up to %.1e", delta)
    return delta


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities, routing teleports through a virtual hub (the null node).

    The hub's mass is dropped afterwards, so scores are unchanged, but a step needs no global
    aggregate and several steps fit in one Spark job. Because the hub also retains `1 - damping` of
    its mass, each step scales the error by at most `damping`.
    """
    hub = F.lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    direct = lookup(edges, out_weights, ["source"], "inner")
    direct = direct.select("source", "target", damping * F.expr("weight / outgoing"))
    to_hub = nodes.join(out_weights.toDF("node", "outgoing"), "node", "left")
    to_hub = to_hub.select(
        "node", hub, F.when(F.isnull("outgoing"), 1.0).otherwise(1 - damping)
    )
    from_hub = nodes.select(hub, "node", damping / nodes.agg(F.count("*")).scalar())
    hub_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        hub, hub, F.lit(1 - damping)
    )
    return union_all(
        df.toDF("source", "target", "chance")
        for df in (direct, to_hub, from_hub, hub_loop)
    )
