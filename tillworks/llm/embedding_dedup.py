"""Near-duplicate vector detection using LSH collision counting over random projections.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015): unit vectors are projected
onto many random lines and sorted along each. Two vectors *collide* on a line if one falls in the
window centred on the other. Cosine similarity is computed only for pairs with enough collisions.

A window covers a fixed fraction of all vectors, so collision counting alone is still quadratic.
Each label's vectors are therefore bucketed (`cell`) by the signs of additional projections in
several hash tables (`deal`), and collisions are counted per bucket. A pair is counted only in the
first table where it shares a bucket. The number of tables and the collision threshold are both
derived from the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import apply_kernel, to_list_array
from tillworks.llm.identity import with_component, with_root
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import lookup
from tillworks.storage.scratch import Store, materialise, workspace

_SPACE_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_SPACE_KEYS, "deal", "cell"]

# Window half-width, in standard deviations of the projected difference of a pair at `min_cosine`.
_WINDOW_DEVIATIONS = 2.0


@dataclass(frozen=True)
class ProjectionSearch:
    """Parameters for the random-projection LSH search.

    A pair at exactly `min_cosine` is found with probability `recall`; more similar pairs are more
    likely to be found. Buckets hold up to `cell_size` vectors on average, and a task compares two
    blocks of that size at a time.
    """

    min_cosine: float = 0.98
    recall: float = 0.9999
    lines: int = 24
    cell_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1 and 0 < self.recall < 1 and 0 < self.lines < 256
        ):
            raise ValueError(
                "min_cosine and recall must lie in (0, 1), and lines in 1 to 255"
            )

    @property
    def half_window(self) -> float:
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)

    def collisions_needed(self) -> int:
        """Return the highest collision threshold with a miss rate of at most `(1 - recall) / 2`."""
        collision_prob = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        binomial_pmf = (
            math.comb(self.lines, k)
            * collision_prob**k
            * (1 - collision_prob) ** (self.lines - k)
            for k in range(self.lines + 1)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(binomial_pmf))

    def deals_needed(self, num_bits: int) -> int:
        """Return the number of hash tables needed for a miss rate of at most `(1 - recall) / 2`."""
        if not num_bits:
            return 1
        same_bucket_prob = (1 - math.acos(self.min_cosine) / math.pi) ** num_bits
        return math.ceil(
            math.log((1 - self.recall) / 2) / math.log(1 - same_bucket_prob)
        )

    def project(
        self, vectors: np.ndarray, num_projections: int, family: int
    ) -> np.ndarray:
        """Project vectors onto random Gaussian directions, seeded identically in every task."""
        rng = np.random.default_rng([self.seed, family])
        return vectors @ rng.standard_normal((vectors.shape[1], num_projections))


def find_near_duplicate_vectors(
    vectors: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Reads `vec_id`, `embedding` and `label`; other columns are dropped. Vectors with the same label
    and dimension are linked if their double-precision cosine similarity meets the threshold.
    `component_id` is the minimum id in the connected component, and `kept` is true if it equals the
    row's id. Rows with a null label, or a vector that is null, empty, zero or has a null or
    non-finite element, are never linked. Duplicate rows link to each other. Ids may be duplicated
    or null; `component_id` is null only if every id in the component is null.

    Identical vectors are deduplicated before comparison. Tasks count links locally and emit only a
    spanning forest, so a large cluster of near-duplicates costs time but only linearly many rows.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    with workspace(vectors.sparkSession, "vectors") as store:
        points = rows.groupBy("label", "embedding").agg(F.count("*").alias("copies"))
        new_cols = {
            "dimensions": F.size("embedding"),
            "node": F.monotonically_increasing_id(),
        }
        points = store(points.filter(_is_valid_vector()).withColumns(new_cols))
        tiles = _assign_tiles(points, search, store).groupBy(*_CELL_KEYS, "low", "high")
        edges = store(
            tiles.applyInArrow(
                lambda tile: _link_tile(tile, search),
                "node long, links long, near long",
            )
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        point_roots = with_root(
            points, connected_components(edges.select("node", "near"))
        )
        members = lookup(
            rows, point_roots.join(link_counts, "node", "left"), ["label", "embedding"]
        )
        n_links = F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
        members = materialise(members.select("vec_id", n_links, "root"), "members")
    return with_component(members, "vec_id").drop("root")


def _is_valid_vector() -> Column:
    all_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.isnotnull("label")
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _assign_tiles(
    points: DataFrame, search: ProjectionSearch, store: Store
) -> DataFrame:
    """Replicate each point to every tile (pair of blocks) it belongs to in each hash table."""
    num_bits = F.greatest(
        F.ceil(F.log2(F.count("*") / search.cell_size)), F.lit(0)
    ).alias("signs")
    points = lookup(
        points, points.groupBy(*_SPACE_KEYS).agg(num_bits), _SPACE_KEYS, "inner"
    )
    kernel_input = F.struct("embedding", "dimensions", "signs")
    buckets = apply_kernel(
        lambda: partial(_assign_cells, search), kernel_input, "array<long>"
    )
    bucketed = store(points.withColumn("cells", buckets))
    bucketed = bucketed.select("*", F.posexplode("cells").alias("deal", "cell"))

    num_blocks = F.ceil(F.count("*") / search.cell_size).alias("blocks")
    bucketed = lookup(
        bucketed, bucketed.groupBy(*_CELL_KEYS).agg(num_blocks), _CELL_KEYS, "inner"
    )
    bucketed = bucketed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    paired = bucketed.withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
    return paired.selectExpr(
        "*", "least(block, partner) low", "greatest(block, partner) high"
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by exact powers of two so squares stay finite."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_cells(search: ProjectionSearch, points: pa.StructArray) -> pa.Array:
    shapes = np.stack(
        [points.field(name).to_numpy() for name in ("dimensions", "signs")], axis=1
    )
    buckets: list = [None] * len(points)
    for dimensions, num_bits in np.unique(shapes, axis=0).tolist():
        rows = np.flatnonzero((shapes == (dimensions, num_bits)).all(axis=1))
        num_tables = search.deals_needed(num_bits)
        vectors = _to_scaled_matrix(points.field("embedding").take(rows))
        sign_bits = search.project(vectors, num_tables * num_bits, family=1) > 0
        codes = sign_bits.reshape(len(rows), num_tables, num_bits) @ (
            1 << np.arange(num_bits)
        )
        for row, code in zip(rows, codes):
            buckets[row] = code
    return to_list_array(buckets)


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, half_window: float
) -> np.ndarray:
    """Count, for each query-target pair, the projections that differ by at most `half_window`."""
    counts = np.zeros((len(queries), len(targets)), np.uint8)
    rank_type = np.min_scalar_type(len(targets))
    for centres, positions in zip(queries.T, targets.T):
        order = np.argsort(positions)
        rank = np.argsort(order).astype(rank_type)
        start = np.searchsorted(positions[order], centres - half_window, "left").astype(
            rank_type
        )
        stop = np.searchsorted(positions[order], centres + half_window, "right").astype(
            rank_type
        )
        # Ranks are unsigned, so those below `start` wrap around and fail the width check.
        counts += (rank - start[:, None] < (stop - start)[:, None]).view(np.uint8)
    return counts


def _link_tile(tile: pa.Table, search: ProjectionSearch) -> pa.Table:
    """Return the link count (`links`) and local component root (`near`) of each linked node."""
    table_idx, low, high = (tile[name][0].as_py() for name in ("deal", "low", "high"))
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    buckets = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    projections = search.project(vectors / norms[:, None], search.lines, family=0)

    queries = np.flatnonzero(blocks == low)
    targets = np.flatnonzero(blocks == high)
    collisions = count_collisions(
        projections[queries], projections[targets], search.half_window
    )
    is_candidate = collisions >= search.collisions_needed()
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    for prior_buckets in buckets.T[:table_idx]:
        is_candidate &= prior_buckets[queries, None] != prior_buckets[targets]

    link_counts = np.zeros(len(tile), np.int64)
    roots = nodes.copy()
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        query = queries[row]
        candidates = targets[is_candidate[row]]
        cosines = (
            vectors[candidates] @ vectors[query] / (norms[candidates] * norms[query])
        )
        matches = candidates[cosines >= search.min_cosine]
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        other_roots = roots[matches][roots[matches] != roots[query]]
        if len(other_roots):
            roots_to_merge = np.append(other_roots, roots[query])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "links": link_counts, "near": roots}).filter(
        link_counts > 0
    )
