"""Near-duplicate detection using b-bit MinHash (Li and Koenig, "b-Bit Minwise Hashing", 2010).

Documents that match on a full band of MinHash values share an LSH *bucket*. Candidate pairs from a
bucket are first screened on packed signatures that keep only the low bits of each value, then
verified against their full shingle sets.

Identical sets are deduplicated first, and candidate pairs are never materialised as rows. Each
bucket has a pivot, and all buckets with the same pivot form a *pivot group*. The first pass compares
each pivot with its group, which resolves a cluster of near-duplicates in linear time. The second
compares members still outside the pivot's component with the rest of the group, so every edge that
could merge two components is tested. Queries (`guest` in column names) are compared with targets
(`host`) in tiles of bounded size, and each tile emits only the edges that merge components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillworks.llm.arrays import sizes_to_bounds, chain_hash, sum_runs
from tillworks.llm.batches import (
    apply_kernel,
    to_list_array,
    map_batches,
    to_valid_text,
    to_batches,
)
from tillworks.llm.identity import (
    document_key,
    unique_column_name,
    with_component,
    with_root,
)
from tillworks.llm.words import hash_words, split_words
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import lookup
from tillworks.storage.scratch import Store, materialise, workspace

_SKETCH_TYPE = "struct<n_shingles: long, digest: binary, signature: array<long>, buckets: array<long>>"
_SHINGLE_BATCH_SIZE = 512
_BLOCK_SHINGLES = 250_000
_TILE_KEYS = ("pivot", "guest_block", "host_block")

# A pair is verified unless its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """Parameters for matching texts whose word-shingle Jaccard similarity is at least `percent`.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is a single shingle. The default banding misses one pair in 80,000 at a
    similarity of exactly 0.8, and one in a hundred million at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 7
    bits: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError("bits must be 1, 2, 4 or 8, and all counts positive")

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def sketch(self, text: Column | str = "text") -> Column:
        """Return a struct of the shingle set's size, digest, packed `signature` and LSH `buckets`."""
        return apply_kernel(
            lambda: partial(_compute_sketches, self), to_valid_text(text), _SKETCH_TYPE
        )

    def estimate(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from signatures, correcting for chance b-bit collisions."""
        diff_bits = (signatures ^ other_signatures).view(np.uint64)
        any_diff = reduce(np.bitwise_or, (diff_bits >> bit for bit in range(self.bits)))
        low_bit_mask = (2**64 - 1) // (2**self.bits - 1)
        mismatches = np.bitwise_count(any_diff & low_bit_mask).sum(axis=-1)
        return 1 - mismatches / (self.minima * (1 - 2.0**-self.bits))

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity at which a pair is worth verifying exactly."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.percent / 100) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima)
            / no_collision_prob
        )
        return self.percent / 100 - _STANDARD_ERRORS * std_error


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum id in the connected component, and `kept` is true if it equals the
    row's id. Texts that are null or have no words never match. Long texts are not truncated.
    Duplicate rows and duplicate ids are preserved in the output, and `component_id` is null only if
    every id in the component is null.
    """
    return _assign_components(docs, minhash).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per component found by `find_near_duplicates`.

    The row with the minimum id is kept; null ids sort last, and ties are broken by text hash. Rows
    with the same id and text are deduplicated even if they have no words.
    """
    members = _assign_components(docs, minhash)
    first_key = F.min_by("key", F.struct(F.isnull("doc_id"), "key")).alias("key")
    singleton_key = F.when(F.isnull("root"), F.col("key"))
    key_col = unique_column_name(docs, "key")
    keys_to_keep = (
        members.groupBy("root", singleton_key)
        .agg(first_key)
        .select(F.col("key").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(keys_to_keep, key_col).drop(key_col)


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    with workspace(docs.sparkSession, "minhash") as store:
        sketches = docs.select(
            document_key().alias("key"), minhash.sketch().alias("sketch")
        )
        sketches = store(sketches.select("key", "sketch.*"))
        sets = sketches.filter("n_shingles > 0").dropDuplicates(["digest"])
        sets = store(sets.withColumn("node", F.monotonically_increasing_id()))
        set_roots = with_root(
            sets.select("digest", "node"),
            _find_set_components(docs, sets, minhash, store),
        )
        members = lookup(sketches, set_roots, ["digest"])
        members = materialise(
            members.select("key", "key.doc_id", "n_shingles", "root"), "members"
        )
    return with_component(members, "doc_id")


def _find_set_components(
    docs: DataFrame, sets: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return the connected components of the distinct shingle sets."""
    entries = sets.select("node", F.posexplode("buckets").alias("band", "bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    entries = store(
        lookup(entries, bucket_sizes.filter("size > 1"), ["bucket"], "inner")
    )

    # A heavily copied document falls in the largest buckets, which makes it the best pivot.
    pivot_scores = entries.groupBy("node").agg(F.sum("size").alias("company"))
    texts = docs.select(document_key().alias("key"), to_valid_text().alias("text"))
    candidates = sets.drop("buckets", "digest").join(pivot_scores, "node")
    candidates = store(candidates.join(texts.dropDuplicates(["key"]), "key"))
    pivots = entries.join(candidates.select("node", "company"), "node").groupBy(
        "bucket"
    )
    pivots = pivots.agg(F.max_by("node", F.struct("company", "node")).alias("pivot"))
    groups = lookup(entries, pivots, ["bucket"], "inner").groupBy("pivot", "node")
    groups = groups.agg(F.expr("bit_or(shiftleft(1L, band)) AS bands"))
    groups = store(
        groups.join(candidates.select("node", "n_shingles", "signature"), "node")
    )

    first_pass = groups.selectExpr("*", "node AS root", "node = pivot AS visits")
    roots = connected_components(_find_group_links(first_pass, candidates, minhash))
    second_pass = with_root(
        with_root(groups.filter("node != pivot"), roots), roots, "pivot", "centre"
    )
    second_pass = store(
        second_pass.withColumn("visits", F.expr("root != centre")).drop("centre")
    )
    new_edges = store(_find_group_links(second_pass, candidates, minhash))
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _find_group_links(
    groups: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return root-to-root edges between queries (flagged by `visits`) and matches in their group.

    Tiles are screened on signatures first, so a text is shuffled only if it has a likely match.
    """
    tiles = _assign_tiles(groups)
    screened = map_batches(
        _partition_by_tile(tiles), partial(_screen_candidates, minhash), tiles.schema
    )
    with_text = lookup(screened, candidates.select("node", "text"), ["node"], "inner")
    return map_batches(
        _partition_by_tile(with_text),
        partial(_verify_candidates, minhash),
        "root long, other long",
    )


def _assign_tiles(groups: DataFrame) -> DataFrame:
    """Split each pivot group's queries and targets into blocks, with one tile per block pair."""
    block_counts = groups.groupBy("pivot").agg(
        F.expr(
            f"ceil(sum(n_shingles) FILTER (WHERE visits) / {_BLOCK_SHINGLES}) AS guest_blocks"
        ),
        F.expr(f"ceil(sum(n_shingles) / {_BLOCK_SHINGLES}) AS host_blocks"),
        F.expr("min(root) != max(root) AS divided"),
    )
    unresolved_groups = lookup(
        groups, block_counts.filter("divided"), ["pivot"], "inner"
    )

    def build_assignments(
        is_query: bool, own_count_col: str, other_count_col: str
    ) -> Column:
        own_block = F.pmod(F.xxhash64("node"), F.col(own_count_col))
        return F.transform(
            F.sequence(F.lit(0), F.col(other_count_col) - 1),
            lambda other_block: F.struct(
                F.lit(is_query).alias("guest"),
                (own_block if is_query else other_block).alias("guest_block"),
                (other_block if is_query else own_block).alias("host_block"),
            ),
        )

    as_target = build_assignments(False, "host_blocks", "guest_blocks")
    as_target_and_query = F.concat(
        as_target, build_assignments(True, "guest_blocks", "host_blocks")
    )
    assignments = F.when(F.col("visits"), as_target_and_query).otherwise(as_target)
    return unresolved_groups.select(*groups.columns, F.inline(assignments))


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(tile) for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)))


def _find_candidates(
    minhash: MinHash, tile: list[dict], roots: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query with its likely matches that share a band but not its current root."""
    is_query, in_query_set, nodes, bands, sizes, signatures = (
        np.array([row[name] for row in tile])
        for name in ("guest", "visits", "node", "bands", "n_shingles", "signature")
    )
    for query in np.flatnonzero(is_query):
        needs_check = (
            ~is_query
            & (roots != roots[query])
            & (~in_query_set | (nodes > nodes[query]))
        )
        smaller = np.minimum(sizes, sizes[query])
        larger = np.maximum(sizes, sizes[query])
        is_comparable = (bands & bands[query] != 0) & (
            100 * smaller >= minhash.percent * larger
        )
        targets = np.flatnonzero(needs_check & is_comparable)
        is_candidate = (
            minhash.estimate(signatures[targets], signatures[query])
            >= minhash.least_estimate()
        )
        if is_candidate.any():
            yield query, targets[is_candidate]


def _screen_candidates(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def filter_tile(tile: list[dict]) -> Iterator[dict]:
        keep_mask = np.zeros(len(tile), bool)
        for query, targets in _find_candidates(
            minhash, tile, np.array([row["root"] for row in tile])
        ):
            keep_mask[query] = keep_mask[targets] = True
        return compress(tile, keep_mask)

    if (first_batch := next(batches, None)) is not None:
        rows = chain.from_iterable(
            map(filter_tile, _iter_tiles(chain([first_batch], batches)))
        )
        yield from to_batches(rows, first_batch.schema)


def _verify_candidates(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = (
        edge
        for tile in _iter_tiles(batches)
        for edge in _find_verified_links(minhash, tile)
    )
    return to_batches(edges, pa.schema({"root": pa.int64(), "other": pa.int64()}))


def _find_verified_links(
    minhash: MinHash, tile: list[dict]
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity, merging roots as edges are yielded."""
    sets = _shingle_sets(pa.array([row["text"] for row in tile]), minhash.shingle_words)
    sizes, roots = (
        np.array([row[name] for row in tile]) for name in ("n_shingles", "root")
    )
    unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(codes, np.cumsum(sizes[:-1]))
    for query, targets in _find_candidates(minhash, tile, roots):
        in_query = np.zeros(len(unique_shingles), np.int64)
        in_query[sets[query]] = 1
        target_shingles = np.concatenate([sets[target] for target in targets])
        overlap = sum_runs(in_query[target_shingles], sizes_to_bounds(sizes[targets]))
        is_match = 100 * overlap >= minhash.percent * (
            sizes[query] + sizes[targets] - overlap
        )
        for root in set(roots[targets[is_match]].tolist()):
            roots[roots == root] = roots[query]
            yield root, roots[query]


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashed_texts = np.split(
        hash_words(words.vocabulary)[words.codes], words.bounds[1:-1]
    )
    return [_shingle_hashes(word_hashes, shingle_size) for word_hashes in hashed_texts]


def _shingle_hashes(words: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a text's sorted, distinct 64-bit shingle hashes, given its word hashes."""
    if not len(words):
        return words
    num_shingles = max(len(words) - shingle_size + 1, 1)
    shifted = (
        words[offset : offset + num_shingles]
        for offset in range(min(shingle_size, len(words)))
    )
    hashes = np.sort(reduce(chain_hash, shifted))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> pa.StructArray:
    sets = _shingle_sets(texts, minhash.shingle_words)

    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        np.random.default_rng(minhash.seed).integers(
            1 << 32, size=minhash.minima, dtype="u4"
        )
        | 1
    )
    min_hashes = np.full(
        (len(sets), minhash.minima), np.iinfo(np.uint32).max, np.uint32
    )
    for row_mins, shingles in zip(min_hashes, sets):
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        for i in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row_mins,
                (hashes32[i : i + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0),
                out=row_mins,
            )
    min_hashes = min_hashes.astype(np.uint64)

    band_rows = min_hashes.reshape(len(sets), minhash.bands, -1).transpose(2, 0, 1)
    buckets = chain_hash(
        reduce(chain_hash, band_rows), np.arange(minhash.bands, dtype=np.uint64)
    )
    columns = {
        "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
        "digest": pa.array([xxh3_128_digest(shingles.tobytes()) for shingles in sets]),
        "signature": to_list_array(
            _pack_low_bits(min_hashes, minhash.bits).view(np.int64)
        ),
        "buckets": to_list_array(buckets.view(np.int64)),
    }
    return pa.record_batch(columns).to_struct_array()


def _pack_low_bits(min_hashes: np.ndarray, bits: int) -> np.ndarray:
    hashes_per_word = 64 // bits
    low_bits = np.pad(
        min_hashes & np.uint64((1 << bits) - 1),
        [(0, 0), (0, -min_hashes.shape[1] % hashes_per_word)],
    )
    shifted = low_bits.reshape(len(low_bits), -1, hashes_per_word) << np.arange(
        0, 64, bits, dtype=np.uint64
    )
    return np.bitwise_or.reduce(shifted, axis=2)
