"""Tokenise documents and pack them into fixed-length training sequences.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of
bounded size, and each shard is packed by bin completion. Every shard follows the corpus's length
distribution, so the sharding overhead is less than one sequence per shard.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillworks.llm import bin_completion
from tillworks.llm.batches import map_batches, slice_batches, to_valid_text
from tillworks.llm.identity import unique_column_name
from tillworks.llm.word_ids import ID_TYPE, make_word_encoder
from tillworks.storage.scratch import materialise

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split into pieces of at most `capacity` tokens.

    Each output row has the `doc_id`, the `piece` index, the `start` and `length` of its tokens in
    the document, and their `ids` as little-endian 32-bit integers. `by_word` encodes each distinct
    word once, which is several times faster and is correct for tokenizers that discard whitespace.

    A null or empty text yields one piece containing `end_id`. Rows are split independently, even
    if their ids are null or duplicated. Other columns are dropped.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select(F.col("doc_id").cast("long"), to_valid_text().alias("text"))
    return map_batches(
        texts,
        partial(_split_batches, definition_bc, capacity, end_id, by_word),
        _PIECE_SCHEMA,
    )


def pack(pieces: DataFrame, capacity: int, shard_pieces: int = 30_000) -> DataFrame:
    """Add `sequence_id` and `offset` to rows whose `length` is between 1 and `capacity`.

    Pieces in a sequence are contiguous from offset 0; sequence ids are not consecutive. A task
    packs about `shard_pieces` lengths at a time, and other columns are never sent to Python.
    Duplicate rows are separate pieces. Placement among pieces of equal length is unspecified.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    materialised = materialise(indexed, "pieces")
    num_shards = max(math.ceil(materialised.count() / shard_pieces), 1)
    shard = F.pmod(F.xxhash64(row_id_col), F.lit(num_shards)).alias("shard")
    lengths = materialised.select(shard, F.col(row_id_col).alias("row"), "length")
    # An explicit partition count stops Spark from coalescing these small but expensive groups.
    num_partitions = min(
        num_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_shard = lengths.repartition(num_partitions, "shard").groupBy("shard")
    assignments = by_shard.applyInArrow(
        lambda table: _pack_shard(table, capacity),
        "row long, sequence_id long, offset long",
    )
    return materialised.join(
        assignments.withColumnRenamed("row", row_id_col), row_id_col
    ).drop(row_id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `offsets` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped = packed.groupBy("sequence_id").agg(parts)
    return grouped.select(
        "sequence_id", token_ids.alias("ids"), F.expr("parts.offset AS offsets")
    )


class _Encoder:
    """Encodes texts as binary-packed token ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = make_word_encoder(self.tokenizer, json.loads(definition))

    def whole(self, texts: pa.Array) -> list[bytes]:
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        return [
            np.array(encode(text).ids, ID_TYPE).tobytes() for text in texts.to_pylist()
        ]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        return self.words(texts).to_pylist()


def _split_batches(
    definition: Broadcast[str],
    capacity: int,
    end_id: int,
    by_word: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    end_token = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    for batch in slice_batches(batches, "text"):
        encoder = encoder or _Encoder(definition.value)
        encoded = (
            encoder.by_word(batch["text"]) if by_word else encoder.whole(batch["text"])
        )
        doc_indices, starts, ids = [], [], []
        for doc_index, document in enumerate(encoded):
            document += end_token
            for start in range(0, len(document) // id_size, capacity):
                doc_indices.append(doc_index)
                starts.append(start)
                ids.append(document[start * id_size : (start + capacity) * id_size])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": pa.array([start // capacity for start in starts], pa.int32()),
                "start": starts,
                "length": [len(piece) // id_size for piece in ids],
                "ids": ids,
            }
        )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    lengths = shard["length"].to_pylist()
    row_ids_by_length = defaultdict(list)
    for row_id, length in sorted(zip(shard["row"].to_pylist(), lengths)):
        row_ids_by_length[length].append(row_id)
    assignments = {"row": [], "sequence_id": [], "offset": []}
    for bin_lengths in bin_completion.pack(lengths, capacity):
        row_ids = [row_ids_by_length[length].pop() for length in bin_lengths]
        assignments["row"] += row_ids
        assignments["sequence_id"] += [row_ids[0]] * len(row_ids)
        assignments["offset"] += accumulate(bin_lengths[:-1], initial=0)
    return pa.table(assignments)
