"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which holds
the classifiers' training labels. Every stage except the last preserves its input columns, including
extra ones. Null text is treated as empty, null and duplicate IDs are allowed, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.corpus import QUALITY_THRESHOLD, TOXICITY_THRESHOLD, Corpus
from tillworks.llm.identity import unique_column_name
from tillworks.llm.minhash import drop_near_duplicates
from tillworks.llm.queries import (
    PASSAGE_BYTES,
    PASSAGE_WORDS,
    REPEAT_BYTES,
    packing_plan,
)
from tillworks.llm.spans import long_spans, remove_spans_from_text
from tillworks.llm.suffix_dedup import mark_repeats
from tillworks.storage.scratch import materialise, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents containing a toxic passage. Each row is scored on its own text."""
    return docs.filter(
        Corpus(spark, sf_dir).toxicity_model().score() < TOXICITY_THRESHOLD
    )


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. Each row is scored on its own text."""
    return docs.filter(
        Corpus(spark, sf_dir).quality_model().score() >= QUALITY_THRESHOLD
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages. Keep every row, updating `n_chars` if edited."""
    spans_col = unique_column_name(docs, "spans")
    passage_spans = long_spans(PASSAGE_WORDS, PASSAGE_BYTES, spans=spans_col)
    marked_df = mark_repeats(docs, REPEAT_BYTES, name=spans_col).withColumn(
        spans_col, passage_spans
    )
    deduped_df = marked_df.withColumn("text", remove_spans_from_text(spans=spans_col))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a 4,096-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("minhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging results as Parquet on shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = Corpus(spark, sf_dir).documents()
    with workspace(spark, "pipeline") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir), "sequences")
