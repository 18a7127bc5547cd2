"""Predefined reports, each applying a single operator to a whole corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import corpus, packing
from tillworks.llm.batches import to_utf8_bytes
from tillworks.llm.bpe import BytePairCodec, read_ranks
from tillworks.llm.chunk_dedup import mark_repeated_chunks
from tillworks.llm.corpus import Corpus, held_out, tokenizer_file
from tillworks.llm.embedding_dedup import find_near_duplicate_vectors
from tillworks.llm.minhash import MinHash, find_near_duplicates
from tillworks.llm.spans import (
    remove_spans_from_bytes,
    long_spans,
    spanned_bytes,
    remove_spans_from_text,
)
from tillworks.llm.suffix_dedup import mark_repeats

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# A repeat counts as a passage if it meets either threshold; shorter ones are common phrases.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 400

# Minimum repeat length to search for, low enough to catch a passage of three-letter words.
REPEAT_BYTES = 200


def _removal_metrics() -> list[Column]:
    return [
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        spanned_bytes().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
    ]


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with previously seen passages removed, plus removal metrics."""
    marked = mark_repeated_chunks(Corpus(spark, folder).documents())
    return marked.select(
        "doc_id", remove_spans_from_text().alias("text"), *_removal_metrics()
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80 percent word-bigram similarity."""
    return find_near_duplicates(
        Corpus(spark, folder).documents(), MinHash(shingle_words=2)
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's training sequence and offset, with a checksum of its token ids."""
    vocab_path = tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.tokenise_and_split(
        docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for all documents in the corpus."""
    return packing_plan(Corpus(spark, folder).documents(), tokenizer_dir)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal metrics for repeats of 400+ bytes, and a hash of what remains.

    A repeat of over 50 words is retained if it is under 400 bytes. `n_passages` and
    `n_passage_bytes` include those too: they count all runs of repeated 200-byte substrings that
    are at least 51 words or 400 bytes long.
    """
    marked = mark_repeats(
        Corpus(spark, folder).documents(), also={"passages": REPEAT_BYTES}
    )
    passages = long_spans(PASSAGE_WORDS, PASSAGE_BYTES, spans="passages")
    return marked.withColumn("passages", passages).select(
        "doc_id",
        *_removal_metrics(),
        F.sha2(remove_spans_from_bytes(), 256).alias("kept_sha256"),
        spanned_bytes("passages").alias("n_passage_bytes"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and their decoded output."""
    codec = BytePairCodec(
        spark, read_ranks(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    )
    encoded = (
        Corpus(spark, folder)
        .documents()
        .select("doc_id", codec.encode("text").alias("ids"))
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def _verdicts(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    holdout = held_out(*corpus.LABEL_HOLDOUT).alias("held_out")
    scored = docs.select("doc_id", holdout, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels outside the holdout set."""
    dataset = Corpus(spark, folder)
    return _verdicts(
        dataset.documents(), dataset.toxicity_model().score(), corpus.TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the holdout set."""
    dataset = Corpus(spark, folder)
    return _verdicts(
        dataset.documents(), dataset.quality_model().score(), corpus.QUALITY_THRESHOLD
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's nearest language, flagging low-similarity matches as `rejected`."""
    dataset = Corpus(spark, folder)
    predictions = dataset.documents().withColumn(
        "verdict", dataset.language_model().identify()
    )
    return predictions.select(
        "doc_id",
        held_out(*corpus.LANGUAGE_HOLDOUT).alias("held_out"),
        F.col("verdict.nearest").alias("lang_pred"),
        F.col("verdict.cosine").alias("score"),
        F.expr("verdict.language != verdict.nearest AS rejected"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label (cosine >= 0.98)."""
    return find_near_duplicate_vectors(Corpus(spark, folder).embeddings())
