"""Read a corpus's `documents`, `labels` and `embeddings` Parquet tables and fit its models."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.language import LanguageModel, fit_languages
from tillworks.llm.quality import QualityModel, fit_quality
from tillworks.llm.toxicity import ToxicityModel, fit_toxicity

# Minimum scores (inclusive) for a document to count as toxic or as acceptable quality.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# (number of folds, fold index) of the documents held out from training for model evaluation.
LABEL_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (4, 2)


def held_out(num_folds: int, fold: int) -> Column:
    """Check whether the row's `doc_id` hashes to the given fold. Null ids are never held out."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(fold)
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the vocabularies, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Corpus:
    """Reads the tables in a corpus folder and fits models on the training split."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def documents(self) -> DataFrame:
        return self._open("documents")

    def embeddings(self) -> DataFrame:
        return self._open("embeddings")

    def toxicity_model(self) -> ToxicityModel:
        return fit_toxicity(self.documents(), self._training_labels("toxic"))

    def quality_model(self) -> QualityModel:
        return fit_quality(self.documents(), self._training_labels("quality"))

    def language_model(self) -> LanguageModel:
        return fit_languages(self.documents().filter(~held_out(*LANGUAGE_HOLDOUT)))

    def _training_labels(self, column: str) -> DataFrame:
        labels = self._open("labels").filter(~held_out(*LABEL_HOLDOUT))
        return labels.select("doc_id", F.col(column).alias("label"))

    def _open(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
