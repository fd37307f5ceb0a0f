"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is written
to the cluster's shared storage and read again, so a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.mixing import mixed_documents
from tillroll.llm.packing import default_ranks, pack_sequences
from tillroll.llm.privacy import without_private_data
from tillroll.llm.quality import keep_good
from tillroll.llm.shared import documents, staged
from tillroll.llm.simhash import without_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, weighed against each other, find poor."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in three bits or fewer."""
    return without_near_duplicates(docs, shingle=3, radius=3)


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by their kind."""
    return without_private_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by its weight; a document can occur twice, or in part."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, and lay similar documents side by side in sequences of 2048 tokens."""
    return pack_sequences(docs, default_ranks())


STAGES = [("quality", quality), ("near duplicates", near_duplicates), ("privacy", privacy),
          ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the pieces of the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
