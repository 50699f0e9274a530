"""Clean ``documents`` for training, stage by stage.

Each stage takes what the one before it left, written as Parquet, and keeps the
columns of ``documents``; the last one turns the texts into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.llm import decontamination, jaccard, pieces, secrets, toxicity
from linkflow.llm.corpus import read_corpus
from linkflow.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = toxicity.training_labels(read_corpus(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.filter(scored["score"] < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of exact and near copies."""
    return jaccard.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.without_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars`` brought up to date."""
    return secrets.redact_secrets(docs, size_col="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the columns that describe it."""
    return pieces.encode_texts(docs, pieces.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
