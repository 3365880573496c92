"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All
but the last keep the columns of ``documents``. :func:`run` writes each
stage's result as Parquet under the session's shared scratch folder and reads
it again for the next one, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_templates, mixing, packing, simhash
from tessera.llm.jobs import learning_labels
from tessera.llm.toxicity import fit_toxicity, toxicity
from tessera.llm.words import word_count
from tessera.sources.scratch import new_location
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model learned from the labels."""
    model = fit_toxicity(docs, learning_labels(spark, tables_dir))
    score = toxicity(F.col("text"), model)["score"]
    return docs.where(score < 0.5)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines whose template many of them share."""
    cleaned = line_templates.drop_recurring_lines(docs.select(F.struct("*").alias("row"), "text"))
    changed = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text").cast("long"), F.col("row.n_chars"))}
    return cleaned.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents left out or repeated so that sources reach shares of 1, 2 and 3 parts in turn."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.repeat_documents(mixing.mix_sources(sized)).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048."""
    return packing.pack_sequences(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
