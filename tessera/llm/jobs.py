"""The operators applied to whole tables of a folder.

Every job takes ``(spark, tables_dir)``. Where a result only has to show that
texts, spans or token ids are right, it carries their lengths and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import chat, conversation_repair, line_templates, mixed_packing, mixing, neighbors, packing, repeats, simhash, url_templates, vector_duplicates
from tessera.llm.divergence import source_divergence
from tessera.llm.toxicity import fit_toxicity, toxicity
from tessera.llm.words import word_count
from tessera.sources.tables import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that sources reach shares of 1, 2 and 3 parts in turn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return mixing.mix_sources(docs, weights=(1, 2, 3), most=3).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines whose template many documents share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048, with a checksum of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), capacity=2048, end_id=0)
    return packing.pack_sequences(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), capacity=2048
    )


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the 50 terms that tell most about each."""
    return source_divergence(read_table(spark, tables_dir, "documents").select("text", "lang", "source"), min_docs=30, top=50)


def evenly_mixed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024 that all hold the sources in proportion."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixed_packing.pack_mixed(docs, packing.default_tokenizer(), capacity=1024, end_id=0).drop("tokens")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations ``(conv_id, turn, role, text)`` and show, from the output alone, that nothing was lost."""
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    read = formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trained_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations ``(conv_id, turn, role, text)``, with a digest of what they have become."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return conversation_repair.repair_conversations(turns).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 3 words, fingerprints 2 bits apart at most."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(docs, shingle_words=3, distance=2).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.98."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    return vector_duplicates.near_duplicate_vectors(vectors, min_cosine=0.98).select(
        "vec_id", "n_links", F.col("component").alias("component_id"), "kept"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def _held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for judging scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learning_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that models may learn from."""
    return read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~_held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, learning_labels(spark, tables_dir))
    return docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages"
    )


#: Hosts and path beginnings whose pages are known to be wanted or not.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page's URL, by the longest rule that fits or by its path template."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages, URL_RULES).drop("url")


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings to every hundredth one, by Euclidean distance."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbors.nearest(neighbors.build_index(vectors, keep=11), vectors.where("vec_id % 100 = 0"), k=10)
