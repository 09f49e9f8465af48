"""Corpus jobs over the tables of one data folder.

Every job is a function of ``(spark, data_dir)``, runs over whole tables and
returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    hard_negatives,
    language_id,
    near_duplicates,
    near_vectors,
    packing,
    phrases,
    quality_ranking,
    quality_rules,
    repeated_passages,
    similar_lines,
    url_filter,
    warc,
)
from tillroll.llm.storage import WorkTables

# Which hosts and paths to take, before the URL model is asked.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from learning: a third of all ids, chosen by checksum. Rows without an id are not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances to the corpus's languages and the verdict of the quality rules for every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the group of lines that differ from it by at most two edits."""
    return similar_lines.similar_lines(_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates at 85 % similarity."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    profiles = language_id.learn_profiles(documents.where("not held_out"))
    return language_id.identify_languages(documents.drop("lang"), profiles).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe every capture."""
    folder = f"{WorkTables(spark, 'archives').folder}/warc"
    pages = _table(spark, data_dir, "pages")
    warc.write_archives(pages, folder)
    captures = warc.read_captures(spark, folder, with_payload=False)
    note, page_id = F.col("metadata.fields"), pages.schema["page_id"].dataType
    return captures.select(
        F.try_element_at(note, F.lit("page-id")).cast(page_id).alias("page_id"),
        F.try_element_at(note, F.lit("payload-bytes")).cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.try_element_at(note, F.lit("original-page-id")).cast(page_id).alias("refers_to"), "capture_id",
        F.col("response.target_uri").alias("url"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    model = quality_ranking.learn_quality(documents.where("not held_out"), _table(spark, data_dir, "labels"))
    scored = quality_ranking.score_quality(documents, model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 25 or more words that repeat earlier text."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, by rule or by the character models."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest phrases of every language."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for one row in a hundred; a seventh of the labels is off by one, as labels often are."""
    key, label = F.col("vec_id"), F.col("label")
    embeddings = _table(spark, data_dir, "embeddings").withColumn("label", F.when(key % 7 == 0, (label + 1) % 10).otherwise(label))
    return hard_negatives.mine_hard_negatives(embeddings, key % 100 == 0)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its group of near-duplicates at a cosine of 0.95."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))
