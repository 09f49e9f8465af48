"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as
Parquet and read again as the next stage's documents, so a failed stage can be
repeated without the ones before it. All stages but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks
from tillroll.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from tillroll.llm.near_duplicates import keep_one_per_group, near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.similar_lines import remove_repeated_lines, similar_lines
from tillroll.llm.storage import WorkTables

# Tells documents apart where an id is missing or stands on several texts; sorts like the id.
KEY = "_key"

# Documents less similar than this to every language are no running text.
LEAST_LANGUAGE_SCORE = 0.1
# The similarity grows with the number of letters; with fewer than these it says nothing about running text.
LEAST_LETTERS = 50


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus names; short ones only if they have no letters."""
    marked = identify_languages(docs, learn_profiles(docs), language="_language", score="_score")
    short = F.length(F.regexp_replace("text", r"\P{L}+", "")) < LEAST_LETTERS
    similar = (F.col("_score") >= LEAST_LANGUAGE_SCORE) | short
    return marked.where((F.col("_language") != UNKNOWN) & similar).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that occurred before from every document; one of which nothing remains goes.

    Near-duplicates of other documents take part like all others and keep the lines that only they have.
    """
    docs = _keyed(docs)
    cut = remove_repeated_lines(docs, similar_lines(docs, KEY), KEY)
    return cut.where(F.col("text").rlike(r"\S")).drop(KEY)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of documents at 80 % similarity."""
    docs = _keyed(docs)
    return keep_one_per_group(docs, near_duplicates(docs, KEY, percent=80, bands=25, rows=4), KEY).drop(KEY)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    docs = _keyed(docs)
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), KEY)
    leaked = WorkTables(spark, "benchmark-leaks").store_side(leaks.select(F.col(KEY).alias("_id")).distinct(), "leaked")
    return docs.join(leaked, F.col(KEY).eqNullSafe(F.col("_id")), "left_anti").drop(KEY)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2,048 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language ID", recognised_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
