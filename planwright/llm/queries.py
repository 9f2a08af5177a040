"""Queries that run each operator with production settings on the full tables in a data directory.

Output files are written to shared scratch space that persists for the lifetime of the session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.llm import quality, toxicity, unigram, warc
from planwright.llm.bpe import ByteBpeTokenizer
from planwright.llm.decontamination import find_contamination
from planwright.llm.extraction import extract_main_text
from planwright.llm.files import create_session_temp_folder
from planwright.llm.frames import read_corpus_table
from planwright.llm.metric_join import MetricJoin
from planwright.llm.near_duplicates import near_duplicate_groups
from planwright.llm.training_order import read_training_order, write_training_order


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    evaluated = quality.evaluate_quality(quality.add_quality_metrics(docs).drop("text"))
    result_columns = (
        "base_failed",
        "kept",
        "failed_rules",
        "host_failure_rate",
        "host_verdict",
    )
    return evaluated.select(
        "doc_id", *quality.METRIC_COLUMNS, *result_columns
    ).withColumn("failed_rules", F.array_join("failed_rules", ","))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and return each sequence's location and digest."""
    output_dir = create_session_temp_folder(spark, "shards")
    write_training_order(
        read_texts(spark, data_dir), output_dir, ByteBpeTokenizer(spark), in_place=True
    )
    sequences = read_training_order(spark, output_dir)
    return sequences.withColumn("tokens_sha256", F.sha2("tokens", 256)).drop("tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 85% Jaccard on four-word shingles."""
    groups = near_duplicate_groups(
        read_texts(spark, data_dir), 4, MetricJoin(min_percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles and read back each record's metadata."""
    output_dir = create_session_temp_folder(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archive(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return unigram.encode(
        read_texts(spark, data_dir), unigram.UnigramModel.load()
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and per-category probabilities."""
    chain = train_toxicity_chain(spark, data_dir)
    scored = toxicity.score_toxicity(read_texts(spark, data_dir), chain)
    return scored.select("doc_id", "toxic", "p_toxic", "p_junk")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on ``labels`` to predict junk (e.g. shouting), then toxic."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return toxicity.train_chain(read_texts(spark, data_dir), labels, ["junk", "toxic"])
