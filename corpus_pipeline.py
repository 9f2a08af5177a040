"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the previous stage's output and the data directory containing its labels or
benchmark. All but the last preserve the input schema. The first stage drops null and blank texts,
and the third drops duplicate rows. Null ids and extra columns pass through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.llm import quality, unigram
from planwright.llm.decontamination import drop_contaminated
from planwright.llm.frames import filter_by_operator, read_corpus_table
from planwright.llm.near_duplicates import drop_near_duplicates
from planwright.llm.queries import train_toxicity_chain
from planwright.llm.toxicity import score_toxicity
from planwright.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repetitive or rejected by host-level quality rules."""
    return filter_by_operator(
        docs,
        lambda df: quality.evaluate_quality(quality.add_quality_metrics(df)),
        F.col("kept"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    chain = train_toxicity_chain(spark, sf_dir)
    return filter_by_operator(
        docs, lambda df: score_toxicity(df, chain), ~F.col("toxic")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids and a flag for whether they round-trip to its text."""
    return unigram.encode(docs, unigram.UnigramModel.load())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
