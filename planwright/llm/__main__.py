"""CLI for the corpus operators: ``python -m planwright.llm --help``."""

from pyspark.sql import DataFrame, SparkSession

from planwright.cli import main
from planwright.llm import queries, url_filter, warc
from planwright.llm.bpe import ByteBpeTokenizer
from planwright.llm.frames import read_corpus_table
from planwright.llm.near_duplicates import drop_near_duplicates
from planwright.llm.token_counts import apply_edits, build_trees
from planwright.llm.training_order import read_document_index, write_training_order


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with a model trained on ``labelled_urls`` (url, blocked)."""
    model = url_filter.train_url_model(
        read_corpus_table(spark, data_dir, "labelled_urls")
    )
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages").drop("html"), model
    )


def count_tokens(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Count tokens per document after applying any ``edits``, reusing stored token trees."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = ByteBpeTokenizer(spark, ranks_file)
    with_trees = docs if "token_tree" in docs.columns else build_trees(docs, tokenizer)
    return apply_edits(with_trees, tokenizer) if "edits" in docs.columns else with_trees


def write_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    sequence_length: int = 2048,
    key: str = "epoch-0",
    ranks_file: str | None = None,
) -> DataFrame:
    """Write the documents as token shards in training order and return their start offsets."""
    docs = queries.read_texts(spark, data_dir)
    tokenizer = ByteBpeTokenizer(spark, ranks_file)
    write_training_order(
        docs, folder, tokenizer, sequence_length, key=key, in_place=True
    )
    return read_document_index(spark, folder)


def write_archive(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the pages as WARC records in seekable bundles and return the archive index."""
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), folder)
    return warc.read_index(spark, folder)


COMMANDS = (
    filter_urls,
    write_archive,
    queries.main_texts,
    queries.host_quality,
    queries.toxicity_scores,
    queries.jaccard_components,
    deduplicate,
    queries.benchmark_contamination,
    count_tokens,
    queries.sentencepiece_ids,
    write_shards,
)

if __name__ == "__main__":
    main(functions=COMMANDS)
