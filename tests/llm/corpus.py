"""Synthetic text generators and helpers for building small corpus tables."""

import base64
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.llm.bpe import PRE_TOKEN_PATTERN, RANKS_FILE, tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  two  spaces \n\n and\u00a0others\u2003 \u3000x ",
    "It's 12,345.6 — 'll 'tis İSTANBUL ΣΑΣ ǅ K",
    "汇总表 🙂👩‍🚀 𝔘 \x00\x1c\x85 e\u0301",
    "<|endoftext|> <s> <0x41> ▁marked▁",
]
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vö".split()


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(seed: int, word_count: int = 60) -> str:
    return " ".join(generate_words(seed, word_count))


def generate_toxic_text(
    seed: int, toxic_words: tuple[str, ...], word_count: int = 60
) -> str:
    """Generate text in which every fifteenth word is sampled from ``toxic_words``."""
    words = generate_words(seed, word_count)
    words[::15] = random.Random(seed).choices(toxic_words, k=len(words[::15]))
    return " ".join(words)


def _to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(name, list(rows))).coalesce(3)


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus several with edge-case names, all set to "extra"."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*names, "a.b", "__", "column0", "input0")
        ),
    )


@cache
def plain_bpe() -> tiktoken.Encoding:
    lines = Path(tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
