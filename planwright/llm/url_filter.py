"""Classify URLs as allowed or blocked using rules, falling back to a trained model.

The model is a logistic regression on hashed character n-grams of the host and the path. It has a
fixed size and is shipped in the task closure, so inference needs no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.llm import arrays
from planwright.llm.frames import with_arrow_columns
from planwright.llm.linear import LinearModel, SparseRows, fit_logistic
from planwright.llm.text import url_host, url_path

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 2**18
L2_PENALTY = 0.05


class UrlRule(NamedTuple):
    """A rule that matches a lower-case host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def train_url_model(labelled: DataFrame, max_examples: int = 20_000) -> LinearModel:
    """Train on the ``url`` and ``blocked`` columns, sampling at most ``max_examples`` URLs by hash.

    Rows with a null are dropped. URLs are deduplicated and labelled blocked if any duplicate is. An
    empty input produces a model that allows everything.
    """
    sample = (
        labelled.select("url", F.col("blocked").cast("double"))
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_examples)
        .select(url_host(F.col("url")), url_path(F.col("url")), "blocked")
        .toArrow()
    )
    hosts, paths, labels = sample.columns
    return fit_logistic(
        url_features(hosts, paths), labels.to_numpy(), N_FEATURES, L2_PENALTY
    )


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.25,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict`` to every row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when its probability exceeds ``threshold``, whose default favours the minority class.
    A null URL, or one without ``://``, has an empty host and path and is scored using only the
    model's bias term.
    """

    def score_batch(_: pa.Array, hosts: pa.Array, paths: pa.Array) -> tuple:
        return hosts, paths, model.probabilities(url_features(hosts, paths))

    url = F.col("url")
    schema = "host string, path string, block_probability double"
    scored = with_arrow_columns(
        pages, [url, url_host(url), url_path(url)], schema, score_batch
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    no_rule = F.lit(None).cast("string")
    return scored.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(cond, rule.name) for cond, rule in conditions), no_rule
            ),
            "verdict": F.coalesce(
                *(F.when(cond, rule.verdict) for cond, rule in conditions),
                model_verdict,
            ),
        }
    )


def url_features(hosts: pa.Array, paths: pa.Array) -> SparseRows:
    """Hash and normalise host and path n-grams separately, so long paths do not dominate."""
    return _char_ngram_features(hosts, salt=1).plus(_char_ngram_features(paths, salt=2))


def _char_ngram_features(texts: pa.Array, salt: int) -> SparseRows:
    padded = [f"^{text}$" if text else "" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_to_row = arrays.offsets_to_parent_indices(
        arrays.lengths_to_offsets([len(text) for text in padded])
    ).astype(np.int32)
    hashes = arrays.splitmix64(code_points + (salt << 32))
    rows = []
    columns = []
    for length in range(2, max(GRAM_LENGTHS) + 1):
        hashes = arrays.splitmix64(hashes[:-1] + code_points[length - 1 :])
        if length in GRAM_LENGTHS:
            in_same_row = char_to_row[: len(hashes)] == char_to_row[length - 1 :]
            rows.append(char_to_row[: len(hashes)][in_same_row])
            columns.append((hashes[in_same_row] % N_FEATURES).astype(np.int32))
    rows = np.concatenate(rows)
    return SparseRows(
        rows, np.concatenate(columns), np.bincount(rows)[rows] ** -0.5, len(texts)
    )
