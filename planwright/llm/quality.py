"""Host-level quality filtering: a host's failure rate determines how its documents are filtered.

A host with a low failure rate is ``trusted``, since its occasional symbol-heavy page is more likely
code than junk. A host with a high rate is ``rejected`` entirely. In between, each document is
``checked``. Rates are shrunk towards the global rate using an empirical beta prior, so a small host
is not trusted or rejected on the evidence of only a few pages.

Only built-in Spark functions are used. Metrics are computed within each row, and aggregating the
rates shuffles just one row per host per task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.llm.frames import null_safe_join, bind_once
from planwright.llm.text import words_between
from planwright.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_RULES = ("too_short", "repetitive")
TRUSTED = "trusted"
CHECKED = "checked"
REJECTED = "rejected"


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds, and the failure rates above which a host is checked or rejected."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 3
    mean_word_length: tuple[int, int] = (2, 15)
    checked_above: float = 0.1
    rejected_above: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a predicate that is true when a document's metrics fail it."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_lines_per_100_words * n_words,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add ``METRIC_COLUMNS``, computed over the full ``text``. All are 0 for null or blank text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts the words
    covered by any repeated 5-gram.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            bind_once(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            _repeated_words(words),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    words = words_between(text, r"\s")
    return docs.drop(*METRIC_COLUMNS).select(
        "*", F.inline(F.transform(F.array(words), compute_metrics))
    )


def evaluate_quality(
    metrics: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``failed_rules``, ``host_failure_rate`` and ``host_verdict``.

    A document that fails any of the ``BASE_RULES`` is never kept. Otherwise its host's verdict
    applies. All rows are returned and counted, including duplicates. Rows with a null host have no
    failure rate and are checked. ``metrics`` is materialized to shared storage once, so drop the
    text column first if it is not needed.
    """
    metrics = materialize(metrics)
    failures = rules.failures()
    verdicts = host_verdicts(metrics, host_col, rules)
    joined = null_safe_join(
        metrics,
        [F.col(host_col)],
        verdicts.select("host", "host_failure_rate", "host_verdict"),
    )
    base_failed = F.greatest(*(failures[name] for name in BASE_RULES))
    verdict = F.coalesce("host_verdict", F.lit(CHECKED))
    passes = (verdict == TRUSTED) | (
        (verdict == CHECKED) & ~F.greatest(*failures.values())
    )
    failed_rules = [F.when(failed, F.lit(name)) for name, failed in failures.items()]
    return joined.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & passes,
            "failed_rules": F.array_compact(F.array(*failed_rules)),
            "host_verdict": verdict,
        }
    )


def host_verdicts(
    metrics: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's document count, failures by rule, smoothed failure rate and verdict."""
    failures = rules.failures()
    hosts = materialize(
        metrics.filter(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.greatest(*failures.values())).alias("n_failed"),
            *(
                F.count_if(failed).alias(f"n_{name}")
                for name, failed in failures.items()
            ),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    verdict = (
        F.when(rate > rules.rejected_above, REJECTED)
        .when(rate > rules.checked_above, CHECKED)
        .otherwise(TRUSTED)
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_verdict": verdict})


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates, by the method of moments.

    Overdispersion of the observed rates relative to binomial variance gives the within-host
    correlation (Kleinman, "Proportions with extraneous variance", 1973), which determines the prior
    weight. The weight is capped at the total document count, with a minimum of two.
    """
    size = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, size_squares, rate_squares = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    excess = rate_squares - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - size_squares / n_docs - (n_hosts - 1))
    prior_weight = max_excess / excess - 1 if excess > 0 and max_excess > 0 else n_docs
    prior_weight = max(2.0, min(prior_weight, n_docs))
    return mean * prior_weight, (1 - mean) * prior_weight


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, comparing text only for n-grams that share a hash."""
    n_ngrams = F.size(words) - (WINDOW_WORDS - 1)

    def hash_ngrams(hashes: Column) -> Column:
        def combine_hashes(first: Column, i: Column) -> Column:
            shifted = [
                F.shiftleft(F.get(hashes, i + offset), offset)
                for offset in range(1, WINDOW_WORDS)
            ]
            return reduce(lambda left, right: left.bitwiseXOR(right), shifted, first)

        return F.transform(F.slice(hashes, 1, n_ngrams), combine_hashes)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int") + 1
        ngram_text = F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered_words(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda value, i: F.shiftleft(value, 32) + i)
        candidates = _filter_duplicate_keys(
            packed, lambda value: F.shiftright(value, 32)
        )
        starts = _filter_duplicate_keys(
            F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
        )["start"]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + (WINDOW_WORDS - 1))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == n_ngrams
        return F.when(all_distinct, 0).otherwise(
            F.size(F.array_distinct(F.flatten(positions)))
        )

    hashes = bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return F.when(n_ngrams < 2, 0).otherwise(bind_once(hashes, count_covered_words))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the values whose key occurs more than once. Sorting them must also order them by key."""

    def keep_duplicates(ordered: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, is_duplicate)

    return bind_once(F.sort_array(values), keep_duplicates)
