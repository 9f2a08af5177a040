"""Multi-label toxicity classification using a classifier chain (Read et al., 2011).

Each category has a logistic regression on word stem frequencies and the probabilities of preceding
categories. Training uses out-of-fold probabilities, so later classifiers learn how reliable earlier
ones are on unseen text.

Each classifier uses only stems associated with its category's labels. Frequencies are normalized by
text length, so length alone never makes a document toxic. Scoring requires no shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwright.llm import arrays
from planwright.llm.frames import null_safe_join, row_key_columns, with_arrow_columns
from planwright.llm.linear import LinearModel, SparseRows, fit_logistic
from planwright.operators.joins import lookup_join

N_FEATURES = 2**21
STEM_LENGTHS = (3, 4, 5, 6)
# Added to the word count when normalizing, so that one word cannot dominate a very short text.
SMOOTHING_WORDS = 50
MAX_SHARE_PERCENT = 10
# Feature selection: minimum G statistic per stem, and maximum top-ranked stems per classifier.
MIN_EVIDENCE, MAX_STEMS = 6, 1000
L2_PENALTY = 0.1


class ClassifierChain(NamedTuple):
    """One model per category, with weights for the hashed ``stems``, then preceding categories."""

    categories: tuple[str, ...]
    stems: np.ndarray
    links: tuple[LinearModel, ...]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        features = stem_frequencies(texts, self.stems)
        features = features._replace(
            columns=np.searchsorted(self.stems, features.columns)
        )
        category_probs = []
        for i, model in enumerate(self.links):
            category_probs.append(model.probabilities(features))
            features = _append_feature(
                features, len(self.stems) + i, category_probs[-1]
            )
        return category_probs


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 8_000,
    max_text_bytes: int = 32 * 2**20,
    n_folds: int = 4,
) -> ClassifierChain:
    """Fit the chain in the order of ``categories``, which are 0/1 columns of ``labels``.

    Labelled texts are sampled in hash order, up to ``max_examples`` and ``max_text_bytes``. Texts
    and labels are deduplicated and treated as positive if any duplicate is positive. A null label
    excludes the text from that category only. Rows with a null id or text are dropped. A category
    without positive examples is never predicted.
    """
    frequencies, sample = _collect_sample(
        _sample_training_data(docs, labels, categories, max_examples, max_text_bytes)
    )
    fold_ids = sample["text_hash"] % n_folds

    models = []
    chain_features = frequencies.entries(slice(0))
    for i in range(len(categories)):
        targets = sample[f"label{i}"]
        models.append(
            _fit_link(frequencies, chain_features, targets, len(categories))[0]
        )
        if i + 1 < len(categories):
            oof_probs = np.zeros(len(targets))
            for held_out in (fold_ids == fold for fold in range(n_folds)):
                train_targets = np.where(held_out, np.nan, targets)
                oof_probs[held_out] = _fit_link(
                    frequencies, chain_features, train_targets, len(categories)
                )[1][held_out]
            chain_features = _append_feature(chain_features, N_FEATURES + i, oof_probs)

    stems = np.flatnonzero(
        np.any([model.weights[:N_FEATURES] for model in models], axis=0)
    )
    columns = np.concatenate([stems, N_FEATURES + np.arange(len(categories))])
    pruned_models = tuple(
        model._replace(weights=model.weights[columns]) for model in models
    )
    return ClassifierChain(tuple(categories), stems, pruned_models)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.25
) -> DataFrame:
    """For each category, add ``p_<category>`` and a flag for whether it exceeds ``threshold``.

    The default threshold favors the minority class. Each row is scored on its full ``text``. Null
    or blank texts get probability 0 and are not flagged in any category.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        has_words = pc.match_substring_regex(
            texts.fill_null(""), r"[^\t-\r ]"
        ).to_numpy(False)
        category_probs = [
            probabilities * has_words for probabilities in chain.probabilities(texts)
        ]
        return [
            column
            for values in category_probs
            for column in (values, values > threshold)
        ]

    schema = ", ".join(
        f"`p_{name}` double, `{name}` boolean" for name in chain.categories
    )
    return with_arrow_columns(docs, [F.col("text")], schema, score_batch)


def stem_frequencies(texts: pa.Array, wanted: np.ndarray | None = None) -> SparseRows:
    """Return the frequencies of hashed words and word prefixes in each text, as percentages.

    If ``wanted`` is given, only those feature indices are included.
    """
    words, doc_indices = arrays.split_words(texts)
    vocabulary, vocab_indices = arrays.distinct(words)
    vocabulary = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()

    keys = []
    for length in (0, *STEM_LENGTHS):
        stems, stem_indices = arrays.distinct(
            pc.utf8_slice_codeunits(vocabulary, 0, length or None)
        )
        stem_hashes = (
            arrays.splitmix64(arrays.hash_strings(stems) + length).view(np.int64)
            % N_FEATURES
        )
        vocab_mask = word_lengths >= max(length, 1)
        if wanted is not None:
            vocab_mask &= np.isin(stem_hashes, wanted)[stem_indices]
        word_indices = np.flatnonzero(vocab_mask[vocab_indices])
        keys.append(
            doc_indices[word_indices] * N_FEATURES
            + stem_hashes[stem_indices[vocab_indices[word_indices]]]
        )

    keys = np.sort(np.concatenate(keys))
    run_offsets = arrays.run_offsets(keys)
    rows, columns = np.divmod(keys[run_offsets[:-1]], N_FEATURES)
    frequencies = (
        100 * np.diff(run_offsets) / (np.bincount(doc_indices)[rows] + SMOOTHING_WORDS)
    )
    return SparseRows(
        rows, columns, np.minimum(frequencies, MAX_SHARE_PERCENT), len(texts)
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Return labels and stem features for a training sample selected without shuffling any text."""
    label_columns = [f"label{i}" for i in range(len(categories))]
    label_aggs = [F.max(name).alias(name) for name in label_columns]
    labels = labels.select(
        "doc_id", *(F.col(name).cast("double") for name in categories)
    )
    labels = (
        labels.toDF("doc_id", *label_columns)
        .dropna(subset="doc_id")
        .dropna("all", subset=label_columns)
    )
    texts = docs.select("doc_id", "text").dropna()
    sizes = texts.select(*row_key_columns(), F.octet_length("text").alias("size"))
    sampled = (
        lookup_join(
            sizes, labels.groupBy("doc_id").agg(*label_aggs), ["doc_id"], "inner"
        )
        .filter(F.col("size") <= max_bytes)
        .groupBy("text_hash", "size")
        .agg(F.min("doc_id").alias("doc_id"), *label_aggs)
        .orderBy("text_hash")
        .limit(max_examples)
        .withColumn("size", F.sum("size").over(Window.orderBy("text_hash")))
        .filter(F.col("size") <= max_bytes)
        .select("doc_id", "text_hash", F.col("text_hash"), *label_columns)
    )

    def extract_features(text_batch: pa.Array) -> tuple:
        features = stem_frequencies(text_batch)
        offsets = arrays.lengths_to_offsets(
            np.bincount(features.rows, minlength=len(text_batch))
        )
        flat_arrays = features.columns.astype(np.int32), features.values.astype(
            np.float32
        )
        return tuple(arrays.to_list_array(values, offsets) for values in flat_arrays)

    examples = null_safe_join(
        texts, row_key_columns(), sampled, "inner"
    ).dropDuplicates(["text"])
    schema = "stems array<int>, shares array<float>"
    ordered = examples.orderBy("text_hash")
    return with_arrow_columns(
        ordered, [F.col("text")], schema, extract_features, drop=["doc_id", "text"]
    )


def _collect_sample(sample: DataFrame) -> tuple[SparseRows, dict[str, np.ndarray]]:
    """Collect the sample to the driver as sparse stem frequencies and a dict of other columns."""
    table = sample.toArrow()
    lengths = pc.list_value_length(table["stems"]).to_numpy()
    entries = [pc.list_flatten(table[name]).to_numpy() for name in ("stems", "shares")]
    table = table.drop_columns(["stems", "shares"])
    other_columns = {name: np.array(table[name]) for name in table.column_names}
    rows = np.repeat(
        np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths))), lengths
    )
    return SparseRows(rows, *entries, len(lengths)), other_columns


def _fit_link(
    shares: SparseRows, earlier: SparseRows, truth: np.ndarray, n_categories: int
) -> tuple[LinearModel, np.ndarray]:
    """Fit one classifier and return it with probabilities for all rows, including unlabelled ones.

    Stems are scaled by their log odds ratio (Wang and Manning, "Baselines and bigrams", 2012).
    """
    scales = np.concatenate(
        [_stem_log_odds(shares, truth), np.ones(n_categories, np.float32)]
    )
    features = shares.entries((scales > 0)[shares.columns]).plus(earlier)
    scaled = features._replace(values=features.values * scales[features.columns])
    model = fit_logistic(scaled, truth, len(scales), L2_PENALTY)
    return model._replace(weights=model.weights * scales), model.probabilities(scaled)


def _stem_log_odds(shares: SparseRows, truth: np.ndarray) -> np.ndarray:
    """Return log odds ratios for stems overrepresented in positive texts, and 0 for the rest."""
    pos_counts, neg_counts = np.zeros((2, N_FEATURES), np.int32)
    for counts, class_mask in ((pos_counts, truth > 0), (neg_counts, truth <= 0)):
        np.add.at(counts, shares.columns[class_mask[shares.rows]], np.int32(1))
    prior = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    stems = np.flatnonzero(pos_counts >= 2)
    pos_counts = pos_counts[stems]
    neg_counts = neg_counts[stems]
    pos_rate = pos_counts / (pos_counts + neg_counts)
    g_statistic = 2 * pos_counts * np.log(pos_rate / prior)
    g_statistic += (
        2 * neg_counts * np.log(np.maximum(1 - pos_rate, 1e-12) / (1 - prior))
    )
    log_odds = np.log(
        (pos_counts + prior) / (neg_counts + 1 - prior) * (1 - prior) / prior
    )

    significant = np.flatnonzero((g_statistic >= MIN_EVIDENCE) & (log_odds > 1))
    top_indices = significant[
        np.argsort(-g_statistic[significant], kind="stable")[:MAX_STEMS]
    ]
    scales = np.zeros(N_FEATURES, np.float32)
    scales[stems[top_indices]] = log_odds[top_indices]
    return scales


def _append_feature(
    features: SparseRows, column: int, values: np.ndarray
) -> SparseRows:
    rows = np.arange(features.n_rows, dtype=np.int32)
    return features.plus(
        SparseRows(rows, np.full_like(rows, column), values.astype(np.float32), 0)
    )
