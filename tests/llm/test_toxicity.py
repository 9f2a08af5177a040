"""Tests for the toxicity classifier chain. All insults are made-up words."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from planwright.llm import toxicity
from planwright.llm.frames import read_corpus_table
from planwright.llm.toxicity import score_toxicity, train_chain
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_toxic_text,
    generate_text,
    table,
    with_extra_columns,
)

INSULTS = ("zorkhead", "zorkface", "Quibbler!")
THREATS = ("smitex", "wallopy")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    terms_per_doc = [
        random.Random(i).choice([INSULTS, THREATS, (), (), ()]) for i in range(400)
    ]
    rows = [
        (i, generate_toxic_text(i, terms) if terms else generate_text(i))
        for i, terms in enumerate(terms_per_doc)
    ]
    labels = [
        (
            i,
            int(terms == INSULTS),
            int(terms == THREATS),
            int(bool(terms)) if i % 2 else None,
        )
        for i, terms in enumerate(terms_per_doc)
    ]
    docs = table(spark, "documents", [*rows, *rows[:9], (None, "x"), (400, None)])
    labels = spark.createDataFrame(
        [*labels, *labels[:9], (None, 1, 1, 1), (400, 1, 1, 1)], LABELS_SCHEMA
    )
    return train_chain(
        with_extra_columns(docs, "toxic"),
        with_extra_columns(labels, "text"),
        ["insult", "threat", "toxic"],
    )


def test_classifies_unseen_edge_case_and_long_texts(spark, chain):
    clean_texts = [*EDGE_CASE_TEXTS, generate_text(900), generate_text(901, 300_000)]
    expected = dict.fromkeys(clean_texts, (False, False, False)) | {
        generate_toxic_text(902, ("ZORKBRAIN,",)): (True, False, True),
        generate_toxic_text(903, THREATS, 300_000): (False, True, True),
    }
    docs = with_extra_columns(
        table(spark, "documents", [*enumerate(expected)] * 2), "toxic", "p_insult"
    )
    scored = score_toxicity(docs, chain).select("doc_id", *chain.categories)
    assert_rows(scored, [(i, *flags) for i, flags in enumerate(expected.values())] * 2)
    assert score_toxicity(docs.limit(0), chain).isEmpty()


def test_downstream_classifier_uses_upstream_probabilities(chain):
    assert (chain.links[2].weights[len(chain.stems) :][:2] > 0).all()
    texts = pa.array([generate_toxic_text(904, INSULTS)])
    zeroed_classifier = chain.links[0]._replace(weights=0 * chain.links[0].weights)
    ablated_chain = chain._replace(links=(zeroed_classifier, *chain.links[1:]))
    assert ablated_chain.probabilities(texts)[2] < chain.probabilities(texts)[2]


def test_downstream_classifier_is_trained_on_out_of_sample_probabilities(spark):
    random_labels = np.random.default_rng(0).integers(0, 2, 600).tolist()
    labels = spark.createDataFrame(
        [(i, label, label, None) for i, label in enumerate(random_labels)],
        LABELS_SCHEMA,
    )
    texts = [generate_text(i, 40) for i in range(600)]
    with patch.object(toxicity, "_fit_link", wraps=toxicity._fit_link) as fit_spy:
        overfit_chain = train_chain(
            table(spark, "documents", enumerate(texts)), labels, ["insult", "threat"]
        )

    _, upstream_probabilities, targets, _ = fit_spy.call_args.args
    assert (
        np.corrcoef(overfit_chain.probabilities(pa.array(texts))[0], random_labels)[
            0, 1
        ]
        > 0.4
    )
    assert abs(np.corrcoef(upstream_probabilities.values, targets)[0, 1]) < 0.15


def test_chain_trained_without_labels_flags_nothing(spark):
    docs = table(spark, "documents", [(1, generate_toxic_text(1, INSULTS))])
    untrained = train_chain(
        docs, spark.createDataFrame([], LABELS_SCHEMA), ["insult", "toxic"]
    )
    assert not score_toxicity(docs, untrained).first().toxic


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = train_chain(
        docs,
        labels.filter(~is_held_out).withColumn("junk", 1 - F.col("quality")),
        ["junk", "toxic"],
    )
    ground_truth = labels.filter(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    scored = score_toxicity(docs.join(ground_truth, "doc_id"), model)
    outcomes = scored.select("truth", "toxic").collect()
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((False, True)))
