import numpy as np
import pytest

from planwright.llm.quality import (
    METRIC_COLUMNS,
    fit_beta_prior,
    evaluate_quality,
    add_quality_metrics,
)
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import generate_text, table, with_extra_columns


def test_quality_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "#é <b>\n#é <b>\n#é <b> ": (6, 15, 9, 1, 0),
        "a b c d e X a b c d e A b c d e": (16, 16, 0, 0, 10),
        "x x x x x x": (6, 6, 0, 0, 6),
        "ab " * 200_000: (200_000, 400_000, 0, 0, 200_000),
    }
    metrics = add_quality_metrics(
        table(spark, "documents", enumerate(expected))
    ).select(*METRIC_COLUMNS)
    assert_rows(metrics, expected.values())
    assert not [
        operator
        for operator in ("Exchange", "Python", "Arrow")
        if operator in get_physical_plan(metrics)
    ]


def test_host_verdict_applies_to_its_documents_and_small_host_is_not_rejected(spark):
    host_counts = {"farm": (45, 60), "tiny": (2, 3), "solid": (2, 200), None: (30, 31)}
    host_counts |= {f"site{n}": (4 + n % 3, 30) for n in range(20)}
    rows = [
        (None, generate_text(i) + " #" * 20 * (i < n_failed), host)
        for host, (n_failed, n_docs) in host_counts.items()
        for i in range(n_docs)
    ]
    rows += [(1, "too short", "solid")] * 2
    docs = with_extra_columns(
        table(spark, "documents", rows), "kept", "N_WORDS", "host", "host_verdict"
    )
    evaluated = evaluate_quality(add_quality_metrics(docs)).collect()

    assert len(evaluated) == len(rows)
    allowed_failures = {"rejected": [], "checked": [[]], "trusted": [[], ["symbols"]]}
    for row in evaluated:
        assert row.host_verdict == {
            "farm": "rejected",
            "solid": "trusted",
        }.get(row.source, "checked")
        assert row.kept == (row.failed_rules in allowed_failures[row.host_verdict])
        assert row.host == row["a.b"] == "extra"


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 3000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = spark.createDataFrame(
        list(zip(doc_counts.tolist(), failure_counts.tolist())),
        "n_docs long, n_failed long",
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)
