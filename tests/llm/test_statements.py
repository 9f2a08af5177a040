"""Check operators that can be expressed in SQL against brute-force reference queries."""

import pytest

from planwright.llm import queries
from planwright.statements import load_statement
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.together import started_together

QUERIES = [
    queries.jaccard_components,
    queries.benchmark_contamination,
    queries.host_quality,
    queries.archived_pages,
]


@pytest.fixture(scope="module")
def checks(request, spark, small_dir, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(1, 300).upper(),
        "x " * 900,
        "a b\n" * 300,
    ]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(i, text, [None, "a", "b"][i % 3]) for i, text in enumerate(texts)],
        benchmark=list(
            enumerate([*EDGE_CASE_TEXTS, "X x", "b a " * 9, generate_text(1, 12)])
        ),
        pages=[(i, text, text and text * 50) for i, text in enumerate(texts)],
    )
    data_dirs = {"small": small_dir, "awkward": edge_case_dir}
    data_dirs["empty"] = write_corpus(tmp_path_factory.mktemp("empty"))

    def check(dataset, query):
        data_dir = data_dirs[dataset]
        assert_matches_sql(
            query(spark, data_dir), data_dir, load_statement("llm", query.__name__)
        )

    with started_together(request, check) as futures:
        yield futures


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_result_matches_reference_sql(request, checks, dataset, query):
    checks[request.node.nodeid].result()
