import math
import random
import re

import pytest

from planwright.llm import bloom, frames
from planwright.llm.decontamination import drop_contaminated, find_contamination
from planwright.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table, with_extra_columns, write_corpus

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated")


def test_finds_expected_matches_in_edge_case_rows_and_long_text(spark):
    ten_words = "one two three four five six seven eight nine ten"
    benchmark = [
        (10, f"{ten_words} eleven"),
        (9, ten_words),
        (9, ten_words),
        (None, "Éa b"),
        (5, None),
        (6, "?!"),
    ]
    two_match_doc = (
        1,
        f"x {ten_words.upper().replace(' ', '-')}, eleven y {ten_words}",
    )
    long_doc = (2, f"{generate_text(1, 200_000)} {ten_words}")
    rows = [
        two_match_doc,
        two_match_doc,
        (1, ten_words[4:]),
        long_doc,
        (None, "ÉA_B"),
        (None, "éa b"),
        (3, None),
    ]
    docs = with_extra_columns(
        table(spark, "documents", rows), "n_hit", "words", "token", "text_hash"
    )
    result = find_contamination(
        docs, with_extra_columns(table(spark, "benchmark", benchmark), "window")
    )
    expected = [
        *[(1, 23, 21, ["10", "9"], [(1, 12), (13, 23)], True)] * 2,
        (1, 9, 0, [], [], False),
        (2, 200_010, 10, ["10", "9"], [(200_000, 200_010)], True),
        (None, 2, 2, [], [(0, 2)], True),
        (None, 2, 0, [], [], False),
        (3, 0, 0, [], [], False),
    ]
    assert_rows(
        result.select(*RESULT_COLUMNS, "token"), [(*row, "extra") for row in expected]
    )


def brute_force_contamination(
    words: list[str], items: list[list[str]], window_size: int, percent: int
) -> tuple:
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in enumerate(items):
        length = min(len(item), window_size)
        ngram_size = min(length, 3)
        offsets = range(length - ngram_size + 1)
        for window in (item[i : i + length] for i in range(len(item) - length + 1)):
            for start in range(len(words) - length + 1):
                overlap = sum(
                    window[i:][:ngram_size] == words[start + i :][:ngram_size]
                    for i in offsets
                )
                if overlap >= math.ceil(len(offsets) * percent / 100):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.add(str(item_id))
    return len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("size", "percent", "broadcast_rows"), [(6, 100, 10**6), (9, 55, 0)]
)
def test_prefix_filter_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, size, percent, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(size)
    texts = [rng.choices("abcd", k=rng.randint(1, 60)) for _ in range(60)]
    items = [rng.choices("abcd", k=length) for length in (4, 5, 9, 20, 30)]
    docs, benchmark = (
        table(spark, name, enumerate(map(" ".join, rows)))
        for name, rows in (("documents", texts), ("benchmark", items))
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, size, percent))
        for doc_id, text in enumerate(texts)
    ]
    assert 5 < sum(n_hit > 0 for _, n_hit, _ in expected) < 55
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_contamination(docs, benchmark, size, percent)
        assert_rows(result.select("doc_id", "n_hit", "item_ids"), expected)


def test_text_column_is_not_shuffled_when_matches_exceed_broadcast_limit(
    spark, monkeypatch, tmp_path, capsys
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    data_dir = write_corpus(
        tmp_path, documents=[(1, generate_text(1))], benchmark=[(1, generate_text(1))]
    )
    docs, benchmark = (
        frames.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        find_contamination(docs, benchmark).drop("text").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert len(shuffle_inputs) == 2
    assert not any("text#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("blocks", [1, bloom.BLOCKS])
def test_drops_only_contaminated_documents_even_with_saturated_bloom_filter(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(bloom, "BLOCKS", blocks)
    item = generate_text(999, 12)
    contaminated_rows = [
        (doc_id, f"{generate_text(doc_id or 0)} {item}")
        for doc_id in [*range(200), 0, None]
    ]
    clean_rows = [
        (doc_id, generate_text(doc_id or 0)) for doc_id in [*range(195, 230), 229, None]
    ] + [(7, None), (300, "")]
    docs = with_extra_columns(
        table(spark, "documents", contaminated_rows + clean_rows),
        "block",
        "set_bits",
        "text_hash",
    )
    result = drop_contaminated(docs, table(spark, "benchmark", [(1, item)]))
    assert result.columns == docs.columns
    assert_rows(
        result.select("doc_id", "text", "block"),
        [(*row, "extra") for row in clean_rows],
    )
