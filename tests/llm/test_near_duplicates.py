import itertools
import random
from collections import Counter

import pytest

from planwright.llm import bloom, frames, metric_join
from planwright.llm.frames import SLICE_BYTES
from planwright.llm.metric_join import MetricJoin
from planwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from planwright.llm.shingles import assign_candidate_regions
from planwright.session import session_settings
from planwright.sources.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table, with_extra_columns, generate_words


def find_component_roots(node_count: int, pairs) -> list[int]:
    roots = list(range(node_count))
    for pair in pairs:
        low, high = sorted(roots[node] for node in pair)
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def find_similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    pairs = itertools.permutations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    ]


@pytest.mark.parametrize("percent", [85, 70])
def test_recursive_join_finds_each_similar_pair_exactly_once(spark, percent):
    rng = random.Random(percent)
    chain = [set(range(start, start + 40)) for start in rng.sample(range(700), 260)]
    cluster = [
        set(rng.sample(range(1000, 1100), rng.randint(78, 99))) for _ in range(90)
    ]
    isolated = [set(range(start, start + 5)) for start in range(2000, 2400, 5)]
    sets = chain + cluster + isolated
    rows = [
        (0, node, 1 + node % 3, len(shingles), sorted(shingles))
        for node, shingles in enumerate(sets)
    ]
    members = spark.createDataFrame(
        rows, "region long, node long, copies long, size long, shingles array<long>"
    )
    result = MetricJoin(percent, leaf_sets=20, tile_sets=30).links(members).collect()

    links = find_similar_pairs(sets, percent)
    expected_degrees = Counter()
    actual_degrees = Counter()
    for node, neighbour in links:
        expected_degrees[node] += 1 + neighbour % 3
    for row in result:
        actual_degrees[row.node] += row.n_links
    assert actual_degrees == expected_degrees
    forest = [(row.node, row.root) for row in result]
    assert find_component_roots(len(sets), forest) == find_component_roots(
        len(sets), links
    )


def test_groups_match_brute_force_for_near_duplicates_and_shared_passages(spark):
    rng = random.Random(1)

    def mutate(text: list[str], edit_count: int) -> list[str]:
        positions = rng.sample(range(len(text)), edit_count)
        return [
            f"w{rng.random()}" if i in positions else word
            for i, word in enumerate(text)
        ]

    texts = [mutate(generate_words(1, 120), rng.randint(0, 4)) for _ in range(70)]
    texts += [
        generate_words(100 + n, rng.randint(1, 25)) + generate_words(2, 55)
        for n in range(60)
    ]
    texts += [generate_words(3, 400)[start : start + 50] for start in range(0, 350, 4)]
    texts += [
        generate_words(4, 12),
        generate_words(4, 14),
        generate_words(5, 11),
        generate_words(5, 13),
        generate_words(6, 3),
        generate_words(6, 4),
        [],
    ]
    texts += [generate_words(7, 150_000), mutate(generate_words(7, 150_000), 1)]
    rng.shuffle(texts)
    sets = [
        {hash(tuple(text[i : i + 5])) for i in range(max(len(text) - 4, bool(text)))}
        for text in texts
    ]
    long_doc_ids = [i for i, shingles in enumerate(sets) if len(shingles) > 1000]
    links = find_similar_pairs(
        [set() if i in long_doc_ids else shingles for i, shingles in enumerate(sets)],
        80,
    )
    links += itertools.permutations(long_doc_ids)
    roots = find_component_roots(len(sets), links)
    degrees = Counter(node for node, _ in links)

    docs = table(spark, "documents", enumerate(map(" ".join, texts)))
    groups = near_duplicate_groups(docs, join=MetricJoin(80, tile_sets=25)).drop(
        "text_hash"
    )
    assert_rows(
        groups,
        [
            (i, len(sets[i]), roots[i], degrees[i], roots[i] == i)
            for i in range(len(sets))
        ],
    )


@pytest.mark.parametrize("stored", [False, True])
def test_keeps_one_document_per_group_with_null_or_duplicate_ids(spark, stored):
    retained_rows = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (5, generate_text(3)),
        (None, generate_text(4)),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicate_rows = [
        (1, generate_text(1)),
        (2, generate_text(2) + " more"),
        (None, generate_text(3)),
        (None, generate_text(4)),
    ]
    conflicting_columns = ("text_hash", "node", "is_first", "block", "row", "_metadata")
    docs = with_extra_columns(
        table(spark, "documents", retained_rows + duplicate_rows), *conflicting_columns
    )
    deduplicated = drop_near_duplicates(materialize(docs) if stored else docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text", "is_first"),
        [(*row, "extra") for row in retained_rows],
    )


def test_deduplication_above_broadcast_limit_writes_only_parquet(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "planwright.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    # A single-block Bloom filter also yields many false positives, which must not be dropped.
    monkeypatch.setattr(bloom, "BLOCKS", 1)
    retained_rows = [(i, generate_text(i)) for i in range(60)] + [
        (None, generate_text(60))
    ]
    duplicate_rows = (
        [(100 + i, generate_text(i) + " more") for i in range(30)]
        + retained_rows[25:35]
        + retained_rows[-1:]
    )
    docs = with_extra_columns(
        table(spark, "documents", retained_rows + duplicate_rows),
        "block",
        "set_bits",
        "serial",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = drop_near_duplicates(docs)
        assert deduplicated.columns == docs.columns
        assert_rows(
            deduplicated.select("doc_id", "text", "block"),
            [(*row, "extra") for row in retained_rows],
        )
    assert {path.suffix for path in tmp_path.glob("*/[!._]*")} == {".parquet"}


def test_finds_near_duplicates_beyond_first_batch_slice(spark):
    texts = [
        "x" * SLICE_BYTES,
        generate_text(1),
        generate_text(2),
        generate_text(1) + " more",
        generate_text(2) + " more",
    ]
    docs = table(spark, "documents", enumerate(texts)).coalesce(1)
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows(groups, [(0, 0), (1, 1), (2, 2), (3, 1), (4, 2)])


def test_finds_duplicate_with_null_id_within_one_slice(spark):
    docs = table(
        spark, "documents", [(5, generate_text(1)), (None, generate_text(1))]
    ).coalesce(1)
    groups = near_duplicate_groups(docs).select(
        "doc_id", "component_id", "n_links", "is_first"
    )
    assert_rows(groups, [(5, 5, 1, True), (None, 5, 1, False)])


def test_document_with_null_id_connects_two_others_within_one_slice(spark):
    starts = {1: 0, None: 8, 2: 16}
    rows = [
        (doc_id, " ".join(generate_words(1, 120)[start : start + 104]))
        for doc_id, start in starts.items()
    ]
    docs = table(spark, "documents", rows).coalesce(1)
    groups = near_duplicate_groups(docs).select(
        "doc_id", "component_id", "n_links", "is_first"
    )
    assert_rows(groups, [(1, 1, 1, True), (None, 1, 2, False), (2, 1, 1, False)])


def test_large_region_is_not_shuffled_once_per_tile(spark, monkeypatch):
    rng = random.Random(2)
    sets = [set(rng.sample(range(100), rng.randint(84, 99))) for _ in range(150)]
    rows = [
        (0, node, 1, len(shingles), sorted(shingles))
        for node, shingles in enumerate(sets)
    ]
    members = spark.createDataFrame(
        rows, "region long, node long, copies long, size long, shingles array<long>"
    )
    grouped_data_cls = type(members.groupBy())
    shuffle_row_counts = []
    apply_in_arrow = grouped_data_cls.applyInArrow

    def apply_in_arrow_spy(groups, *args):
        shuffle_row_counts.append(sum(row["count"] for row in groups.count().collect()))
        return apply_in_arrow(groups, *args)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", apply_in_arrow_spy)
    monkeypatch.setattr(metric_join, "WAVE_VALUES", 700, raising=False)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = MetricJoin(85, tile_sets=10).links(members).collect()
    assert max(shuffle_row_counts) <= 3 * len(sets)

    links = find_similar_pairs(sets, 85)
    actual_degrees = Counter()
    for row in result:
        actual_degrees[row.node] += row.n_links
    assert actual_degrees == Counter(node for node, _ in links)
    forest = [(row.node, row.root) for row in result]
    assert find_component_roots(len(sets), forest) == find_component_roots(
        len(sets), links
    )


def test_incidental_shingle_overlap_does_not_merge_candidate_regions(spark):
    sets = []
    for group in range(30):
        base_shingles = set(range(1000 * group, 1000 * group + 100))
        sets += [base_shingles | {1000 * group + 500 + variant} for variant in range(2)]
    # Add one more group of near-duplicates, each sharing a shingle with a different pair above.
    sets += [set(range(-100, 0)) | {1000 * group} for group in range(30)]
    rows = [
        (node, len(shingles), sorted(shingles)) for node, shingles in enumerate(sets)
    ]
    members = spark.createDataFrame(rows, "node long, size long, shingles array<long>")
    expected = [(node, min(node - node % 2, 60)) for node in range(len(sets))]
    assert_rows(assign_candidate_regions(members, 85), expected)


@pytest.mark.parametrize("percent", [85, 50])
def test_similar_pairs_share_a_candidate_region(spark, percent):
    rng, sets = random.Random(percent), []
    for _ in range(150):
        # Some of the hashes differ only in bits that are dropped before the shuffle.
        hashes = [rng.getrandbits(31) for _ in range(17)]
        hashes += [value - 2**62 for value in hashes[:3]]
        sets += [
            set(rng.sample(hashes, rng.choice([10, 16, 17, 18, 20]))) for _ in range(3)
        ]
    rows = [
        (node, len(shingles), sorted(shingles)) for node, shingles in enumerate(sets)
    ]
    members = spark.createDataFrame(rows, "node long, size long, shingles array<long>")
    regions = dict(assign_candidate_regions(members, percent).collect())
    links = find_similar_pairs(sets, percent)
    assert links and all(
        regions[node] == regions[neighbour] for node, neighbour in links
    )
