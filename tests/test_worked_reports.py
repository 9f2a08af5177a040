"""Whole report results for a few rows, worked out by hand and without the SQL statements."""

from datetime import date

import pytest

from planwright.models.prices import price_elasticity
from planwright.reports import activity, files, plan, prices, promotion, revisions
from tests.builders import (
    NOON,
    action_row,
    at,
    closing_line,
    target_line,
    price_row,
    run,
    share_row,
    write_tables,
)
from tests.compare import assert_rows
from tests.together import started_together

SPLIT, REST = "VET_EVET", "VET_EVET 100%"
P08, P09, P10 = "2024P08", "2024P09", "2024P10"


def generated(name, inserted_at=NOON, pillar="KA_1", year=2024, period="P09") -> dict:
    folder = {"pillar": pillar, "fiscal_year": year, "period": period}
    return folder | {"file_name": name, "inserted_at": inserted_at}


CASES = [
    (
        files.file_catalog_nested,
        {
            "generated_file": [
                *map(generated, ("b", "B", None, "b")),
                generated("x", year=None),
            ]
        },
        [
            (
                "KA_1",
                [(None, [("P09", ["x"])]), (2024, [("P09", [None, "B", "b", "b"])])],
            )
        ],
    ),
    (
        files.latest_file_per_pillar,
        {
            "generated_file": [
                *(generated(name, at(1)) for name in ("Z", "a", "a", None)),
                generated("zz"),
                generated("untimed", None, "KA_2"),
                generated("unowned", pillar=None),
            ]
        },
        [("KA_1", 2024, "P09", at(1), "a")],
    ),
    (
        activity.example_activity_timeline,
        {
            "run_log": [
                run(),
                run("failed", None, status_code="500"),
                run(snapshot_period=P08),
            ],
            "action_log": [
                action_row("submit", module="PdMr"),
                action_row("submit", at(10**8)),
                action_row("submit", module="pricing"),
            ],
        },
        [
            ("KA_1", 1, "failed", None, "u1", "500"),
            ("KA_1", 2, "running", NOON, "u1", None),
            ("KA_1", 2, "submit", NOON, "u1", ""),
            ("KA_1", 4, "submit", at(10**8), "u1", ""),
        ],
    ),
    (
        activity.latest_submissions,
        {
            "action_log": [
                *(action_row("submit", at(5), uid=uid) for uid in ("u2", "u2", None)),
                action_row("submit"),
                action_row("Submit", at(9)),
                action_row("submit", None, account="KA_2"),
                action_row("submit", account=None),
            ]
        },
        [("KA_1", "submit", at(5), uid) for uid in ("u2", "u2", None)],
    ),
    (
        plan.target_rollup,
        {
            "target_integrated": [
                target_line(),
                target_line(),
                target_line(category_code=None, gsv=None, volume=None),
            ]
        },
        [
            (P09, P10, 0, None, None, None, 3, 400, 18.0, 1),
            (P09, P10, 1, "KA_1", None, None, 3, 400, 18.0, 1),
            (P09, P10, 2, "KA_1", "C1", None, 3, 400, 18.0, 1),
            (P09, P10, 3, "KA_1", "C1", "G1", 2, 400, 18.0, 0),
            (P09, P10, 3, "KA_1", "C1", None, 1, None, None, 1),
        ],
    ),
    (
        plan.product_mix,
        {
            "target_integrated": [
                target_line(gsv=30),
                target_line(gsv=-5),
                target_line(pillar="B", species=None, gsv=10),
            ]
        },
        [
            (P09, "KA_1", "species", "cat", 30, 1.0, 0.75),
            (P09, "KA_1", "bag_size", "2kg", 30, 1.0, 1.0),
            (P09, "KA_1", "product_type", "fg", 30, 1.0, 1.0),
            (P09, "B", "species", None, 10, 1.0, 0.25),
            (P09, "B", "bag_size", "2kg", 10, 1.0, 1.0),
            (P09, "B", "product_type", "fg", 10, 1.0, 1.0),
        ],
    ),
    (
        plan.target_growth,
        {
            "target_integrated": [
                target_line(),
                target_line("2024P11"),
                target_line("2024P14"),
            ],
            "target_landing": [
                closing_line("2023P10", 160),
                closing_line("2023P11", -1),
                target_line("2023P10"),
            ],
        },
        [
            (P09, "KA_1", "G1", P10, 200, 160, 0.25),
            (P09, "KA_1", "G1", "2024P11", 200, -1, None),
        ],
    ),
    (
        plan.customer_ranking,
        {
            "target_integrated": [
                target_line(customer=name, gsv=gsv)
                for name, gsv in {
                    SPLIT: 10,
                    REST: 30,
                    "C1": 40,
                    "C2": 20,
                    "C3": -7,
                }.items()
            ]
        },
        [
            (P09, SPLIT, 40, 1, 0.4, 0.8),
            (P09, "C1", 40, 1, 0.4, 0.8),
            (P09, "C2", 20, 3, 0.2, 1.0),
        ],
    ),
    (
        plan.monthly_phasing,
        {"target_integrated": [target_line(gsv=280), target_line("2030P01", gsv=7)]},
        [
            (P09, "KA_1", date(2024, 9, 1), 230.0),
            (P09, "KA_1", date(2024, 10, 1), 50.0),
            (P09, "KA_1", None, 7.0),
        ],
    ),
    (
        prices.carry_forward_prices,
        {
            "target_landing": [
                target_line(),
                target_line(),
                target_line(customer="C2"),
                target_line("2024P11", product_type="ancp"),
            ],
            "product_price": [
                price_row(4, "2023P13"),
                price_row(5, "2023P13"),
                price_row(0),
                price_row(9, "2024P11"),
            ],
        },
        [
            ("C1", "G1", 2024, "P10", 5, 2023, "P13"),
            ("C2", "G1", 2024, "P10", None, None, None),
        ],
    ),
    (
        prices.price_history,
        {
            "product_price": [
                *(price_row(4, at) for at in ("2023P13", "2024P01", P09, P10)),
                price_row(6),
            ]
        },
        [
            ("C1", "G1", "2023P13", "2024P01", 2, 4, None),
            ("C1", "G1", P09, P09, 1, 4, 0),
            ("C1", "G1", P10, P10, 1, 6, 2),
        ],
    ),
    (
        prices.price_volume_bridge,
        {
            "target_landing": [
                closing_line(P08, 40),
                closing_line(P09, 60),
                closing_line(P10, 1),
            ],
            "product_price": [price_row(4, P08), price_row(5, P09)],
        },
        [("G1", P09, 1, 20, 8.0, 12.0)],
    ),
    (
        price_elasticity,
        {
            "target_landing": [
                closing_line(P08, 100),
                closing_line(P09, 50),
                closing_line(P09, 9, customer="C2"),
            ],
            "product_price": [
                price_row(1, P08),
                price_row(2, P09),
                price_row(70, P09, customer="C2"),
            ],
        },
        [("G1", 3, 2, -2.0)],
    ),
    (
        revisions.full_year_outlook,
        {
            "target_landing": [
                target_line(P09, snapshot_period=P08, gsv=999),
                closing_line(P09, 30),
                target_line(),
                target_line("2025P01", gsv=None),
            ]
        },
        [("KA_1", "C1", 2024, 30, 200, 230, 2), ("KA_1", "C1", 2025, 0, 0, 0, 1)],
    ),
    (
        revisions.snapshot_revisions,
        {
            "target_landing": [
                *(
                    target_line(snapshot_period=P08, customer=name, gsv=10)
                    for name in ("kept", "up", "gone")
                ),
                *(
                    target_line(customer=name, gsv=gsv)
                    for name, gsv in {"kept": 10, "up": 15, None: 1}.items()
                ),
                target_line(P09, snapshot_period=P08),
            ]
        },
        [(P09, "KA_1", 1, 1, 1, 1, 30, 26)],
    ),
    (
        revisions.target_accuracy,
        {
            "target_landing": [
                *(closing_line(P10, 100, customer=name) for name in ("C1", "C2")),
                target_line(snapshot_period="2023P13", gsv=130),
                target_line(snapshot_period="2023P13", gsv=90, customer="C2"),
                target_line("2024P11"),
            ]
        },
        [("KA_1", 10, 2, 0.2, 0.1)],
    ),
    (
        promotion.superseded_targets,
        {
            "target_landing": [
                target_line(),
                target_line(),
                target_line(gsv=50, insert_time=at(1)),
                target_line(pillar="B"),
            ]
        },
        [(P09, "KA_1", 1, 2, 50, 400, 8.0)],
    ),
    (
        promotion.promotion_row_accounting,
        {
            "target_landing": [
                *(
                    target_line(product_type=kind)
                    for kind in ("fg", "sellable", "ancp", "FG")
                ),
                target_line(None, customer=None),
                target_line(customer=None, gsv=None),
                target_line(customer=SPLIT, product_type="sample"),
            ]
        },
        [
            (P09, "KA_1", "priced", 2, 400),
            (P09, "KA_1", "no_customer", 1, 0),
            *(
                (P09, "KA_1", fate, 1, 200)
                for fate in ("passed", "unlisted_type", "not_future", "split")
            ),
        ],
    ),
    (
        promotion.reconcile_landing_integrated,
        {
            "target_landing": [
                target_line(customer=name) for name in (SPLIT, "C1", "C2")
            ],
            "target_integrated": [
                target_line(customer=name, gsv=100)
                for name in (SPLIT, REST, "C2", "C3")
            ],
        },
        [
            (P09, "KA_1", "C1", "G1", P10, "missing", 200, None),
            (P09, "KA_1", "C2", "G1", P10, "changed", 200, 100),
            (P09, "KA_1", "C3", "G1", P10, "orphan", None, 100),
        ],
    ),
    (
        promotion.price_coverage_gaps,
        {
            "target_landing": [target_line(customer=name) for name in "AABCDEF"],
            "product_price": [
                price_row(p, customer=c)
                for c, p in zip("BBCDEF", (4, 4, None, 0, -1, 4))
            ],
        },
        [
            ("A", "G1", 2024, "P10", "missing", 0, 2, 400),
            ("B", "G1", 2024, "P10", "repeated", 2, 1, 200),
            ("C", "G1", 2024, "P10", "null_price", 1, 1, 200),
            ("D", "G1", 2024, "P10", "zero", 1, 1, 200),
            ("E", "G1", 2024, "P10", "negative", 1, 1, 200),
        ],
    ),
    (
        promotion.share_coverage_gaps,
        {
            "target_landing": [
                target_line(f"2024P1{n}", customer=SPLIT) for n in range(4)
            ],
            "customer_share": [
                share_row(value, share_period=f"P1{n}Y24")
                for n, value in [
                    (0, 1),
                    (1, 1.5),
                    (2, 0),
                    (2, 0),
                ]
            ],
        },
        [
            (P09, "P11Y24", "out_of_range", 1, 1, 200),
            (P09, "P12Y24", "repeated", 2, 1, 200),
            (P09, "P13Y24", "missing", 0, 1, 200),
        ],
    ),
]


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")

    def check(report, rows, expected):
        assert_rows(
            report(spark, write_tables(folder / report.__name__, **rows)), expected
        )

    with started_together(request, check) as started:
        yield started


@pytest.mark.parametrize(
    ("report", "rows", "expected"), CASES, ids=[c[0].__name__ for c in CASES]
)
def test_report(request, checks, report, rows, expected):
    checks[request.node.nodeid].result()
