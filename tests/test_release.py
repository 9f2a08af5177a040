from datetime import date

from planwright.example import TODAY
from planwright.plans.release import release_submitted_plan
from planwright.reports.cycle import gate_flag
from tests.builders import flag
from tests.compare import assert_rows

SUBMISSION_FLAGS = [
    flag("OMNI_A", 1),
    flag("DOUYIN", 1),
    flag("KA_1", 0),
    flag("OMNI_B", 0, "2024P08"),
]


def test_gate_flag_returns_only_the_requested_scope(spark, tables):
    data_dir = tables(submission=SUBMISSION_FLAGS)
    for scope, as_of_date, expected in [
        ("OMNI_ALL", TODAY, ("2024P09", True)),
        ("VET", TODAY, ("2024P09", False)),
        ("ALL", date(2024, 1, 5), ("2023P13", None)),
        ("ALL", date(1999, 1, 1), (None, None)),
    ]:
        assert_rows(gate_flag(spark, data_dir, scope, as_of_date), [(scope, *expected)])
