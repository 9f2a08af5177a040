"""Parameters for the worked example: the 2024P09 snapshot cycle as of 25 September 2024.

Used by the ``rehearse_*`` and ``example_*`` functions. The jobs themselves do not depend on them.
"""

from datetime import date, datetime

TODAY = date(2024, 9, 25)
NOW = datetime(2024, 9, 25)
SNAPSHOT = "2024P09"
CYCLE_START = datetime(2024, 9, 8)
LAST_CYCLE_END = date(2024, 9, 7)
USER = "svc_planning"
ORDINARY_PILLAR = "DOUYIN"
DIRECT_PILLAR = "D2C"
FIRST_LIVE_SNAPSHOT = "2024P01"

# Training cutoffs for the models. Later periods are held out for evaluation.
BACKTEST_SNAPSHOT = "2024P06"
BACKTEST_START = datetime(2024, 6, 16)
