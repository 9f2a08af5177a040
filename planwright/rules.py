"""Business rules of the planning cycle and the code values used in its tables."""

from dataclasses import dataclass

PERIODS_PER_YEAR = 13

# Values of account_mapping.mapping_type: planning, national and reporting views.
PLANNING_MAPPING = 1
MAPPING_TYPES = (1, 2, 3)

# Values of account_mapping.tab_name for pillar-level views, mapped to their grouping columns.
# Every other tab is named after a customer.
STANDARD_VIEWS = {
    "Summary": (),
    "汇总": (),
    "National total": (),
    "Overview": ("customer",),
    "By category": ("category_code",),
    "Key lines": ("customer", "category_code"),
}

# Values of action_log.action, and the module a submit must be logged under to count.
SALES_UPLOAD = "SA Upload"
MARKETING_UPLOAD = "MKT Upload"
GENERATE = "PDMR Generate"
SUBMIT = "submit"
RUN_END = "run end"
PLANNING_MODULE = "pdmr"

# Planning cycle milestones in chronological order, keyed by output column name.
MILESTONES = {
    "sa_upload_at": SALES_UPLOAD,
    "mkt_upload_at": MARKETING_UPLOAD,
    "generate_at": GENERATE,
    "submit_at": SUBMIT,
}

# Values of run_log.status. A failure may include a message suffix: "failed: <message>".
RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"
EXPIRED = "expired"

# Values of file_registry.kind.
FORECAST_FILE = "GSV Forecast table"
SALES_TARGET_FILE = "SA target sheet"


@dataclass(frozen=True)
class PromotionRules:
    """Rules that control which landing rows are promoted and how.

    Rows of ``priced_types`` derive their volume from the price list; rows of ``passed_types``
    keep the entered volume. Every row of the split customer is priced and then allocated between
    that customer and the remainder customer. The split pillar's load owns the rows of both.
    If ``case_blind`` is set, strings are lowercased for case-insensitive comparison.
    """

    priced_types: tuple[str, ...] = ("sellable", "fg")
    passed_types: tuple[str, ...] = ("ancp",)
    split_pillar: str = "VET"
    split_customer: str = "VET_EVET"
    remainder_customer: str = "VET_EVET 100%"
    case_blind: bool = False


@dataclass(frozen=True)
class GateScope:
    """A group of pillars, matched by prefix or name, that pass the submission gate together."""

    name: str
    prefix: str = ""
    members: tuple[str, ...] = ()


PROMOTION = PromotionRules()
CASE_INSENSITIVE_PROMOTION = PromotionRules(case_blind=True)
GATE_SCOPES = (
    GateScope("ALL"),
    GateScope("OMNI_ALL", prefix="OMNI", members=("DOUYIN",)),
)


def get_gate_scope(name: str) -> GateScope:
    """Look up a gate scope by name. Unknown names default to a scope covering all pillars."""
    return next((scope for scope in GATE_SCOPES if scope.name == name), GateScope(name))
