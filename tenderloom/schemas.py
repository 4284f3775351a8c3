"""Explicit schemas and keys for the input tables. Schemas are never inferred from files."""

from dataclasses import dataclass

MONEY = "decimal(20,2)"
MONEY_TOTAL = "decimal(30,2)"
RATIO = "decimal(10,2)"
PERCENT = "decimal(5,1)"
TEXT_LIST = "array<string>"

MARKET_KEY = ["region_code", "ktru_code"]
STATS_KEY = ["region_code", "classifier_type", "classifier_code", "period_month"]
CANDIDATE_KEY = ["inn", "ktru_code"]
SLICE_KEY = ["region_code", "month_start"]

# The two product classification systems; a contract has an array of codes for each.
CLASSIFIERS = ("ktru", "okpd2")

# Digit counts used to recognise IDs in free text.
PURCHASE_NUMBER_DIGITS = (19,)
INN_DIGITS = (10, 12)


@dataclass(frozen=True)
class Schema:
    """An ordered mapping of column names to Spark SQL types."""

    types: dict[str, str]

    @property
    def names(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )


def _make_schema(**types: str) -> Schema:
    return Schema(types)


CONTRACT_PAGES = _make_schema(
    page_id="bigint",
    region_code="int",
    month_start="date",
    page_skip="int",
    fetched_at="timestamp",
    status_code="int",
    body="string",
)

PURCHASE_DETAILS = _make_schema(
    purchase_number="string", status_code="int", body="string"
)

NOTICES = _make_schema(
    arrival_id="bigint",
    polled_at="timestamp",
    purchase_number="string",
    stage="int",
    published_at="timestamp",
    region="string",
    max_price=MONEY,
    collecting_finished_at="string",
    ktru=TEXT_LIST,
    customers=TEXT_LIST,
    object_info="string",
)

CHAT_TRAFFIC = _make_schema(
    item_id="bigint", direction="string", logged_at="timestamp", payload="string"
)

CHAT_QUESTIONS = _make_schema(
    question_id="bigint",
    asked_at="timestamp",
    session_id="string",
    source="string",
    chat_id="string",
    text="string",
)

SUPPLIER_REVIEWS = _make_schema(
    review_id="bigint", inn="string", is_producer="boolean", reviewed_at="timestamp"
)

CONTRACTS = _make_schema(
    reg_num="string",
    purchase_number="string",
    plan_number="string",
    position_number="string",
    subject="string",
    price=MONEY,
    currency_code="string",
    stage="string",
    customer="string",
    suppliers=TEXT_LIST,
    ktru=TEXT_LIST,
    okpd2=TEXT_LIST,
    region_code="int",
    published_at="timestamp",
    updated_at="timestamp",
    exe_start="date",
    exe_end="date",
    source="string",
    created_at="timestamp",
    # Optional: the feed page that the contract was loaded from.
    page_id="bigint",
)

CONTRACT_STATS = _make_schema(
    region_code="int",
    classifier_type="string",
    classifier_code="string",
    period_month="date",
    contracts_count="bigint",
    total_sum=MONEY,
    avg_price=MONEY,
    stddev_price=MONEY,
    unique_suppliers="bigint",
    unique_customers="bigint",
    refreshed_at="timestamp",
    # Optional: rows without it only have the standard deviation rounded to two decimal places.
    stddev_unrounded="double",
)

TARGET_NICHES = _make_schema(
    region_code="int",
    ktru_code="string",
    total_contracts="bigint",
    unique_suppliers="bigint",
    competition_ratio=RATIO,
    median_ratio=RATIO,
    winner_inn="string",
    winner_concentration=PERCENT,
    avg_dumping=PERCENT,
    status="string",
    refreshed_at="timestamp",
)

DUMPING_CHECKS = _make_schema(
    purchase_number="string",
    region_code="int",
    ktru_code="string",
    max_price=MONEY,
    contract_price=MONEY,
    dumping_pct=PERCENT,
    checked_at="timestamp",
)

SUPPLIER_CANDIDATES = _make_schema(
    inn="string",
    ktru_code="string",
    contracts_count="bigint",
    total_volume=MONEY,
    regions_count="bigint",
    okpd2_groups="int",
    is_likely_producer="boolean",
    refreshed_at="timestamp",
)

ACTIVE_PURCHASES = _make_schema(
    purchase_number="string",
    region_code="int",
    ktru_codes=TEXT_LIST,
    max_price=MONEY,
    subject="string",
    collecting_end="timestamp",
    customer_inn="string",
    first_seen_at="timestamp",
    status="string",
)

ALERT_LOG = _make_schema(
    row_id="bigint",
    logged_at="string",
    purchase_number="string",
    subject="string",
    max_price="string",
    region_code="string",
    collecting_end="string",
    customer_inn="string",
    supplier_inn="string",
    contracts_count="string",
    total_volume_k="string",
    link="string",
)

CHAT_HISTORY = _make_schema(
    seq="bigint", session_id="string", message="string", created_at="timestamp"
)

# Source tables landed by upstream systems.
FEEDS = {
    "contract_pages": CONTRACT_PAGES,
    "purchase_details": PURCHASE_DETAILS,
    "notices": NOTICES,
    "chat_traffic": CHAT_TRAFFIC,
    "chat_questions": CHAT_QUESTIONS,
    "supplier_reviews": SUPPLIER_REVIEWS,
}

# State persisted across runs; each table is seeded from the input table of the same name.
STATE_TABLES = {
    "contracts": CONTRACTS,
    "contract_stats": CONTRACT_STATS,
    "target_niches": TARGET_NICHES,
    "dumping_checks": DUMPING_CHECKS,
    "supplier_candidates": SUPPLIER_CANDIDATES,
    "active_purchases": ACTIVE_PURCHASES,
    "alert_log": ALERT_LOG,
    "chat_history": CHAT_HISTORY,
}

INPUT_TABLES = FEEDS | STATE_TABLES
