"""Business rules and run configuration."""

from dataclasses import dataclass
from datetime import date, datetime, timezone
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Analysis thresholds. Shares and discounts are percentages; prices are in roubles."""

    # Price range eligible for bidding (both bounds inclusive).
    min_price: Decimal = Decimal(10_000)
    max_price: Decimal = Decimal(200_000)

    # Contract feed request scope and pagination.
    last_region: int = 99
    first_month: date = date(2025, 1, 1)
    last_month: date = date(2026, 2, 1)
    page_size: int = 100
    offset_ceiling: int = 1_000

    # Competition criteria for classifying a market as a niche.
    history_months: int = 12
    min_contracts: int = 5
    min_regions: int = 3
    max_suppliers: int = 5
    median_factor: Decimal = Decimal("1.5")
    toxic_share: Decimal = Decimal(70)

    # Dumping checks and discount thresholds for the pricing bands.
    sample_size: int = 3
    min_checks: int = 2
    safe_discount_from: Decimal = Decimal(5)
    safe_discount_to: Decimal = Decimal(15)
    price_war_discount: Decimal = Decimal(20)
    dumping_discount: Decimal = Decimal(25)
    min_dumped_contracts: int = 2

    # Maximum coefficient of variation (stddev / mean) for a niche's prices to count as stable.
    max_price_variation: Decimal = Decimal("0.5")

    # Criteria for a recently active supplier.
    supplier_months: int = 3
    min_supplier_contracts: int = 2

    # Monitoring and reports.
    codes_per_group: int = 5
    alert_minutes: int = 35
    digest_entries: int = 10
    report_rows: int = 50
    notice_link: str = "https://tenders.example/notice/"
    report_link: str = "https://tenders.example/report"

    # Chat assistant limits.
    memory_messages: int = 20
    messenger_limit: int = 4_000


@dataclass(frozen=True)
class Run:
    """Configuration for a job run: logical run time, storage location and business rules.

    Attributes:
        as_of: Logical run time; naive values are treated as UTC. Batch jobs never read the system
            clock, so runs are reproducible. Defaults to the end of the default collection period.
        store_dir: Directory for the tables that jobs write. If unset, the job is a dry run: it
            starts from the input tables and writes to a new scratch directory.
        rules: Business rule thresholds.
        run_id: Run identifier. A job that has already completed with this ID is skipped.
    """

    as_of: datetime = datetime(2026, 3, 1, tzinfo=timezone.utc)
    store_dir: str | None = None
    rules: Rules = Rules()
    run_id: str | None = None

    def __post_init__(self) -> None:
        aware_as_of = (
            self.as_of if self.as_of.tzinfo else self.as_of.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(self, "as_of", aware_as_of.astimezone(timezone.utc))

    @property
    def identity(self) -> str:
        """Idempotency key that distinguishes a retry from a new run, so side effects are not repeated."""
        return self.run_id or self.as_of.isoformat()
