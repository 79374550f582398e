"""Business constants shared by the pricing policies.

Values that define the markdown rules live here once, so that the ledger,
upload, intraday and model policies agree on them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

UTC = dt.timezone.utc

# The natural refresh time of the sample feeds: 06:00 UTC on 2026-05-20.
DEFAULT_AS_OF = dt.datetime(2026, 5, 20, 6, 0, 0, tzinfo=UTC)


@dataclass(frozen=True)
class Policy:
    """Thresholds and defaults of the tier pricing rules."""

    default_store: str = "BE01"
    # Price used when an item has no base price condition at all.
    fallback_price: Decimal = Decimal("3.49")
    # Ledger constants that stand in for signals the feeds do not carry.
    ledger_velocity: float = 5.0
    ledger_weather: float = 0.5
    upload_velocity: float = 5.0
    intraday_velocity: float = 4.0
    # Items with fewer hours left than this are priced by the morning run.
    horizon_hours: int = 96
    trailing_days: int = 7
    max_discount: Decimal = Decimal("0.5")
    min_discount: Decimal = Decimal("0.05")
    # Expiry-risk tiers: (hours below, risk); the last entry is the default.
    risk_tiers: tuple = ((24, "0.95"), (48, "0.75"), (72, "0.55"), (None, "0.20"))
    # Discount tiers: (risk at least, discount); the last entry is the default.
    discount_tiers: tuple = (("0.90", "0.40"), ("0.70", "0.30"), ("0.50", "0.20"), (None, "0.05"))
    # Confidence = min(base + slope * risk, cap).
    confidence_base: Decimal = Decimal("0.60")
    confidence_slope: Decimal = Decimal("0.39")
    confidence_cap: Decimal = Decimal("0.99")
    undo_seconds: int = 30


POLICY = Policy()

# Base price condition type.
BASE_PRICE_TYPE = "PR00"
# Markdown condition sent back to the ERP.
MARKDOWN_CONDITION = "ZMKD"
MARKDOWN_TABLE = "A004"
SALES_ORG = "1000"
DISTRIBUTION_CHANNEL = "10"
