"""Business constants of the reports, as overridable defaults."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Clock the reports are pinned to unless a caller passes another one.
DEFAULT_AS_OF = _dt.datetime(2018, 9, 4, 14, 0, 0)

# Save point that holds the live version of an application detail.
LIVE_SAVE_POINT = 0

# Loan types: 1 consumer ("DLC"), 2 small business ("SBLC").
CONSUMER = 1
SMALL_BUSINESS = 2

# Work queues watched by the queue status report.
MONITORED_QUEUES = (-3, -4, -10, -31, -14, -152, -206, -147)

# Products counted as real-estate secured, per loan type.
RE_SECURED_PRODUCTS = {
    CONSUMER: (138, 139, 140, 141, 168, 170, 172),
    SMALL_BUSINESS: (112, 113, 115, 122),
}

# Status code types in the code list.
WORKFLOW_STATUS_TYPE = 1
DECISION_STATUS_TYPE = 2

# Decision names left out of daily intake (compared exactly).
EXCLUDED_INTAKE_DECISIONS = ("Cancelled", "Withdrawn")

# Calendar window: two years from January 1 of the year of (as_of - 2 months).
CALENDAR_LOOKBACK_MONTHS = 2
CALENDAR_YEARS = 2

# Hours subtracted from the clock for the displayed report time.
DISPLAY_OFFSET_HOURS = -4

# Ownership review scope.
REVIEW_SINCE = _dt.datetime(2018, 4, 1, 0, 0, 0)
REVIEW_QUEUE = -228
REVIEW_MIN_AMOUNT = "100000"

# Party types.
APPLICANT_PARTY_TYPE = 1
SERVICING_OFFICER_PARTY_TYPE = 20
STAFF_PARTY_TYPES = (20, 21)

# Document kind of the amendment.
AMENDMENT_DOCUMENT = -79

# Custom field ids read by the reports.
FIELD_PROCESSOR = -38
FIELD_BENEFICIAL_OWNERSHIP = -1030
FIELD_PAYNET = -798
FIELD_BDO = -11
FIELD_LOAN_OFFICER = -15
FIELDS_HELOC_REPAYMENT = (-977, -890)

# Stipulations reviewed, and the status name that means still open.
REVIEWED_STIPULATIONS = (54, 103)
OPEN_STIPULATION_STATUS = "Open"

# Decisions that are reported 45 days earlier than they were recorded.
BACKDATED_DECISIONS = ("Aprvd. Rejected by Applicant", "Counteroffer Rejected by Applicant")
BACKDATE_DAYS = 45

# Lock-option HELOC products and the cut-over after which a missing repayment
# type means interest only.
LOCK_OPTION_HELOC_NAMES = ("Lock Option HELOC", "Lock Option HELOC 17")
HELOC_CUTOVER = _dt.datetime(2017, 8, 23, 0, 0, 0)


@dataclass(frozen=True)
class QueueStatusConfig:
    """Parameters of the queue status report."""

    queues: tuple[int, ...] = MONITORED_QUEUES
    re_secured: dict = field(default_factory=lambda: dict(RE_SECURED_PRODUCTS))
    excluded_decisions: tuple[str, ...] = EXCLUDED_INTAKE_DECISIONS
    lookback_months: int = CALENDAR_LOOKBACK_MONTHS
    years: int = CALENDAR_YEARS
    display_offset_hours: int = DISPLAY_OFFSET_HOURS


@dataclass(frozen=True)
class OwnershipReviewConfig:
    """Parameters of the beneficial-ownership review list."""

    since: _dt.datetime = REVIEW_SINCE
    review_queue: int = REVIEW_QUEUE
    min_amount: str = REVIEW_MIN_AMOUNT
    loan_type: int = SMALL_BUSINESS
