"""Allowed values and default thresholds of the retail data-quality rules."""

from __future__ import annotations

# Country codes a staged customer may have, matched exactly (case and spaces matter).
COUNTRIES = ("US", "CA", "MX", "BR", "UK", "DE", "FR", "JP", "AU")

# Order statuses: the five live ones, then the two that take an order out of staging.
LIVE_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "COMPLETED")
DROPPED_STATUSES = ("CANCELLED", "RETURNED")
STATUSES = LIVE_STATUSES + DROPPED_STATUSES

COMPLETED = "COMPLETED"

# Customer segments by days since the last order: Active within 30, At Risk within 90.
ACTIVE_DAYS = 30
AT_RISK_DAYS = 90
SEGMENTS = ("Active", "At Risk", "Inactive")

# Bronze tables older than this many whole hours at run time are stale.
FRESHNESS_HOURS = 24

# Bronze rows loaded more than this many days before the run date are archived.
RETENTION_DAYS = 90

# Value bounds of current orders: amount within 0.01 to 100000, discount rate within 0 to 1.
MIN_ORDER_AMOUNT = "0.01"
MAX_ORDER_AMOUNT = "100000"
MIN_DISCOUNT_RATE = "0"
MAX_DISCOUNT_RATE = "1"

# Rule grading: 0 failures pass, 1 to 10 warn, more than 10 is an error.
WARN_AFTER = 0
ERROR_AFTER = 10
# The bronze order amount rule errors only above 1000 failures.
BRONZE_AMOUNT_ERROR_AFTER = 1000
