"""Defaults shared across jobs."""

from datetime import date

# Default as-of date for reports. No model reads the system clock, so runs are
# reproducible.
REPORTING_DAY = date(2026, 6, 30)

# Earliest date included in full loads.
HISTORY_START = date(2024, 1, 1)

# Start date for timesheet checks and effort reconciliation.
ACCOUNTING_START = date(2025, 1, 1)

# Date of the first run when replaying period snapshots.
FIRST_SNAPSHOT_DAY = date(2026, 5, 20)
