"""Default dates for the queries that run against a data directory. No query reads the system clock."""

from datetime import date, datetime

RUN_TIME = datetime(2026, 1, 1)
FIRST_REPORTED_DAY = date(2024, 1, 1)
LAST_REPORTED_DAY = date(2025, 12, 31)
