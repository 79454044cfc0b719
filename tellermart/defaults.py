"""Default parameter values for the named queries.

The library never reads the system clock, so query results don't depend on when they are run.
"""

from datetime import date, datetime

AS_OF = date(2026, 3, 31)
CLEANING_TIME = datetime(2026, 4, 1, 6)
REFRESH_TIME = datetime(2026, 4, 24, 6)
LOAD_CUTOFFS = (datetime(2026, 2, 1), datetime(2026, 3, 1))

BRANCH_REPORT_START = "2025-10"
BRANCH_REPORT_END = "2026-03"
FRAUD_REPORT_START = date(2025, 1, 1)
FIRST_WEEK_END = date(2026, 4, 5)
TREND_WEEKS = 13
PROFILE_CUSTOMER = "CU0000000001"
OPERATIONS_REGIONS = ("South", "Southeast")
DRILL_REGIONS = ("Southeast",)
DRILL_RISK_TIERS = (3, 4, 5)
SCHEDULE_START = date(2026, 1, 1)
CAMPAIGN_START = date(2025, 4, 1)

LOAN_TEST_FROM = date(2025, 1, 1)
FRAUD_SCORE_FROM = date(2025, 10, 1)
SEED = 42
FEED_BATCHES = 3
