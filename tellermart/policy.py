"""The bank's reference values and thresholds, used for report filters and targets."""

from datetime import date
from decimal import Decimal

# Allowed values from the data dictionary.
SEGMENTS = ("Mass Market", "Emerging Affluent", "Affluent", "High Net Worth")
BRANCH_TYPES = ("Full Service", "Drive-Through", "In-Store", "Corporate")
TRANSACTION_TYPES = (
    "Deposit",
    "Withdrawal",
    "Transfer",
    "Bill Payment",
    "POS Purchase",
    "ATM Withdrawal",
    "Wire Transfer",
    "Direct Deposit",
)
CHANNELS = (
    "Branch",
    "ATM",
    "Mobile App",
    "Online Banking",
    "Telephone",
    "Unknown Channel",
)
TRANSACTION_STATUSES = ("Completed", "Pending", "Reversed", "Failed")
CURRENCIES = ("USD",)
LOAN_TYPES = (
    "Personal Loan",
    "Auto Loan",
    "Mortgage",
    "Home Equity Loan",
    "Student Loan",
    "Small Business Loan",
)
LOAN_STATUSES = (
    "Current",
    "30-59 DPD",
    "60-89 DPD",
    "90+ DPD",
    "Default",
    "Paid Off",
    "Written Off",
)
CARD_TYPES = ("Standard", "Rewards", "Platinum", "Business", "Secured")
CARD_STATUSES = ("Current", "30 DPD", "60 DPD", "90+ DPD", "Charge-Off", "Closed")
FLAG_CATEGORIES = (
    "Account Takeover",
    "Card Not Present",
    "Identity Theft",
    "Synthetic Identity",
    "Transaction Velocity",
    "Unusual Geography",
    "Money Laundering Suspicion",
    "Structuring",
)
DETECTION_METHODS = ("Rules Engine", "ML Model", "Manual Review", "Customer Report")
INVESTIGATION_STATUSES = (
    "Under Review",
    "Confirmed Fraud",
    "False Positive",
    "Pending",
)

# The states that make up each sales region.
REGION_STATES = {
    "South": ("TX", "TN"),
    "West": ("CA", "AZ"),
    "Southeast": ("FL", "GA", "NC"),
    "Northeast": ("NY", "VA", "PA"),
    "Midwest": ("OH", "IL"),
}

# Value groups used by business rules.
DEPOSIT_TYPES = ("Deposit", "Direct Deposit")
WITHDRAWAL_TYPES = ("Withdrawal", "ATM Withdrawal")
DIGITAL_CHANNELS = ("Mobile App", "Online Banking")
BRANCH_CHANNELS = ("Branch", "ATM")
CLOSED_LOAN_STATUSES = ("Paid Off", "Written Off")
NON_PERFORMING_STATUSES = ("90+ DPD", "Default", "Written Off")
CLOSED_CARD_STATUSES = ("Charge-Off", "Closed")
DELINQUENT_CARD_STATUSES = ("30 DPD", "60 DPD", "90+ DPD", "Charge-Off")

# Placeholder labels for missing values, unmatched records and total rows.
UNKNOWN_OCCUPATION = "Unknown"
UNKNOWN_CHANNEL = "Unknown Channel"
BLANK = "(Blank)"
ALL = "All"

# Valid ranges (inclusive).
AGE_RANGE = (18, 100)
CREDIT_SCORE_RANGE = (300, 850)
RISK_TIER_RANGE = (1, 5)

# Thresholds for classifying individual records.
OUTLIER_AMOUNT = 500_000
DELINQUENT_DAYS = 30
EARLY_WARNING_DAYS = 15
HIGH_RISK_TIER = 4
HIGH_UTILIZATION = Decimal("0.80")
WATCHLIST_UTILIZATION = Decimal("0.70")

# Burst detection: minimum transaction count, window length and maximum account age.
BURST_TRANSACTIONS = 5
BURST_DAYS = 3
NEW_ACCOUNT_DAYS = 90

# Number of days a fraud flag counts as recent, including the flag date.
RECENT_FLAG_DAYS = 30

# Revenue is not booked per branch; it is estimated as this share of deposits.
DEPOSIT_MARGIN = Decimal("0.032")

# Targets and limits of the KPI framework.
NET_INTEREST_MARGIN_TARGET = Decimal("0.032")
LOAN_TO_DEPOSIT_RANGE = (Decimal("0.70"), Decimal("0.80"))
COST_TO_INCOME_LIMIT = Decimal("0.58")
NPL_LIMIT = Decimal("0.018")
NPL_TOLERANCE = Decimal("0.025")
REGIONAL_NPL_LIMIT = 5_000_000
DELINQUENCY_LIMIT = Decimal("0.025")
FRAUD_RATE_LIMIT = Decimal("0.0008")
NON_CONFIRMED_LIMIT = Decimal("0.22")
DETECTION_DAYS_TARGET = 5
HIGH_RISK_LIMIT = Decimal("0.08")
CUSTOMER_DEFAULT_LIMIT = Decimal("0.01")
MONTHLY_CHURN_LIMIT = Decimal("0.015")
MONTHLY_ACQUISITION_TARGET = Decimal("0.02")
PRODUCTS_PER_CUSTOMER_TARGET = Decimal("2.5")
ATTAINMENT_TARGET = Decimal("1")
ATTAINMENT_ON_TRACK = (Decimal("0.90"), Decimal("1.05"))
DIGITAL_ADOPTION_TARGET = Decimal("0.65")
DIGITAL_CAMPAIGN_GOAL = Decimal("0.68")
SLA_TARGET = Decimal("0.92")
CSAT_TARGET = Decimal("4.0")
CSAT_EXCELLENT = Decimal("4.3")
CSAT_GOOD = Decimal("3.8")
CSAT_POOR = Decimal("3.0")

# Inclusive date range covered by the standard daily and monthly tables.
CALENDAR_SPAN = (date(2023, 1, 1), date(2026, 12, 31))
