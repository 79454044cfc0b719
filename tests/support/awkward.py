"""Generate a small synthetic bank dataset made up mostly of boundary and invalid values.

Values are drawn from short lists, so ties, zero totals and empty groups are common. The data is
skewed: a third of all fact rows belong to one customer. All names and malformed lines are synthetic.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from random import Random

from tellermart import defaults, policy
from tellermart.sources import schemas
from tellermart.sources.schemas import Table
from tests.support import rows

TEXTS = (
    "Ada",
    "",
    " ",
    "NULL",
    'O"Neil, Jr.',
    "two\nlines",
    "back\\",
    "Ωμέγα 😀",
    " pad ",
    None,
)
DAYS = (
    "2022-12-31",
    "2023-01-01",
    "2024-02-29",
    "2024-11-30",
    "2024-12-31",
    "2025-01-01",
    "2025-02-28",
    "2025-03-30",
    "2025-03-31",
    "2025-09-30",
    "2025-10-01",
    "2025-12-30",
    "2025-12-31",
    "2026-01-01",
    "2026-01-02",
    "2026-03-01",
    "2026-03-02",
    "2026-03-31",
    "2026-04-01",
    "2027-01-01",
)
MONTHS = ("2025-02", "2025-03", "2025-08", "2025-09", "2025-10", "2026-03", "2026-04")
UTILIZATIONS = ("-0.0001", "0", "0.0001", "0.7", "0.7001", "0.8", "0.8001", "1", "1.25")
LINE_CORRUPTIONS: tuple[Callable[[str], str], ...] = (
    lambda line: "",
    lambda line: line[:25],
    lambda line: line + ",extra",
    lambda line: '"' + line,
    lambda line: line.replace("Deposit", 'De"posit'),
    lambda line: line.replace("Deposit", '"Desk ""B"", west"'),
    lambda line: ",".join(f'"{field}"' for field in line.split(",")),
)


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate edge-case rows for all ten tables."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def tables(self) -> dict[Table, list[dict]]:
        customer_ids = [defaults.PROFILE_CUSTOMER, *_ids("C", 60)]
        branch_months = [
            (branch, month) for branch in _ids("B", 16) for month in MONTHS
        ]
        return {
            schemas.CUSTOMERS: self.loads(self.customer, customer_ids),
            schemas.BRANCHES: [self.branch(key) for key in _ids("B", 18)[2:]],
            schemas.TRANSACTIONS: self.loads(self.transaction, _ids("T", 700)),
            schemas.LOANS: self.loads(self.loan, _ids("L", 120)),
            schemas.CARDS: self.loads(self.card, _ids("K", 120)),
            schemas.PERFORMANCE: [
                self.branch_month(perf_id, *key)
                for perf_id, key in enumerate(self.random.sample(branch_months, 50))
            ],
            schemas.FLAGS: [
                self.flag(key) for key in [*_ids("F", 120), "FC0000000000007"]
            ],
            schemas.EXTRACT_LINES: self.extract_lines(),
            schemas.LOAN_UPDATES: self.updates(self.loan, _ids("L", 130)[60:]),
            schemas.CUSTOMER_UPDATES: self.updates(self.customer, _ids("C", 70)[30:]),
        }

    def pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def owner(self) -> str:
        return self.pick(
            defaults.PROFILE_CUSTOMER, *self.random.sample(_ids("C", 64), 2)
        )

    def load_times(self, count: int) -> list[datetime]:
        days = self.random.sample([0, 1, 30, 31, 58, 59, 60, 61], count)
        return [
            datetime(2026, 1, 1) + timedelta(day, microseconds=self.pick(0, 1))
            for day in days
        ]

    def loads(self, row_factory: Callable[[str], dict], keys: list[str]) -> list[dict]:
        """Generate one to three versions per key with distinct load times, plus exact duplicates."""
        loaded_rows = [
            row_factory(key) | {"created_at": load_time}
            for key in keys
            for load_time in self.load_times(self.pick(1, 1, 1, 2, 3))
        ]
        return self.with_copies(loaded_rows)

    def updates(
        self, row_factory: Callable[[str], dict], keys: list[str]
    ) -> list[dict]:
        """Generate on-time updates, late-arriving updates and corrections at week boundaries."""
        event_times = [
            datetime(2026, 3, 29),
            datetime(2026, 4, 5, 23, 59, 59),
            datetime(2026, 4, 6),
        ]
        event_times += [
            datetime(2026, 4, 6, 9),
            datetime(2026, 6, 28),
            datetime(2026, 6, 29),
        ]
        arrival_times = [
            defaults.REFRESH_TIME + timedelta(days) for days in (-9, -1, 0, 30, 70)
        ]
        update_rows = [
            row_factory(key)
            | {"updated_at": self.pick(*event_times), "created_at": arrival_time}
            for key in keys
            for arrival_time in self.random.sample(arrival_times, self.pick(1, 2, 4))
        ]
        return self.with_copies(update_rows)

    def with_copies(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.random.sample(records, len(records) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def customer(self, key: str) -> dict:
        pick = self.pick
        segment = pick(*policy.SEGMENTS, "Mass Market", "affluent", "Unassigned")
        has_segment = segment != "Unassigned"
        return rows.customer(
            key,
            first_name=pick(*TEXTS),
            last_name=pick(*TEXTS),
            occupation=pick(*TEXTS, "Unknown"),
            age=pick(None, 17, 18, 35, 50, 64, 100, 101),
            state=pick("TX", "FL", "OH", "tx"),
            region=pick("South", "South", "Southeast", "Overseas"),
            annual_income=(
                pick(None, 0, 25_000, "33333.33", "48000.01", 200_000)
                if has_segment
                else None
            ),
            credit_score=(
                pick(None, 299, 300, 640, 701, 755, 850, 851) if has_segment else None
            ),
            customer_segment=segment,
            risk_tier=pick(0, 1, 2, 3, 3, 4, 4, 5, 6),
            account_open_date=pick(
                "2025-10-01", "2025-10-03", "2025-10-14", "2025-12-30", *DAYS
            ),
            is_digital_customer=pick(0, 1),
            num_products=pick(1, 2, 5),
            is_active=pick(0, 1, 1, 1, 1, 1, 2),
        )

    def branch(self, key: str) -> dict:
        return rows.branch(
            key,
            branch_name=self.pick(*TEXTS[:-1]),
            region=self.pick("South", "Southeast", "West"),
            branch_type=self.pick("Full Service", "In-Store", "Kiosk"),
            num_employees=self.pick(0, 7),
            is_active=self.pick(0, 1, 1, 1),
        )

    def transaction(self, key: str) -> dict:
        pick = self.pick
        return rows.transaction(
            key,
            customer_id=self.owner(),
            branch_id=pick(None, None, *_ids("B", 6)),
            transaction_date=pick(*DAYS),
            transaction_type=pick(*policy.TRANSACTION_TYPES, "Deposit", "DEPOSIT"),
            channel=pick(*policy.CHANNELS, None, "", "ATM "),
            amount=pick(-250, 0, "0.01", 250, 250, "1234.56", 500_000, "500000.01"),
            status=pick("Completed", "Completed", "Completed", "Pending", "completed"),
            is_fraud_flag=pick(*[0] * 15, 1, 2),
            currency=pick("USD", "USD", "usd"),
        )

    def loan(self, key: str) -> dict:
        pick = self.pick
        loan_type = pick(
            "Auto Loan", "Auto Loan", "Mortgage", "Student Loan", "Bridge Loan"
        )
        return rows.loan(
            key,
            customer_id=self.owner(),
            loan_type=loan_type,
            origination_date=pick(*DAYS),
            loan_amount=pick(-5, 0, 9_000),
            outstanding_balance=pick(-18, 0, 0, 18, 25, 982, "4999.99", 5_000_000),
            interest_rate=(
                None
                if loan_type == "Bridge Loan"
                else pick(None, "0.0501", "0.0502", "0.2")
            ),
            term_months=pick(None, 0, 60),
            loan_status=pick(*policy.LOAN_STATUSES, "Current", "paid off"),
            days_past_due=pick(-1, 0, 0, 0, 1, 14, 15, 29, 30, 59, 60, 89, 90),
            is_npl=pick(0, 0, 0, 1),
            branch_originated=pick(None, *_ids("B", 18)),
        )

    def card(self, key: str) -> dict:
        pick = self.pick
        return rows.card(
            key,
            customer_id=self.owner(),
            card_type=pick("Standard", "Secured", "Gold"),
            credit_limit=pick(0, 1_000, 3_000, 20_000),
            current_balance=pick(-1, 0, 1, 800, 1_000),
            utilization_rate=pick(None, *UTILIZATIONS),
            open_date=pick(*DAYS),
            payment_status=pick(*policy.CARD_STATUSES, "Current", "closed"),
            is_active=pick(0, 1, 1, 1),
        )

    def branch_month(self, key: int, branch_id: str, month: str) -> dict:
        pick = self.pick
        return rows.branch_month(
            key,
            branch_id=branch_id,
            report_month=month,
            actual_deposits=pick(0, 900, 1_000, 1_050, "1050.01"),
            deposit_target=pick(0, 1_000, 1_000, 1_000),
            deposit_attainment=pick("0.9", "0.9", 1, "1.1"),
            operating_expenses=pick(0, "18.56", "18.57"),
            num_employees=pick(0, 3, 10),
            revenue_per_employee=pick(None, "3.20"),
            csat_score=pick(None, None, "3.0", "3.8", "4.3"),
            sla_adherence_rate=pick(None, "0.92", "0.9199"),
            region=pick("South", "South", "South", "West"),
        )

    def flag(self, key: str) -> dict:
        pick = self.pick
        return rows.flag(
            key,
            transaction_id=pick("T1", "T9999", *self.random.sample(_ids("T", 700), 8)),
            customer_id=self.owner(),
            flag_date=date.fromisoformat(pick(*DAYS)) + timedelta(pick(0, 0, 5, 6)),
            flag_category=pick("Structuring", "Identity Theft", "Other"),
            investigation_status=pick(
                *policy.INVESTIGATION_STATUSES, "confirmed fraud"
            ),
            loss_amount=pick(-40, 0, 40, 40, "99.99"),
            detection_method=pick("ML Model", "Rules Engine", "Hunch"),
            created_at=self.load_times(1)[0],
        )

    def extract_lines(self) -> list[dict]:
        arrival_times = {
            "b.csv": "2026-04-02 04:00",
            "a.csv": "2026-04-02 04:00",
            "B.csv": "2026-04-24 05:59:59",
            "0.csv": "2026-04-24 06:00",
        }
        lines = rows.make_extract_lines("header-only.csv", "2026-04-03 04:00", [])
        for file_name, received_at in arrival_times.items():
            lines += rows.make_extract_lines(
                file_name, received_at, [self.line() for _ in range(60)]
            )
        return lines

    def line(self) -> str:
        def maybe_edge_case(default: object, *edge_cases: object) -> object:
            return self.pick(*edge_cases) if self.random.random() < 0.12 else default

        line = rows.make_csv_line(
            maybe_edge_case(self.pick(*_ids("N", 80)), "T1", ""),
            customer_id=maybe_edge_case(self.owner(), "", "C65"),
            branch_id=maybe_edge_case(self.pick("", "B5"), "B1"),
            transaction_date=maybe_edge_case(
                "2026-04-01", "2026-4-1", "2026-02-30", "0000-01-01", ""
            ),
            amount=maybe_edge_case(
                "12.5", "0", "-3", "1.234", " 1", "1e3", "1.", "٣", "9" * 16, "9" * 17
            ),
            status=maybe_edge_case("Completed", "", "Failed", "completed"),
            is_fraud_flag=maybe_edge_case(0, "", 1, 2, "01"),
            currency=maybe_edge_case("USD", "", "EUR"),
        )
        return maybe_edge_case(str, *LINE_CORRUPTIONS)(line)


def _ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(1, count + 1)]
