"""Generate a small archive that covers the edge cases of every feed.

All names, addresses and malformed lines are synthetic. Values are sampled from small pools so that ties, boundary
values, nulls, empty IDs and duplicates are common. Keys are skewed: one ID accounts for about a third of each feed.
"""

import json
import random
from datetime import date, datetime, timedelta

from motorbook.sources.feeds import FEEDS
from tests.support import utc

DATE_STYLES = ("%Y-%m-%d", "%d-%m-%Y", "%m/%d/%Y", "%Y/%m/%d", "%d/%m/%Y", "%m-%d-%Y")
TIME_STYLES = (
    *["%Y-%m-%d %H:%M:%S"] * 4,
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%dT%H:%M:%S+02:00",
    "%Y-%m-%d %H:%M:%S.5",
    "%Y-%m-%d %H:%M:%S.000001",
    "%d-%m-%Y %H:%M:%S",
    "%d/%m/%Y %H:%M:%S",
    "%d-%m-%Y %H:%M",
    " %Y-%m-%d ",
)
BAD_DATES = (None, "", "n/a", "2024-2-3", "2023-02-29", "2024-01-05 ", "02-46-2024")
BAD_TIMES = (
    None,
    "",
    "no fix",
    "1704189600",
    "1970-01-01 00:00:00",
    "1969-12-31 23:50:00",
    "2036-02-07 06:28:16",
)
BAD_NUMBERS = (None, "", "0", "-0.0", "-25", "1,200.00", "$80.00", " 1e2 ")
NAMES = (
    None,
    "",
    " ",
    "Ana Vel",
    " ana vel",
    "ANA VEL",
    "Ana Vél",
    "Ana Vél",
    "\tAna Vel",
    "An Vel",
    "Bo",
    "B",
)
ADDRESSES = (
    None,
    "",
    " \t",
    "null",
    "[]",
    "{}",
    "somewhere",
    '{"street": "1 Elm',
    '{"Street": "1 Elm", "zip": 7}',
)
MALFORMED_LINES = (
    "",
    " \t",
    "404",
    "null",
    "[]",
    '[{"claim_id": "L1"}]',
    '{"claim_id": "L1"} junk',
    "{}{}",
    "{'a': 1}",
)
LANDING_TIMES = (
    "2023-12-31 23:59:59.999999",
    "2024-06-01",
    "2025-01-01",
    "2025-07-01",
    "2025-10-01",
    "2026-01-15",
)


def generate_edge_case_tables(
    seed: int, with_nan: bool = False
) -> dict[str, list[dict]]:
    """Generate records for `write_archive`. NaN values are opt-in because they propagate through sums."""
    generator = _RecordGenerator(seed, with_nan)
    factories = {
        "customers": (generator.customer, 160),
        "policies": (generator.policy, 200),
        "claims": (generator.claim, 160),
        "payouts": (generator.payout, 240),
        "telematics": (generator.reading, 1500),
    }
    tables = {}
    for feed_name, (make_record, count) in factories.items():
        records = [make_record() for _ in range(count)]
        tables[FEEDS[feed_name].archive_table] = records + generator.sample(
            records, count // 10
        )
    return tables | {"landing_lines": generator.lines(tables)}


class _RecordGenerator(random.Random):
    def __init__(self, seed: int, with_nan: bool):
        super().__init__(seed)
        self.bad_numbers = BAD_NUMBERS + (("NaN", "Infinity") if with_nan else ())

    def mostly(self, value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else value

    def key(self, prefix: str, cardinality: int) -> str | None:
        number = 0 if self.random() < 1 / 3 else self.randrange(cardinality)
        return self.mostly(
            f"{prefix}{number}",
            (None, "", f" {prefix}1", f"{prefix.lower()}2", f"{prefix}-unknown"),
        )

    def day(self) -> date:
        days_back = self.choice((0, 31, 61, 365, 400, 700)) + self.choice(
            (-30, -1, 0, 0, 1, 7, 8)
        )
        return date(2025, 12, 31) - timedelta(days_back)

    def date_text(self) -> str | None:
        return self.mostly(self.day().strftime(self.choice(DATE_STYLES)), BAD_DATES)

    def moment(self) -> datetime:
        return utc(self.day().isoformat()) + timedelta(
            minutes=self.choice((0, 0, 5, 10, 30, 60, 91, -1, -31))
        )

    def number(self, *values: float) -> str | None:
        return self.mostly(
            self.choice(("{}", "{:.2f}")).format(self.choice(values)), self.bad_numbers
        )

    def landed_at(self) -> datetime:
        return utc(self.choice(LANDING_TIMES)) + timedelta(
            self.choice((0, 0, 0, -30, -31, 60, 61))
        )

    def customer(self) -> dict:
        address = {
            "street": f" {self.randrange(90)} Elm",
            "city": "Oak",
            "state": self.choice(("QA", "QB", "", None)),
        }
        return {
            "customer_id": self.key("C", 60),
            "name": (
                self.choice(NAMES)
                if self.random() < 0.5
                else f"Kim Lo{self.randrange(40)}"
            ),
            "dob": self.mostly(
                self.choice(("1900-01-01", "02-03-1980", "1980/03/02", "1975-12-13")),
                BAD_DATES,
            ),
            "updated_at": self.mostly(
                self.moment().strftime(self.choice(TIME_STYLES)), BAD_TIMES
            ),
            "credit_score": self.mostly(
                str(self.choice((299, 300, 640, 850, 851))),
                (None, "700.9", "7e2", " 700 "),
            ),
            "occupation": self.choice(
                (None, "", " r&d ANALYST ", "café  owner", "engineer-lead")
            ),
            "address": self.mostly(
                json.dumps(address | {"zip": self.choice((7, "7", "8"))}), ADDRESSES
            ),
            "landed_at": self.landed_at(),
        }

    def policy(self) -> dict:
        return {
            "policy_id": self.key("P", 120),
            "customer_id": self.key("C", 60),
            "vehicle_id": self.key("V", 6),
            "policy_type": self.mostly(
                self.choice(("liability", "Liability", "classic")),
                (None, "", "classic "),
            ),
            "start_date": self.date_text(),
            "end_date": self.mostly(self.date_text(), (None, "9999-12-31")),
            "premium_amount": self.number(120, 499.99, 500, 800, 1150, 2000),
            "coverage_limit": self.number(120, 240, 5000),
            "landed_at": self.landed_at(),
        }

    def claim(self) -> dict:
        return {
            "claim_id": self.key("L", 100),
            "policy_id": self.key("P", 120),
            "incident_date": self.date_text(),
            "filed_date": self.date_text(),
            "claim_amount": self.number(50, 120, 120.5, 7000),
            "status": self.choice(
                (
                    "closed",
                    "Closed",
                    "CLOSED",
                    "closed ",
                    "open",
                    "reopened",
                    "denied",
                    None,
                )
            ),
            "claim_type": self.choice(("glass", "Glass", "theft", "theft ", None)),
            "landed_at": self.landed_at(),
        }

    def payout(self) -> dict:
        return {
            "claim_id": self.key("L", 100),
            "payment_date": self.date_text(),
            "amount_paid": self.number(120, 120, 60.25, -120),
            "payment_method": self.choice(("check", "Wire", None)),
            "landed_at": self.landed_at(),
        }

    def reading(self) -> dict:
        event_time = self.moment()
        return {
            "policy_id": self.key("P", 120),
            "timestamp": self.mostly(
                event_time.strftime(self.choice(TIME_STYLES)), BAD_TIMES
            ),
            "speed": self.number(0, 30, 80, 80.1),
            "mileage": self.number(100, 101, 113.5, 150, 200),
            "hard_braking_event": self.mostly(
                self.choice(("true", " Y ", "0", "no", "F")), (None, "on", "")
            ),
            "landed_at": event_time
            + timedelta(hours=self.choice((0, 1, 1, 24, 24.001, -1, 900))),
        }

    def line(self, record: dict) -> str:
        fields = {
            name: value
            for name, value in record.items()
            if name != "landed_at" and self.random() < 0.97
        }
        for name in ("extra", "Claim_ID", "a.b"):
            if self.random() < 0.1:
                fields[name] = self.choice(
                    (None, 1, 2.5, " x ", True, [1, "a b"], {"k": {"n": None}})
                )
        text = json.dumps(
            fields | {"count": self.randrange(3), "level": self.choice((1, 1.5))}
        )
        return (
            text
            if self.random() < 0.9
            else self.choice((*MALFORMED_LINES, text[:-1], text[: len(text) // 2]))
        )

    def lines(self, tables: dict[str, list[dict]]) -> list[dict]:
        files = []
        for folder in (*FEEDS, "Claims"):
            records = tables[FEEDS[folder.lower()].archive_table][:200]
            for part in range(3):
                texts = [self.line(record) for record in records[part::3]]
                files.append((folder, f"{folder}-{part}", texts))
            files += [
                (folder, f"{folder}-again", texts),
                (folder, f"{folder}-reversed", texts[::-1]),
            ]
        files.append(("claims", "claims-blank", ["", " "]))
        rows = []
        for folder, file_name, texts in files:
            first_line_no, step, landed_at = (
                self.randrange(3),
                self.choice((1, 40_000)),
                self.landed_at(),
            )
            file_metadata = {
                "folder": folder,
                "file_name": file_name,
                "landed_at": landed_at,
            }
            rows += [
                file_metadata
                | {"line_no": first_line_no + step * index, "line_text": text}
                for index, text in enumerate(texts)
            ]
        return rows
