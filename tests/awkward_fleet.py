"""Generate a small synthetic fleet whose logs cover the edge cases their types allow.

Values are sampled from short lists of boundary cases and malformed strings, and timestamps from a
coarse grid, so that ties, exact threshold values and duplicate keys are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from fleetsight import tables
from fleetsight.tables import Table

# Cutoff times at which query behavior changes, plus an hour skipped by daylight saving time.
_BOUNDARY_TIMES = [
    datetime(2025, 3, 1),
    datetime(2025, 3, 9),
    datetime(2025, 3, 9, 2),
    datetime(2025, 3, 9, 3),
    datetime(2025, 3, 10, 20),
    datetime(2025, 3, 16, 2),
    datetime(2025, 3, 17),
    datetime(2025, 4, 1),
]
_OFFSET_SECONDS = [0, 0, 0, 0, 1, 30, 59, 60, 61, 300, 600, 659, 900, 1200, 1800, 2400]
_MICROSECONDS = [0, 0, 0, 0, 0, 1, 499_999, 500_000, 999_999]
_ARRIVAL_LAG_SECONDS = [
    0,
    0,
    1,
    60,
    300,
    301,
    3600,
    3601,
    -3600,
    -3601,
    86_400,
    86_401,
    8 * 86_400,
]
_CHAIN_LENGTH = 30


def _to_decimals(*numbers: str) -> list[Decimal]:
    return [Decimal(number) for number in numbers]


# Maps each column to (typical values, edge cases). Edge cases are sampled with probability 1/8.
_COLUMN_VALUE_CHOICES = {
    "server_id": ([1, 2, 2, 2, 3], [4, 5, 77, 2**40]),
    "log_id": ([1, 1, 2], [3, 999, None]),
    "cost": (_to_decimals("0", "0.01", "12.34", "999.99"), [Decimal("-0.01"), None]),
    tables.TEMPERATURE: (
        _to_decimals("-50", "20", "30.50", "41", "79.99", "80", "84.99"),
        [*_to_decimals("85", "150", "150.01", "-50.01"), None],
    ),
    tables.DISK: ([0, 5, 1001, 699_999, 700_000, 899_999], [900_000, -1, None]),
    tables.MEMORY: (
        [0, 500, 501, 1000, 1_199_999, 1_200_000],
        [1_700_000, -1, 2**61, None],
    ),
    tables.CPU: (
        _to_decimals("0", "1.01", "15", "15.01", "59.99", "60", "84.99"),
        [
            *_to_decimals("85", "90", "90.01", "100", "100.01", "-999.99", "999.99"),
            None,
        ],
    ),
    "client_ip": (
        ["198.51.100.7", "198.51.100.7", "2001:db8::a", "2001:DB8::A"],
        ["", " 198.51.100.7", "é" * 45, "é" * 46, "192.0.2.1", "192.0.2.3", None],
    ),
    "http_method": (["GET", "get", "Post"], ["GET ", "", "A" * 10, "A" * 11, None]),
    "event_type_id": ([1, 2, 3], [99, None]),
    "end_point": (
        ["/login", "/LOGIN", "/admin", "/Café", "/café"],
        ["/login ", "", "/cafe", "😀" * 255, "😀" * 256, "！", None],
    ),
    "status_code": ([100, 200, 200, 299, 300, 399, 400, 500, 599], [99, 600, -1, None]),
    "security_level": (
        ["Suspicious", "BLOCKED", "blocked", "High", "hIGH", "Low"],
        ["Medium", " Blocked", "Severe", "", None],
    ),
    "developer_id": ([1, 2, 3], [None]),
    "process_id": ([10, 11], [None]),
    "message": (
        [
            "IOError 12",
            "ioerror  0x1F\nmore",
            "fine\nthen CRASHED",
            "job failed",
            "ok",
            " a1\tb ",
        ],
        ["", "\nexception", "érror", "é9x é", "x" * 500, "failure " + "y" * 493, None],
    ),
}
_NUMBER_STRINGS = [
    "7",
    " 7 ",
    "-0",
    "007",
    "+7",
    "7.0",
    "1e3",
    "",
    "\t7",
    "7\n",
    "٧",
    "32768",
    None,
]
_NUMBER_STRINGS += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "5"]
_TIMESTAMP_STRINGS = [
    "2025-03-09 02:30:00",
    " 2025-02-28 23:59:59.5 ",
    "2024-02-29 00:00:00.499999",
    "9998-12-31 23:59:59.9",
    "1000-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "0999-12-31 23:59:59",
    "9999-01-01 00:00:00",
    "2025-02-29 00:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 23:59:60",
    "2025-01-01 00:00:00.1234567",
    "2025-01-01 00:00:00.",
    "2025-01-01T00:00:00",
    "2025-01-01 00:00:00\n",
    "2025-1-1 0:0:0",
    "2025-01-01",
    "",
    None,
]
_SHARD_NAMES = [
    "srv_2_requests",
    "srv_002_requests",
    "SRV_2_requests",
    "srv_2_requests\n",
    "srv__",
]
_SHARD_NAMES += [f"srv_{'9' * digits}_requests" for digits in (18, 19)]


def generate_edge_case_fleet(seed: int) -> dict[Table, list[dict]]:
    """Generate records for every input table."""
    generator = _RandomRowGenerator(seed)
    logs = {table: generator.log(table) for table in tables.LOGS}
    logs[tables.APP_LOGS] += generator.call_chain() + generator.failing_hour()
    logs[tables.SECURITY_LOGS] += generator.campaign_chain()
    return {
        **logs,
        tables.SERVERS: [
            generator.server(server_id) for server_id in range(1, _CHAIN_LENGTH + 5)
        ],
        tables.EVENT_TYPES: [
            {"event_type_id": event_type_id, "event_name": name}
            for event_type_id, name in enumerate(["VIEW", "view", "(all)"], 1)
        ],
        tables.NEW_SERVERS: generator.with_repeats(
            [generator.application() for _ in range(60)]
        ),
        tables.SHARD_REQUESTS: generator.with_repeats(
            [generator.export() for _ in range(300)]
        ),
        tables.STORED_ALERTS: [generator.alert(3 * i) for i in range(60)],
        tables.STORED_ROLLUP: [
            {
                "server_id": server_id,
                "hour_bucket": hour,
                "request_count": 5,
                "error_count": 1,
            }
            for server_id in (2, 50)
            for hour in [datetime(2025, 1, 1), *_BOUNDARY_TIMES]
        ],
        tables.INCIDENTS: generator.with_repeats(
            [generator.incident() for _ in range(60)]
        ),
    }


class _RandomRowGenerator(random.Random):
    def time(self) -> datetime:
        offset = self.choice(_OFFSET_SECONDS) * self.choice([1, 1, -1])
        return self.choice(_BOUNDARY_TIMES) + timedelta(
            0, offset, self.choice(_MICROSECONDS)
        )

    def row(self) -> dict:
        return {
            name: self.choice(edge_cases if self.random() < 1 / 8 else typical_values)
            for name, (typical_values, edge_cases) in _COLUMN_VALUE_CHOICES.items()
        }

    def with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = (
            records + self.choices(records, k=len(records) // 8) + records[:1] * 7
        )
        self.shuffle(with_duplicates)
        return with_duplicates

    def log(self, table: Table) -> list[dict]:
        num_rows = 120 if table == tables.SESSIONS else 900
        records = []
        for _ in range(num_rows):
            time = self.time()
            shutdown_times = [
                None,
                time,
                self.time(),
                time + timedelta(0, self.choice(_OFFSET_SECONDS)),
            ]
            records.append(
                {
                    **self.row(),
                    table.row_id: self.choice([2**62, *range(-3, num_rows // 3)]),
                    table.time: None if self.random() < 0.03 else time,
                    "shutdown": self.choice(shutdown_times),
                    "received_at": time
                    + timedelta(seconds=self.choice(_ARRIVAL_LAG_SECONDS)),
                }
            )
        conflicting_records = [
            {**record, **self.row(), **{name: record[name] for name in table.key}}
            for record in records[: num_rows // 8]
        ]
        return self.with_repeats(records + conflicting_records)

    def server(self, server_id: int) -> dict:
        return {
            "server_id": server_id,
            "ip_address": (
                f"192.0.2.{server_id}" if server_id % 4 else f"FD00::{server_id}"
            ),
            "log_format": "json",
            "location": self.choice(["North", "north", "Süd, B", "(unknown)"]),
            "last_seen": self.choice([None, self.time(), datetime(2030, 1, 1)]),
        }

    def event(self, server_id: int, time: datetime, **overrides: object) -> dict:
        ids = dict.fromkeys(["app_log_id", "sec_log_id"], self.randrange(1000, 2000))
        timestamps = dict.fromkeys(
            ["app_timestamp", "sec_timestamp", "received_at"], time
        )
        return {**self.row(), "server_id": server_id, **ids, **timestamps, **overrides}

    def call_chain(self) -> list[dict]:
        """Generate requests in which each server calls the previous one, plus a few cycles."""
        calls = [(server_id + 1, server_id) for server_id in range(2, _CHAIN_LENGTH)]
        calls += [(2, 9), (12, 14), (8, 6), (31, 32), (32, 31), (3, 77)]
        return [
            self.event(
                callee, self.time(), client_ip=self.server(caller)["ip_address"].lower()
            )
            for caller, callee in calls
        ]

    def failing_hour(self) -> list[dict]:
        """Generate a baseline hour and, one week later, one with exactly triple its error rate."""
        baseline_hour = datetime(2025, 3, 2, 2)
        spike_hour = datetime(2025, 3, 9, 2)
        statuses_by_hour = {
            baseline_hour: [200] * 15 + [500] * 5,
            spike_hour: [200] * 2 + [500] * 6,
        }
        return [
            self.event(33, hour, status_code=status)
            for hour in statuses_by_hour
            for status in statuses_by_hour[hour]
        ]

    def campaign_chain(self) -> list[dict]:
        """Generate blocked login attempts in which each IP shares one active hour with the next."""
        blocked_attempt = {"security_level": "Blocked", "end_point": "/admin"}
        client_ips = [
            f"203.0.113.{octet}" for octet in self.sample(range(200), _CHAIN_LENGTH)
        ]
        return [
            self.event(
                6,
                datetime(2025, 3, 20) + timedelta(hours=hour),
                client_ip=client_ip,
                **blocked_attempt,
            )
            for i, client_ip in enumerate(client_ips)
            for hour in [i, i + 1] * 3
        ]

    def application(self) -> dict:
        ip_addresses = [
            f"{prefix}::{suffix}" for prefix in ("fd00", "FD00") for suffix in range(20)
        ]
        return {
            "server_id": self.choice([None, 1, *range(70, 90)]),
            "ip_address": self.choice([None, "x" * 46, *ip_addresses]),
            "log_format": self.choice(["json", "xml", "x" * 50] * 3 + ["x" * 51, None]),
            "location": self.choice(["North", "é" * 100] * 4 + ["é" * 101, None]),
            "received_at": self.choice(_BOUNDARY_TIMES[:2]),
        }

    def export(self) -> dict:
        numeric_columns = ("app_log_id", "log_id", "event_type_id", "status_code")
        return {
            **self.row(),
            **{name: self.choice(_NUMBER_STRINGS) for name in numeric_columns},
            "shard_name": self.choice(_SHARD_NAMES),
            "app_timestamp": self.choice(_TIMESTAMP_STRINGS),
        }

    def alert(self, alert_id: int) -> dict:
        return {
            **self.row(),
            "alert_id": alert_id,
            "alert_type": self.choice(["BRUTE_FORCE", "brute_force", "WATCHLIST"]),
            "detected_at": self.choice([None, self.time()]),
            "details": f"seen 2020-01-01 00:00:{self.time()} and 9{self.time()}",
        }

    def incident(self) -> dict:
        kind = self.choice(["brute_force", "spike", "crash"] * 3 + ["Crash"])
        return {**self.row(), "kind": kind, "incident_at": self.time()}
