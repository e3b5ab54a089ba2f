"""Generate a small extract of dirty, edge-case data. All names, addresses and malformed files are synthetic.

Values are sampled from short lists, so ties, duplicates and timestamps exactly on window boundaries are common.
Keys are skewed: one customer, product, order and session each account for about a third of the rows.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillmere import schemas

SCHEMAS = {
    "raw_orders": schemas.LANDED_ORDERS,
    "raw_customers": schemas.CUSTOMERS,
    "raw_products": schemas.PRODUCTS,
    "web_events": schemas.LANDED_EVENTS,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "product_updates": schemas.PRODUCT_UPDATES,
    "raw_files": schemas.UPLOADS,
}

CUSTOMER_IDS = [f"C{number}" for number in range(40)]
PRODUCT_IDS = [f"P{number}" for number in range(14)]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "Ünï 水",
    "🎁",
    "～",
]
EDGE_CASE_IDS = [None, "", "  ", "\t", "c1", "C1 ", "p1", "X9"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-1",
    "-0",
    "+02",
    " 3\t",
    "1.5",
    "2.0",
    "1.005",
    "-0.004",
    ".5",
    "5.",
    "1e2",
    "25E-1",
    "0e99",
    "1e-999999999",
    "1e999999999",
    "2147483647",
    "2147483648",
    "99999999.995",
    "two",
    "NaN",
    "Infinity",
    "0x1F",
    "$9.50",
    "9,50",
    "1d",
    "٣",
    "\x0b3",
    "+",
    ".",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2025",
    "2025-03",
    "2025-3-9",
    "1740000000",
    "2025-02-30T10:00:00Z",
    "31/04/2025 10:00:00",
    "2025-03-09T24:00:00Z",
    "2025-03-09T10:00:60Z",
    "2025-03-09T10:00Z",
    "2025-03-09T10:00:00+18:01",
    "2025-03-09T10:00:00+18:00",
    "2025-03-09T10:00:00+10:60",
    "2025-03-09T10:00:00 UTC",
    "2025-03-09t10:00:00z",
    "2025-03-09T10:00:00.9999999Z",
    "2025-03-09T10:00:00.Z",
    " 2025-03-09\n",
    "2025-03-09 02:30:00",
    "1969-12-31T23:59:59.5Z",
    "1582-10-10",
    "2037-11-01 01:30:00",
    "2025-04-05T13:30:00Z",
    "2025-04-06T13:30:00Z",
    "09/03/2025 02:30:00",
    "9/3/2025 02:30:00",
    "now",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31T23:59:59Z",
]
EDGE_CASE_FILE_NAMES = [
    "a",
    "b",
    "two words",
    "at 10:30",
    "50%25+",
    "ü[1]*",
    "_hidden",
    "_x=1",
    ".hidden",
    "A",
]
EDGE_CASE_PATHS = [
    "top.bin",
    "a.gz",
    "_x/.y/z",
    "clash",
    "clash/inner",
    "../out",
    "/abs",
    "a//b",
    "a/./b",
    "end/",
    "",
    "...",
]
FIRST_DAY = datetime(2025, 3, 2, tzinfo=UTC)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table. Omitted tables are empty and missing columns are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


class DirtyDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "raw_orders": self.with_repeats(
                [self.order() | self.arrival() for _ in range(900)]
            ),
            "raw_customers": self.with_repeats([self.customer() for _ in range(45)]),
            "raw_products": self.with_repeats([self.product() for _ in range(20)]),
            "web_events": self.with_repeats(
                [self.event() | self.arrival() for _ in range(900)]
            ),
            "customer_updates": [
                self.customer() | self.update(update_id) for update_id in range(150)
            ],
            "product_updates": [
                self.product() | self.update(update_id) for update_id in range(14)
            ],
            "raw_files": self.uploads(),
        }

    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.12
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def hot(self, ids: list[str]) -> str | None:
        return ids[1] if self.random() < 1 / 3 else self.mostly(ids, EDGE_CASE_IDS)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        duplicates = self.choices(rows, k=len(rows) // 10)
        return rows + duplicates + [row | self.arrival() for row in duplicates]

    def moment(self) -> datetime:
        day = self.choice([0, 6, 7, 8, 13, 14, 19, 20, 30, 37])
        minute = self.choice([0, 30, 60, 90, 23 * 60, 23 * 60 + 30])
        return FIRST_DAY + timedelta(
            days=day, minutes=minute, microseconds=self.choice([0, 0, 0, 0, 1, -1])
        )

    def time_text(self) -> str | None:
        timestamp = self.moment()
        formatted_timestamps = [
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.astimezone(timezone(timedelta(hours=10, minutes=30))).isoformat(),
            str(timestamp.replace(tzinfo=None)),
            timestamp.strftime("%d/%m/%Y %H:%M:%S"),
        ]
        return self.mostly(formatted_timestamps, EDGE_CASE_TIMESTAMPS)

    def arrival(self) -> dict:
        return {
            "folder_date": self.moment().date(),
            "source_file": "orders.csv",
            "landed_at": self.moment(),
        }

    def update(self, update_id: int) -> dict:
        changed_at = self.moment().replace(microsecond=0, minute=0)
        removed = self.random() < 0.25
        return {
            "update_id": update_id,
            "removed": removed,
            "changed_at": changed_at,
            "landed_at": self.moment(),
        }

    def order(self) -> dict:
        return {
            "order_id": self.hot([f"O{number}" for number in range(150)]),
            "order_timestamp": self.time_text(),
            "customer_id": self.hot(CUSTOMER_IDS),
            "product_id": self.hot(PRODUCT_IDS),
            "quantity": self.mostly(["1", "2", "1200"], EDGE_CASE_NUMBERS),
            "unit_price": self.mostly(["9.95", "20", "-3.33"], EDGE_CASE_NUMBERS),
            "currency": self.mostly(["AUD", "AUD", "NZD"], [None, "", "aud"]),
            "payment_method": self.mostly(["card", "wallet"], EDGE_CASE_STRINGS),
            "channel": self.mostly(["web", "store"], EDGE_CASE_STRINGS),
        }

    def customer(self) -> dict:
        emails = [
            template.format(n)
            for n in range(200)
            for template in ("a{}@shop.test", " A{}@Shop.test ")
        ]
        return {
            "customer_id": self.mostly(CUSTOMER_IDS, EDGE_CASE_IDS),
            "first_name": self.mostly(["Ana", "Bo"], EDGE_CASE_STRINGS, 0.5),
            "last_name": self.mostly(["Kest", "Orm"], EDGE_CASE_STRINGS, 0.5),
            "email": self.mostly(
                emails, [None, "", "n/a", "é@shop.test", "É@shop.test"]
            ),
            "country": self.mostly(["AU"], [None, "", "NZ"]),
            "state": self.mostly(["QLD", "VIC"], EDGE_CASE_STRINGS),
            "created_at": self.time_text(),
            "loyalty_tier": self.mostly(["gold"], [None, "Gold"]),
        }

    def product(self) -> dict:
        return {
            "product_id": self.mostly(PRODUCT_IDS, EDGE_CASE_IDS),
            "sku": self.mostly(["S1"], EDGE_CASE_STRINGS),
            "product_name": self.mostly(
                ["Slim Kettle", "Twin Rake"], EDGE_CASE_STRINGS, 0.4
            ),
            "category": self.mostly(
                ["Kitchen", "Café, Tea", "Garden"], EDGE_CASE_STRINGS, 0.3
            ),
            "unit_price": self.mostly(["12.50", "21"], EDGE_CASE_NUMBERS, 0.3),
            "currency": self.mostly(["AUD"], [None, "NZD"]),
            "active": self.mostly(
                ["true", " Y\t", "1"], [None, "", "FALSE", "n", "maybe"], 0.4
            ),
        }

    def event(self) -> dict:
        pages = [
            "/",
            "/cart",
            "/products/P1",
            "/products/P2?ref=1#top",
            "/products/P3#a?b",
        ]
        customer_id = self.hot(CUSTOMER_IDS)
        return {
            "event_id": self.mostly(
                [f"E{number}" for number in range(2000)], EDGE_CASE_IDS, 0.05
            ),
            "event_timestamp": self.time_text(),
            "customer_id": self.mostly([customer_id], [None, " "]),
            "session_id": self.mostly(
                [f"S-{customer_id}"] * 3 + [f"T-{customer_id}"], [None, "", " "]
            ),
            "event_type": self.mostly(
                ["page_view", "add_to_cart", "search"], [None, "", "PAGE_VIEW"]
            ),
            "page": self.mostly(
                pages,
                [None, "", "?q", "#", "/products/", "/products/a\nb", "/Products/P1"],
            ),
            "product_id": self.mostly([self.hot(PRODUCT_IDS)], [None], 0.3),
            "search_term": self.mostly(
                ["tea pot", "  TEA   Pot ", "CAFÉ", "café", "tea\tpot"],
                EDGE_CASE_STRINGS,
            ),
            "device": self.mostly(["mobile", "desktop"], [None, ""], 0.3),
            "utm_source": self.mostly(["email", "social", "direct"], [None, ""], 0.3),
        }

    def order_file(self, header: list[str]) -> bytes:
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n", "\r"])
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        buffer.write(
            self.choice(["", "\ufeff"]) + self.choice(["", line_end, "  " + line_end])
        )
        writer.writerow(header)
        for _ in range(self.choice([0, 12, 25])):
            fields = [
                " ".join((value or "").splitlines()) for value in self.order().values()
            ]
            writer.writerow(
                self.mostly(
                    [fields], [fields[:4], [*fields, ""], header, [""] * 9, []], 0.25
                )
            )
        return buffer.getvalue().removesuffix(self.choice(["", line_end])).encode()

    def event_file(self) -> bytes:
        edge_case_lines = [
            "",
            "  ",
            "null",
            "42",
            "[]",
            '[{"event_id":"in-array"}]',
            "{}",
            '{"event_id":"cu',
            '{"event_id":"a"} x',
            '{"event_id":"a"}{"event_id":"b"}',
            '{"event_id":"a"},{"event_id":"b"}',
            "{'event_id':'a'}",
            '{"event_id":"a",}',
            '{"page":NaN}',
            ' {"event_id":"first","event_id":7,"page":"x","page":null} ',
            '{"Event_id":"x","device":{"w": [1, true]},"page":"","utm_source":false,"session_id":1.5}',
            '{"\\u0070age":"\\u00e9\\n\\"","extra":{"k":1,"k":2},"":[],"end_of_line":"42"}',
        ]
        lines = [
            self.mostly([json.dumps(self.event())], edge_case_lines, 0.5)
            for _ in range(30)
        ]
        return (
            self.choice(["", "\ufeff"]) + self.choice(["\n", "\r\n", "\r"]).join(lines)
        ).encode()

    def uploads(self) -> list[dict]:
        columns = list(schemas.ORDER_FIELDS)
        edge_case_headers = [
            columns[::-1],
            [*columns, "coupon"],
            columns[:8],
            [*map(str.upper, columns)],
            [" order_id", *columns[1:]],
        ]
        partitions = [f"year=2025/month=03/day=0{day}" for day in (1, 2, 3)]
        edge_case_partitions = [
            "year=2025/month=02/day=30",
            "year=2025/month=3/day=1",
            "year=2025",
            f"{partitions[0]}/more",
            f"old/orders/{partitions[0]}",
            f"old/web_events/{partitions[0]}",
        ]
        files = []
        for name in [*"abcdefgh", *EDGE_CASE_FILE_NAMES] * 2:
            partition = self.mostly(partitions, edge_case_partitions, 0.25)
            files.append(
                (
                    f"orders/{partition}/{name}.csv",
                    self.order_file(self.mostly([columns], edge_case_headers, 0.3)),
                )
            )
            files.append((f"web_events/{partition}/{name}.jsonl", self.event_file()))
        files += [
            (f"orders/{partitions[0]}/copy {number}.csv", files[0][1])
            for number in range(3)
        ]
        files += [
            (f"orders/{partitions[1]}/{name}", b"")
            for name in ("empty.csv", "empty too.csv", "_done")
        ]
        files += [
            (f"orders/{partitions[1]}/blank.csv", b" \n\n"),
            (f"orders/{partitions[1]}/x.CSV", files[0][1]),
        ]
        files += [
            (path, bytes([255, 0, self.randrange(2)])) for path in EDGE_CASE_PATHS * 3
        ]
        return [
            {
                "upload_id": upload_id,
                "file_path": path,
                "uploaded_at": self.moment(),
                "file_bytes": content,
            }
            for upload_id, (path, content) in enumerate(files)
        ]
