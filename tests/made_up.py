"""Synthetic input data for the tests, including the corrupted messages."""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = 1_704_067_200_000
HOUR_MS = 3_600_000

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_ID_TYPE = pa.int64()
_ORDER_FIELDS = {
    "order_id": _ID_TYPE,
    "customer_id": _ID_TYPE,
    "amount": pa.decimal128(10, 2),
    "order_date": _TIMESTAMP_TYPE,
}
_CUSTOMER_FIELDS = {
    "customer_id": _ID_TYPE,
    "customer_name": pa.string(),
    "join_date": _TIMESTAMP_TYPE,
}
_CDC_EVENT_FIELDS = {
    "_cdc_op": pa.string(),
    "_cdc_ts_ms": _ID_TYPE,
    "_ingested_at": _TIMESTAMP_TYPE,
    "_seq": _ID_TYPE,
    "_batch_id": _ID_TYPE,
}
_MESSAGE_FIELDS = {
    "msg_offset": _ID_TYPE,
    "msg_partition": pa.int32(),
    "topic": pa.string(),
    "msg_time": _TIMESTAMP_TYPE,
    "msg_key": pa.binary(),
    "msg_value": pa.binary(),
}
_MARKER_FIELDS = {"is_first": pa.bool_(), "is_last": pa.bool_()}
_UPDATED_AT_FIELD = {"updated_at": _TIMESTAMP_TYPE}
_ROW_IMAGE_TYPE = pa.struct(_ORDER_FIELDS | _CUSTOMER_FIELDS | _UPDATED_AT_FIELD)
_ENVELOPE_FIELDS = {"log_pos": _ID_TYPE} | dict.fromkeys(
    ["db_name", "src_table", "op"], pa.string()
)
ARROW_SCHEMAS = {
    "order_log": _ORDER_FIELDS | {"_cdc_deleted": pa.bool_()} | _CDC_EVENT_FIELDS,
    "order_corrections": _ORDER_FIELDS
    | {"_cdc_deleted": pa.bool_()}
    | _CDC_EVENT_FIELDS,
    "customer_log": _CUSTOMER_FIELDS | _CDC_EVENT_FIELDS,
    "order_messages": _MESSAGE_FIELDS,
    "customer_messages": _MESSAGE_FIELDS,
    "customer_snapshots": _MESSAGE_FIELDS | {"snapshot_ms": _ID_TYPE} | _MARKER_FIELDS,
    "binlog_changes": _ENVELOPE_FIELDS
    | {"ts_ms": _ID_TYPE, "row_before": _ROW_IMAGE_TYPE, "row_after": _ROW_IMAGE_TYPE},
    "source_orders": _ORDER_FIELDS | _UPDATED_AT_FIELD,
    "backup_orders": _ORDER_FIELDS | _UPDATED_AT_FIELD,
    "source_customers": _CUSTOMER_FIELDS | _UPDATED_AT_FIELD,
    "employees": {"emp_id": _ID_TYPE, "emp_name": pa.string(), "dept": pa.string()},
}

CUSTOMER_NAMES = [
    *(None, "", " ", "NULL", "Ann", "ann", " Ann ", "#1", "Zoë", "Zoë", "山田 🙂"),
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "tab\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\n",
    ),
]
_OPERATIONS = ["c", "c", "c", "u", "u", "u", "u", "d", "d", "r", "D", " u", "", None]
_AMOUNTS = ["0.00", "-0.50", "0.01", "10.00", "10.01", "10.02", "33.33", "99999999.99"]
_ORDER_IDS = [-17, -1, 0, *range(2, 50), 2**24, 2**32 + 5, 2**62]


def write_table(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name])), path
    )


def write_dataset(data_dir, tables):
    """Write every input table to `data_dir`. Tables missing from `tables` are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def generate_edge_case_tables(seed=1):
    """Generate small tables with frequent ties, nulls, duplicates and boundary values.

    Order 1 and customer 1 are hot keys, each accounting for about a third of the rows.
    """
    generator = _RandomRowGenerator(seed)
    backup_orders = [
        generator.source_order(key) for key in generator.sample(_ORDER_IDS, 40)
    ]
    changed_orders = [
        generator.source_order(key) for key in generator.sample(_ORDER_IDS, 20)
    ]
    return {
        "order_log": generator.log(
            lambda: generator.order() | {"_cdc_deleted": generator.maybe(True)}, 360
        ),
        "customer_log": generator.log(generator.customer, 150),
        "order_messages": generator.topic("order_id", generator.order, 240),
        "customer_messages": generator.topic("customer_id", generator.customer, 120),
        "binlog_changes": [generator.envelope(index * 7_001) for index in range(300)],
        "backup_orders": backup_orders,
        "source_orders": list(
            {
                row["order_id"]: row for row in backup_orders[8:] + changed_orders
            }.values()
        ),
        "source_customers": [
            generator.customer()
            | {"customer_id": key, "updated_at": generator.maybe(generator.instant())}
            for key in range(3, 36)
        ],
        "employees": [
            {
                "emp_id": key,
                "dept": generator.choice(
                    ["offices", "sales", "Sales", " sales", "", None]
                ),
            }
            for key in range(30)
        ],
        "order_corrections": [
            row | {"_seq": 10**6 + index, "_batch_id": 1_000 + index % 2}
            for index, row in enumerate(generator.log(generator.order, 60))
        ],
    }


class _RandomRowGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def hot(self, other_keys):
        return 1 if self.random() < 1 / 3 else self.choice(other_keys)

    def event_ms(self):
        day = self.choice([-3, 0, 1, 2, 9, 13, 14, 20, 21, 27])
        offset_ms = self.choice(
            [-1, 0, 0, 1, HOUR_MS // 2, HOUR_MS, HOUR_MS + 1, 5 * HOUR_MS]
        )
        return START_MS + day * 24 * HOUR_MS + offset_ms

    def instant(self):
        sub_millisecond = timedelta(microseconds=self.choice([0, 0, 0, 999]))
        return (
            START + timedelta(milliseconds=self.event_ms() - START_MS) + sub_millisecond
        )

    def order(self):
        return {
            "order_id": self.hot(_ORDER_IDS),
            "customer_id": self.maybe(self.hot(range(2, 34))),
            "amount": self.maybe(Decimal(self.choice(_AMOUNTS))),
            "order_date": self.maybe(self.instant()),
        }

    def customer(self):
        return {
            "customer_id": self.hot(range(2, 30)),
            "customer_name": self.choice([*CUSTOMER_NAMES, *["Ann"] * 12]),
            "join_date": self.choice(
                [None, START, START, START - timedelta(microseconds=1)]
            ),
        }

    def source_order(self, order_id):
        non_null_fields = {
            "customer_id": self.hot([2, 3]),
            "amount": Decimal(self.choice(_AMOUNTS)),
        }
        updated_at = self.maybe(self.instant() + timedelta(days=7))
        return (
            self.order()
            | non_null_fields
            | {"order_id": order_id, "updated_at": updated_at}
        )

    def log(self, make_row, size):
        """Generate a CDC log. Batch n is ingested at START + 12n hours to hit each cutoff exactly."""
        rows = []
        for seq in self.sample(range(size), size):
            batch_id = self.choice([0, 1, 3, 4, 13, 14, 15, 28, 29, 30, 41, 42, 50])
            cdc_fields = {
                "_cdc_op": self.choice(_OPERATIONS),
                "_cdc_ts_ms": self.maybe(self.event_ms()),
            }
            is_redelivery = rows and self.random() < 0.15
            ingestion_fields = {
                "_ingested_at": START + timedelta(hours=12 * batch_id),
                "_batch_id": batch_id,
            }
            payload = self.choice(rows) if is_redelivery else make_row() | cdc_fields
            rows.append(payload | ingestion_fields | {"_seq": seq})
        return rows + self.choices(rows, k=20) + [rows[0]] * 20

    def topic(self, key_column, make_row, size):
        rows, offsets = [], [0, 16_380, 2**40]
        for _ in range(size):
            partition, row = self.randrange(3), make_row()
            offsets[partition] += self.choice([1, 1, 1, 1, 2, 40_000])
            rows.append(
                {
                    "msg_offset": offsets[partition],
                    "msg_partition": partition,
                    "topic": "made-up",
                    "msg_time": self.instant() + timedelta(days=18),
                    "msg_key": self.maybe(
                        json.dumps({key_column: row[key_column]}).encode()
                    ),
                    "msg_value": self.maybe(self.message_value(key_column, row)),
                }
            )
        return rows

    def message_value(self, key_column, row):
        fields = {name: _to_json_value(value) for name, value in row.items()} | {
            "__op": self.choice(_OPERATIONS),
            "__ts_ms": self.maybe(self.event_ms()),
            "__deleted": self.choice(["true", "false", "TRUE", None]),
        }
        edge_case_overrides = [
            *({key_column: bad} for bad in ("7", 7.5, 7.0, None, 2**64, True, [7])),
            *(
                {"amount": bad}
                for bad in ("1.005", "-1.005", 2.5, 7, "n/a", "", "123456789.00")
            ),
            *({"discount": bad} for bad in ("5.555", "1000.00", "10%", 3)),
            *({"order_date": bad, "join_date": bad} for bad in _EDGE_CASE_TIMESTAMPS),
            *(
                {"__ts_ms": "5"},
                {"note": {"a": ['"}', "\\"]}},
                {key_column.upper(): 3},
                {"odd name": 1},
            ),
        ]
        fields |= self.choice([*edge_case_overrides, *[{}] * 20])
        payload = json.dumps(fields, indent=self.choice([None, 1]))
        malformed_payloads = [
            b"",
            b"null",
            b"[1]",
            b"plain",
            b"{}",
            b"\xfe\xff",
            payload[:-1].encode(),
        ]
        return self.choice(
            [*malformed_payloads, payload.encode() + b" x", *[payload.encode()] * 60]
        )

    def envelope(self, log_pos):
        def make_row_image():
            return self.maybe(
                self.customer() | self.order() | {"updated_at": self.maybe(START)}
            )

        before_image = make_row_image()
        return {
            "log_pos": log_pos,
            "db_name": self.choice(["source_db"] * 8 + ["staging_db"]),
            "src_table": self.choice(
                ["orders"] * 5 + ["customers"] * 2 + ["orders_archive"]
            ),
            "op": self.choice("ccuuuuddrtD"),
            "ts_ms": 1_707_220_800_000 + self.choice([-5, -1, 0, 1]),
            "row_before": before_image,
            "row_after": self.choice(
                [
                    before_image,
                    make_row_image(),
                    {"order_id": 1},
                    {"amount": Decimal(1)},
                ]
            ),
        }


_EDGE_CASE_TIMESTAMPS = (
    *("2024-01-15T23:30:00-02:00", "2024-03-10T02:30:00", "2024-01-15T10:00:00.250Z"),
    *("2024-02-30T00:00:00Z", "2024", "unknown", ""),
)


def _to_json_value(value):
    if isinstance(value, datetime):
        return value.isoformat()
    return str(value) if isinstance(value, Decimal) else value
