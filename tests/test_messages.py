"""Tests for CDC message encoding and decoding. The corrupted messages are synthetic."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rowtide import CUSTOMERS, ORDERS
from rowtide.plans.audits import build_field_inventory, find_unpaired_tombstones
from rowtide.plans.bronze import (
    decode_messages,
    recover_rejected_events,
    with_reject_reason,
)
from rowtide.plans.capture import (
    build_snapshot_envelopes,
    unwrap_envelopes,
    with_json_key_value,
)
from tests.support import collect_multiset, make_messages_df, collect_dicts, table


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def decode_field_values(spark, field, column, cases):
    """Map each raw JSON value of an order's `field` to its decoded value in `column`."""
    messages_df = make_messages_df(
        spark, [f'{{"order_id":1,"{field}":{value}}}' for value in cases]
    )
    rows = collect_dicts(decode_messages(messages_df, ORDERS).orderBy("_seq"))
    return dict(zip(cases, (row[column] for row in rows), strict=True))


def test_amounts_are_rounded_half_up_or_null(spark):
    cases = {
        '"1.005"': Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        '"1.004"': Decimal("1.00"),
        "2.675": Decimal("2.68"),
        "7": Decimal("7.00"),
        "12345678.905": Decimal("12345678.91"),
        '"99999999.994"': Decimal("99999999.99"),
    } | dict.fromkeys(
        ['"99999999.995"', '"12,50"', '"n/a"', '"NaN"', '""', "null", "true", "[1]"]
    )
    assert decode_field_values(spark, "amount", "amount", cases) == cases


def test_timestamps_without_offset_default_to_utc(spark):
    cases = {
        '"2024-01-15T23:30:00Z"': utc_datetime(2024, 1, 15, 23, 30),
        '"2024-01-15T23:30:00-02:00"': utc_datetime(2024, 1, 16, 1, 30),
        '"2024-01-15T23:30+05:30"': utc_datetime(2024, 1, 15, 18),
        '"2024-03-10T02:30:00"': utc_datetime(2024, 3, 10, 2, 30),
        '"2024-01-15T10:00:00.25Z"': utc_datetime(2024, 1, 15, 10, 0, 0, 250_000),
        '"2024-01-15"': utc_datetime(2024, 1, 15),
    } | dict.fromkeys(
        ['"2024-02-30T00:00:00Z"', '"2024"', '"10:00"', '"now"', "1705312800000"]
    )
    assert decode_field_values(spark, "order_date", "order_date", cases) == cases


def test_integers_must_be_unquoted_and_fit_64_bits(spark):
    cases = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys(['"7"', "7.0", "7e0", str(2**63), "true", "null", "[7]"])
    assert decode_field_values(spark, "customer_id", "customer_id", cases) == cases


def test_duplicate_field_uses_last_value(spark):
    cases = {
        '1,"customer_id":2': 2,
        '1,"customer_id":"2"': None,
        '"x","customer_id":3': 3,
    }
    assert decode_field_values(spark, "customer_id", "customer_id", cases) == cases


def test_delete_flag_is_case_sensitive(spark):
    cases = {'"true"': True, '"false"': False, '"TRUE"': False, "null": None}
    assert decode_field_values(spark, "__deleted", "_cdc_deleted", cases) == cases


def test_each_message_is_decoded_or_rejected_with_reason(spark):
    malformed = [
        "",
        "7",
        "null",
        '[{"order_id":1}]',
        '{"order_id":1',
        '{"order_id":1} x',
    ]
    nonstandard = [
        "{'order_id':1}",
        '{"order_id":01}',
        '{"order_id":1,"a":NaN}',
        '{"order_id":1,}',
    ]
    expected_reasons = {
        None: "tombstone",
        b'{"order_id":1,"note":"\xff"}': "not_json_object",
        **dict.fromkeys(
            [*malformed, *nonstandard, '{"order_id":1},{}'], "not_json_object"
        ),
        **dict.fromkeys(["{}", '{"order_id":null}', '{"ORDER_ID":1}'], "missing_key"),
        **dict.fromkeys(
            ['{"order_id":"1"}', '{"order_id":1.5}', '{"order_id":{}}'], "bad_key"
        ),
        **dict.fromkeys(
            [' {\n "order_id" : 1 }\n', '{"order_id":1,"amount":{"a":[]}}'], None
        ),
    }
    messages_df = make_messages_df(spark, expected_reasons)
    rows = collect_dicts(with_reject_reason(messages_df, ORDERS).orderBy("msg_offset"))
    assert [row["reason"] for row in rows] == list(expected_reasons.values())
    accepted_offsets = {(row["msg_offset"],) for row in rows if row["reason"] is None}
    assert (
        set(collect_multiset(decode_messages(messages_df, ORDERS), "_seq"))
        == accepted_offsets
    )


@pytest.fixture(scope="module")
def damaged_texts():
    """Fuzzed copies of one message: truncated, or with a character deleted, added or replaced."""
    original = r'{"order_id":120,"amount":"10.50","tags":["a\"b",-1.5e3],"f2":{"x":null},"__op":"u"}'
    rng = random.Random(3)
    texts = [original[:end] for end in range(len(original) + 1)]
    for _ in range(3_000):
        pos = rng.randrange(len(original))
        inserted = rng.choice(["", *'"\\{}[]:, 0e.\t'])
        texts.append(original[:pos] + inserted + original[pos + rng.randrange(2) :])
    return texts


def parse_json_object(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def test_decoding_corrupted_messages_matches_python_json(spark, damaged_texts):
    keys = enumerate(parse_json_object(text).get("order_id") for text in damaged_texts)
    expected = {(offset, key) for offset, key in keys if isinstance(key, int)}
    events_df = decode_messages(make_messages_df(spark, damaged_texts), ORDERS)
    assert set(collect_multiset(events_df, "_seq", "order_id")) == expected


def test_field_inventory_of_corrupted_messages_matches_python_json(
    spark, damaged_texts
):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        list: "array",
        dict: "object",
    }
    expected = {}
    for text in damaged_texts:
        for name, value in parse_json_object(text).items():
            field = (name, json_types.get(type(value), "null"))
            expected[field] = expected.get(field, 0) + 1
    inventory = collect_multiset(
        build_field_inventory(make_messages_df(spark, damaged_texts), ORDERS)
    )
    assert {
        (name, json_type): count for name, json_type, count, *_ in inventory
    } == expected


def test_long_strings_are_not_truncated(spark):
    name = 'é"\\\n' * 100_000
    messages_df = make_messages_df(
        spark, [json.dumps({"customer_name": name, "customer_id": 1})]
    )
    assert collect_multiset(
        decode_messages(messages_df, CUSTOMERS), "customer_name"
    ) == {(name,): 1}
    assert build_field_inventory(messages_df, CUSTOMERS).count() == 2


def test_delete_is_detected_by_top_level_op_even_if_escaped(spark):
    values = [
        '{"__op":"d"}',
        r'{"__op":"\u0064"}',
        '{"note":"d"}',
        '{"a":{"__op":"d"}}',
        '"d"',
    ]
    messages_df = make_messages_df(spark, values).withColumn("msg_key", lit(b"key"))
    assert set(
        collect_multiset(find_unpaired_tombstones(messages_df), "msg_offset")
    ) == {(0,), (1,)}


def test_only_unambiguous_rejects_are_recovered(spark):
    messages_df = make_messages_df(
        spark,
        [
            '{"schema":{},"payload":{"order_id":1,"amount":"1.50"}}',
            '{"order_id": "2","amount":"2.50"}',
            '{"ORDER_ID":3}',
            '{"order_id":"4.5"}',
            '{"order_id":"5',
            None,
            '{"order_id":"7","ORDER_ID":9,"__op":"d"}',
            '{"order_id":"7","payload":{"order_id":9}}',
            '{"note":{"order_id":"8"}}',
            '{"order_id":"6","payload":"x"}',
        ],
    )
    recovered = collect_multiset(
        recover_rejected_events(messages_df, ORDERS), "order_id", "amount"
    )
    assert set(recovered) == {
        (1, Decimal("1.50")),
        (2, Decimal("2.50")),
        (3, None),
        (6, None),
    }


def test_invalid_non_key_field_does_not_reject_message(spark):
    values = [
        '{"order_id":2,"customer_id":{"a":1,"a":2}}',
        '{"order_id":{"a":1,"a":2}}',
    ]
    messages_df = make_messages_df(spark, values)
    assert collect_multiset(
        decode_messages(messages_df, ORDERS), "order_id", "customer_id"
    ) == {(2, None): 1}
    assert set(collect_multiset(with_reject_reason(messages_df, ORDERS), "reason")) == {
        (None,),
        ("bad_key",),
    }


def test_trailing_content_and_malformed_numbers_are_rejected(spark):
    suffixes = [",null]} junk", ",{}]}", '],"x":[1', ',{"order_id":2}']
    values = ['{"order_id":1}' + suffix for suffix in suffixes]
    malformed = ['"a":01', '"a":1.', '"a":+1', '"a":-', "1:2"]
    values += [f'{{"order_id":1,{field}}}' for field in malformed]
    reasons = collect_multiset(
        with_reject_reason(make_messages_df(spark, values), ORDERS), "reason"
    )
    assert reasons == {("not_json_object",): len(values)}


def test_iso_basic_timestamps_and_high_precision_numbers_are_parsed_exactly(spark):
    values = [
        '{"order_id":1,"order_date":"20240131T090500Z","amount":1.00499999999999999999}',
        '{"order_id":2,"order_date":"2024-01-31T09:05:00,5Z","amount":1005e-3}',
        '{"order_id":3,"order_date":"20240131T1005+0100","amount":-7}',
    ]
    assert set(
        collect_multiset(
            decode_messages(make_messages_df(spark, values), ORDERS),
            "order_date",
            "amount",
        )
    ) == {
        (utc_datetime(2024, 1, 31, 9, 5), Decimal("1.00")),
        (utc_datetime(2024, 1, 31, 9, 5, 0, 500_000), Decimal("1.01")),
        (utc_datetime(2024, 1, 31, 9, 5), Decimal("-7.00")),
    }


def test_ingested_and_rejected_messages_match_strict_parser(spark):
    rng = random.Random(0)
    field_names = ['"order_id"'] * 3 + [
        '"customer_id"',
        '"amount"',
        '"order\\u005fid"',
        '"1"',
    ]
    field_values = ["7", "-0", '"7"', "1.5", "1e2", str(2**63), "null"]
    field_values += ['{"a":1,"a":2}', "[1,[]]", '"\\":1"']

    def generate_message():
        pairs = (
            f"{rng.choice(field_names)} : {rng.choice(field_values)}"
            for _ in range(rng.randint(0, 4))
        )
        text = "{" + ",".join(pairs) + "}"
        pos = rng.randrange(len(text) + 1)
        corrupted = (
            text[:pos] + rng.choice(["", *'",:]}0-']) + text[pos + rng.randint(0, 1) :]
        )
        return rng.choice([text, corrupted])

    def parse_key(text):
        try:
            key = json.loads(text).get("order_id")
        except (ValueError, AttributeError):
            return None
        return key if type(key) is int and -(2**63) <= key < 2**63 else None

    values = [generate_message() for _ in range(5_000)]
    expected_keys = list(enumerate(map(parse_key, values)))
    messages_df = make_messages_df(spark, values)
    rejected_df = with_reject_reason(messages_df, ORDERS).dropna(subset="reason")
    outcomes = collect_multiset(
        decode_messages(messages_df, ORDERS), "_seq", "order_id"
    )
    outcomes += collect_multiset(rejected_df, "msg_offset", lit(None).cast("long"))
    assert outcomes == dict.fromkeys(expected_keys, 1)


_TIMESTAMP_STRATEGY = st.integers(0, 2**32).map(
    lambda seconds: datetime.fromtimestamp(seconds, UTC)
)
_ID_STRATEGY = st.integers(-(2**63), 2**63 - 1)
_AMOUNT_STRATEGY = st.integers(1 - 10**10, 10**10 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)
_SOURCE_ROW_STRATEGY = st.fixed_dictionaries(
    {
        "order_id": _ID_STRATEGY,
        "customer_id": _ID_STRATEGY,
        "amount": st.none() | _AMOUNT_STRATEGY,
    }
    | dict.fromkeys(["order_date", "join_date"], st.none() | _TIMESTAMP_STRATEGY)
    | {"customer_name": st.none() | st.text()}
)


@pytest.mark.parametrize("entity", [ORDERS, CUSTOMERS], ids=lambda entity: entity.name)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_SOURCE_ROW_STRATEGY, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, entity, rows):
    source_df = table(spark, f"source_{entity.name}", rows)
    encoded_df = with_json_key_value(
        unwrap_envelopes(build_snapshot_envelopes(source_df, entity, ts_ms=5), entity),
        entity,
    )
    messages_df = make_messages_df(
        spark, [row["value_json"] for row in collect_dicts(encoded_df)]
    )
    columns = [entity.key, *entity.values]
    assert collect_multiset(
        decode_messages(messages_df, entity), *columns
    ) == collect_multiset(source_df, *columns)
