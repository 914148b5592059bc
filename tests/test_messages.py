"""Message acceptance against a brute-force reading with Python's json module."""

from __future__ import annotations

import json

from shardwise.streaming import messages

INT64 = range(-(2**63), 2**63)


def _records(payload: str):
    """Records of an acceptable payload, or None for a reject."""

    def unique_keys(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(payload, object_pairs_hook=unique_keys)
    except ValueError:
        return None
    items = value if isinstance(value, list) else [value]
    if isinstance(value, list) and not value:
        return None
    out = []
    for item in items:
        if not isinstance(item, dict):
            return None
        name, units = item.get("product_name"), item.get("units_sold")
        if not isinstance(name, str) or isinstance(units, bool) or not isinstance(units, int) or units not in INT64:
            return None
        out.append((name, units))
    return out


def test_acceptance_matches_python_json(spark, tables):
    table = spark.read.parquet(f"{tables}/sale_messages.parquet").dropDuplicates(["message_id"])
    parsed = messages.parse_messages(table)
    spark_records = {}
    for r in messages.accepted_records(parsed).collect():
        spark_records.setdefault(r.message_id, []).append((r.item, r.product_name, r.units_sold))
    rejected = {r.message_id for r in messages.rejected_messages(parsed).collect()}
    for row in table.select("message_id", "payload").collect():
        expected = _records(row.payload)
        if expected is None:
            assert row.message_id in rejected, row.payload
        else:
            got = sorted(spark_records[row.message_id])
            assert got == [(i, n, u) for i, (n, u) in enumerate(expected)], row.payload


def test_hand_written_payloads(spark):
    # Made-up payloads covering each acceptance rule.
    payloads = [
        '{"product_name": "a ", "units_sold": 3}',
        ' [{"product_name": "b", "units_sold": 2}, {"units_sold": 1, "product_name": "c", "x": 0}] \n',
        '{"product_name": "d", "units_sold": "3"}',
        '{"product_name": "e", "units_sold": 3.0}',
        '{"product_name": null, "units_sold": 3}',
        '{"product_name": "f"}',
        '{"product_name": "g", "units_sold": 99999999999999999999}',
        '{"product_name": "\\u00e9", "units_sold": -4}',
        "ping",
        "[]",
        "[1, 2]",
        '{"product_name": "h", "units_sold": 1',
        '{"product_name": "i", "units_sold": true}',
    ]
    df = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], "message_id bigint, publish_time timestamp, payload string")
    parsed = messages.parse_messages(df)
    accepted = sorted((r.message_id, r.item, r.product_name, r.units_sold) for r in messages.accepted_records(parsed).collect())
    assert accepted == [(0, 0, "a ", 3), (1, 0, "b", 2), (1, 1, "c", 1), (7, 0, "é", -4)]
    assert sorted(r.message_id for r in messages.rejected_messages(parsed).collect()) == [2, 3, 4, 5, 6, 8, 9, 10, 11, 12]


def _reason(payload: str):
    try:
        value = json.loads(payload)
    except ValueError:
        return "not_json"
    if not isinstance(value, (list, dict)):
        return "not_object_or_array"
    items = value if isinstance(value, list) else [value]
    if not items:
        return "empty_array"
    if any(not isinstance(item, dict) for item in items):
        return "record_not_object"
    if any(not isinstance(item.get("product_name"), str) for item in items):
        return "bad_product_name"
    if _records(payload) is None:
        return "bad_units_sold"
    return None


def test_reject_reasons_match_python_json(spark, tables):
    table = spark.read.parquet(f"{tables}/sale_messages.parquet").dropDuplicates(["message_id"])
    expected = {}
    for row in table.select("payload").collect():
        reason = _reason(row.payload)
        if reason:
            expected[reason] = expected.get(reason, 0) + 1
    got = {r.reason: r.messages for r in messages.message_reject_reasons(spark, tables).collect()}
    assert got == expected
