"""Tests for payload decoding and encoding. The malformed payloads are synthetic."""

import json
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tastewire.operators.wire import decode_records, encode_events
from tastewire.plans.inputs import read_stored_events
from tastewire.plans.topic import interaction_publish, user_keyed_records
from tastewire.schemas import EVENT_FIELDS
from tests.compare import assert_same_rows, at, to_pandas
from tests.tables import to_arrow_table

TIMESTAMP = "2024-01-01 00:00:01"
NULL_EVENT = (None, None, None, None)


def make_json_payload(user="1", item="2", rating="4.5", time=f'"{TIMESTAMP}"', more=""):
    return f'{{"user_id": {user}, "item_id": {item}, "rating": {rating}, "timestamp": {time}{more}}}'.encode()


def decode(spark, payloads):
    records_df = spark.createDataFrame(
        pa.table(
            {"no": range(len(payloads)), "payload": pa.array(payloads, pa.binary())}
        )
    )
    decoded_rows = (
        decode_records(records_df).orderBy("no").select(*EVENT_FIELDS).collect()
    )
    return [
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)
        for row in decoded_rows
    ]


def test_fields_are_decoded_independently(spark):
    cases = {
        make_json_payload(): (1, 2, 4.5, TIMESTAMP),
        make_json_payload(more=', "device": {"user_id": 9, "name": "ルミカ"}'): (
            1,
            2,
            4.5,
            TIMESTAMP,
        ),
        make_json_payload(user=str(2**63 - 1), item=str(-(2**63))): (
            2**63 - 1,
            -(2**63),
            4.5,
            TIMESTAMP,
        ),
        make_json_payload(user=str(2**63)): (None, 2, 4.5, TIMESTAMP),
        make_json_payload(user='"1"'): (None, 2, 4.5, TIMESTAMP),
        make_json_payload(user="1.0", item="2e0"): (None, None, 4.5, TIMESTAMP),
        make_json_payload(user="true", item="[2]"): (None, None, 4.5, TIMESTAMP),
        make_json_payload(rating="9"): (1, 2, 9.0, TIMESTAMP),
        make_json_payload(rating="-25e-1"): (1, 2, -2.5, TIMESTAMP),
        make_json_payload(rating='"4.5"'): (1, 2, None, TIMESTAMP),
        make_json_payload(rating='"Infinity"'): (1, 2, None, TIMESTAMP),
        make_json_payload(rating='"NaN"'): (1, 2, "NaN", TIMESTAMP),
        make_json_payload(time="null"): (1, 2, 4.5, None),
        make_json_payload(time='""'): (1, 2, 4.5, ""),
        make_json_payload(time=r'"a\"bé"'): (1, 2, 4.5, 'a"bé'),
        make_json_payload(time="1704067201"): (1, 2, 4.5, "1704067201"),
        make_json_payload(time="1.50"): (1, 2, 4.5, "1.50"),
        make_json_payload(time='[1e3,"2",true]'): (1, 2, 4.5, '[1e3,"2",true]'),
        make_json_payload(rating='{"a":1,"a":2}'): (1, 2, None, TIMESTAMP),
        make_json_payload(user="9" * 1200, more=', "x": ' + "9" * 1200): (
            None,
            2,
            4.5,
            TIMESTAMP,
        ),
        make_json_payload(more=', "x": ' + "[" * 1100 + "]" * 1100): (
            1,
            2,
            4.5,
            TIMESTAMP,
        ),
        make_json_payload(
            time="[7]", more=', "x": ' + '{"]": [1, ' * 600 + "2" + "]}" * 600
        ): (1, 2, 4.5, "[7]"),
        make_json_payload(time='{"s":1}'): (1, 2, 4.5, '{"s":1}'),
        make_json_payload(more=', "user_id": 7, "item_id": "x"'): (
            7,
            None,
            4.5,
            TIMESTAMP,
        ),
        make_json_payload().replace(b"user_id", b"USER_ID"): (None, 2, 4.5, TIMESTAMP),
        b" \n"
        + make_json_payload().replace(b",", b",\r\n\t")
        + b"\n": (1, 2, 4.5, TIMESTAMP),
    }
    assert dict(zip(cases, decode(spark, list(cases)))) == cases


def test_payloads_other_than_single_json_object_decode_to_nulls(spark):
    valid = make_json_payload()
    payloads = [
        None,
        b"",
        b"ping",
        b"null",
        b"7",
        valid[:-1],
        valid[:30],
        b"[%s]" % valid,
        valid + b" x",
        valid * 2,
    ]
    payloads += [valid + b"," + valid, valid + b"]}", valid.replace(b'"', b"'")]
    payloads += [
        valid + b'],"x":[1',
        valid + b'],"closed":true} junk',
        valid + b'],"values":[' + valid,
    ]
    payloads += [
        make_json_payload(more=", 1: 2"),
        make_json_payload(more=', "x": ' + "[" * 1100 + "1,," + "]" * 1100),
    ]
    payloads += [
        make_json_payload(rating="NaN"),
        make_json_payload(more=","),
        make_json_payload(user="01"),
    ]
    payloads += [
        valid.decode().encode("utf-16"),
        make_json_payload(more=', "x": "é"').decode().encode("latin-1"),
    ]
    assert decode(spark, payloads) == [NULL_EVENT] * len(payloads)


def test_decoding_fuzzed_payloads_matches_python_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def decode_with_python(payload):
        try:
            fields = json.loads(payload.decode(), parse_constant=reject_constant)
        except ValueError:
            return NULL_EVENT
        user_id, item_id, rating, timestamp = map(
            fields.get, ("user_id", "item_id", "rating", "timestamp")
        )
        ids = (value if type(value) is int else None for value in (user_id, item_id))
        return (
            *ids,
            float(np.float32(rating)) if type(rating) in (int, float) else None,
            timestamp,
        )

    def mutate(payload):
        index = rng.randrange(len(payload))
        random_byte = bytes([rng.choice(b'{}[]",:. -+0e\\\n\xff')])
        return payload[:index] + random_byte + payload[index + rng.randint(0, 2) :]

    rng = random.Random(3)
    payloads = [mutate(make_json_payload("123", "456", "4.25")) for _ in range(4000)]
    assert decode(spark, payloads) == [
        decode_with_python(payload) for payload in payloads
    ]


def test_encoding_round_trips_extreme_values(spark):
    ratings = [0.1, 4.6, 1e-30, 3.4e38, 1e7, float("inf"), float("-inf")]
    texts = ["", 'say "rating":"Infinity"', "back\\slash\n\x00", "🎬"]
    events = [
        (-(2**63), 2**63 - 1, rating, text, at(0))
        for rating in ratings
        for text in texts
    ]
    events_df = spark.createDataFrame(to_arrow_table("interactions", events)).select(
        *EVENT_FIELDS
    )
    assert_same_rows(
        decode_records(encode_events(events_df)).select(*EVENT_FIELDS), events_df
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_published_events_round_trip_and_are_keyed_by_user(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published_df = interaction_publish(spark, data_dir)
    assert_same_rows(
        published_df.select(*EVENT_FIELDS),
        read_stored_events(spark, data_dir).select(*EVENT_FIELDS),
    )
    assert_same_rows(
        published_df.drop(*EVENT_FIELDS), user_keyed_records(spark, data_dir)
    )

    records = to_pandas(published_df)
    assert (records.record_key == records.user_id.astype(str)).all()
    assert {tuple(json.loads(text)) for text in records.payload} == {
        ("user_id", "item_id", "rating", "timestamp")
    }
    assert records.groupby("user_id").partition_no.nunique().max() == 1
    users_per_partition = records.groupby("partition_no").user_id.nunique()
    assert list(users_per_partition.index) == [0, 1, 2]
    assert (
        abs(users_per_partition - users_per_partition.mean())
        < 3 * math.sqrt(users_per_partition.mean())
    ).all()
