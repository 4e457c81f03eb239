import hashlib
import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from streamgauge.functions import json_fields
from streamgauge.functions.times import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from streamgauge.operators import decoding
from streamgauge.operators.decoding import TimeSource
from tests.building import T0, messages, collect_sorted_rows

MISSING = "missing_field"
MALFORMED = "malformed_json"
OUT_OF_RANGE = "timestamp_out_of_range"
COMPLETE_PAYLOAD = '{"timestamp":1000,"deviceId":1,"temperature":20.5,"humidity":50}'

# Synthetic cases: (message, expected outcome using record time, expected outcome using payload time).
CASES = [
    (COMPLETE_PAYLOAD, (1, 20.5, 50.0, T0), (1, 20.5, 50.0, 1000)),
    (
        '{"deviceId":1,"temperature":20.5,"humidity":50,"timestamp":1000,"x":1}',
        (1, 20.5, 50.0, T0),
        (1, 20.5, 50.0, 1000),
    ),
    ('{"deviceId":1,"temperature":20.5,"humidity":50}', (1, 20.5, 50.0, T0), MISSING),
    ('{"deviceId":1,"temperature":20.5,"timestamp":1000}', MISSING, MISSING),
    (
        '{"deviceid":1,"temperature":20.5,"humidity":50,"timestamp":1000}',
        MISSING,
        MISSING,
    ),
    (
        '{"deviceId":"7.9","temperature":"1.5","humidity":"abc","timestamp":"1000"}',
        (7, 1.5, 0.0, T0),
        (7, 1.5, 0.0, 1000),
    ),
    (
        '{"deviceId":-1.9,"temperature":true,"humidity":[1],"timestamp":1000}',
        (-1, 1.0, 0.0, T0),
        (-1, 1.0, 0.0, 1000),
    ),
    (
        '{"deviceId":null,"temperature":null,"humidity":null,"timestamp":null}',
        (0, 0.0, 0.0, T0),
        (0, 0.0, 0.0, 0),
    ),
    (
        '{"deviceId":1,"deviceId":2,"temperature":"true","humidity":1,"timestamp":1e18}',
        (2, 0.0, 1.0, T0),
        OUT_OF_RANGE,
    ),
    (
        '{"board":{"deviceId":1},"temperature":1,"humidity":1,"timestamp":1}',
        MISSING,
        MISSING,
    ),
    (
        '{"deviceId":"#streamgauge-number#7","temperature":"#streamgauge-number#5.5","humidity":1e0,"timestamp":1}',
        (0, 0.0, 1.0, T0),
        (0, 0.0, 1.0, 1),
    ),
    ("[1,2]", MISSING, MISSING),
    (None, MISSING, MISSING),
    ("", MALFORMED, MALFORMED),
    ("{bad", MALFORMED, MALFORMED),
    (COMPLETE_PAYLOAD + " x", MALFORMED, MALFORMED),
    (COMPLETE_PAYLOAD + "," + COMPLETE_PAYLOAD, MALFORMED, MALFORMED),
    (COMPLETE_PAYLOAD + ",1]", MALFORMED, MALFORMED),
    (COMPLETE_PAYLOAD.replace('"', "'"), MALFORMED, MALFORMED),
    (COMPLETE_PAYLOAD.replace(":1,", ":01,"), MALFORMED, MALFORMED),
    (COMPLETE_PAYLOAD[:-1].encode() + b',"note":"\xff"}', MALFORMED, MALFORMED),
]


def decode_outcomes(spark, values, time_source):
    rows = (
        decoding.decode(messages(spark, values), time_source)
        .orderBy("msg_offset")
        .collect()
    )
    return [
        row.reason or (row.device_id, row.temperature, row.humidity, row.event_ms)
        for row in rows
    ]


def test_decodes_known_messages(spark):
    values, expected_record_time, expected_payload_time = zip(*CASES)
    assert decode_outcomes(spark, values, TimeSource.RECORD) == list(
        expected_record_time
    )
    assert decode_outcomes(spark, values, TimeSource.PAYLOAD) == list(
        expected_payload_time
    )


@pytest.mark.parametrize("clock", TimeSource)
def test_find_rejected_messages_matches_full_decode(spark, clock):
    timestamps = (
        MAX_TIMESTAMP_MS,
        MAX_TIMESTAMP_MS + 1,
        MIN_TIMESTAMP_MS - 1,
        10**14 - 1,
        0,
    )
    messages_df = messages(
        spark,
        [case[0] for case in CASES]
        + [COMPLETE_PAYLOAD.replace("1000", str(ts)) for ts in timestamps],
    )
    assert collect_sorted_rows(
        decoding.find_rejected_messages(messages_df, clock)
    ) == collect_sorted_rows(decoding.rejected(decoding.decode(messages_df, clock)))


def test_ids_in_scientific_notation_keep_full_precision(spark):
    ids = {
        "9007199254740993E0": 2**53 + 1,
        "9223372036854775808e0": 0,
        "-9.223372036854775808e18": -(2**63),
    }
    ids |= {
        "0.99999999999999999999e0": 0,
        "-199e-2": -1,
        "0e99999999999": 0,
        "1e999": 0,
        "0." + "0" * 50 + "7e51": 7,
    }
    values = [
        COMPLETE_PAYLOAD.replace(":1,", f":{quote}{number}{quote},")
        for number in ids
        for quote in ("", '"')
    ]
    assert [
        outcome[0] for outcome in decode_outcomes(spark, values, TimeSource.PAYLOAD)
    ] == [n for n in ids.values() for _ in range(2)]


def test_accepts_long_numbers_but_rejects_excessive_nesting(spark):
    extras = ["9" * 1_200, "[" * 900 + "]" * 900, "[" * 1_200 + "]" * 1_200, "{1e5:1}"]
    values = [f'{COMPLETE_PAYLOAD[:-1]},"extra":{extra}}}' for extra in extras]
    assert (
        decode_outcomes(spark, values, TimeSource.PAYLOAD)
        == [(1, 20.5, 50.0, 1000)] * 2 + [MALFORMED] * 2
    )


def test_falls_back_to_record_time_only_when_timestamp_is_missing(spark):
    suffixes = ("", ',"timestamp":null', ',"timestamp":5')
    values = [
        f'{{"deviceId":1,"temperature":2,"humidity":3{suffix}}}' for suffix in suffixes
    ]
    assert [
        outcome[-1]
        for outcome in decode_outcomes(spark, values, TimeSource.PAYLOAD_OR_RECORD)
    ] == [T0, 0, 5]


def reference_decode(value: bytes):
    def reject_constant(constant):
        raise ValueError(constant)

    def to_decimal(field) -> Decimal:
        decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if isinstance(field, str) and re.fullmatch(
            decimal_pattern, field.strip(" \t\r\n")
        ):
            return Decimal(field)
        return field if isinstance(field, Decimal) else Decimal(field is True)

    def to_long(field) -> int:
        return int(to_decimal(field)) if -(2**63) - 1 < to_decimal(field) < 2**63 else 0

    try:
        payload = json.loads(
            value.decode(),
            parse_constant=reject_constant,
            parse_float=Decimal,
            parse_int=Decimal,
        )
    except ValueError:
        return MALFORMED
    if not isinstance(payload, dict) or not set(decoding.PAYLOAD_FIELDS) <= set(
        payload
    ):
        return MISSING
    event_ms = to_long(payload["timestamp"])
    if not MIN_TIMESTAMP_MS <= event_ms <= MAX_TIMESTAMP_MS:
        return OUT_OF_RANGE
    return (
        to_long(payload["deviceId"]),
        float(to_decimal(payload["temperature"])),
        float(to_decimal(payload["humidity"])),
        event_ms,
    )


def test_fuzzed_messages_match_reference_decoder(spark):
    rng = random.Random(1)
    tokens = [
        "1",
        "-7",
        "20.5",
        "0.1",
        "-0.5",
        "1600000000000",
        "1152921504607046987.9",
        "-9223372036854775808",
    ]
    tokens += ["4.0E+01", "9223372036854775808", "null", "true", "false"]
    tokens += [
        "9007199254740993E0",
        '"-1.152921504607046987e18"',
        "92233720368547758.07e2",
        "12e-1",
        "1e400",
        '"\\"1e5"',
    ]
    tokens += ['"8"', '" 8.5\\t"', '".5"', '"+3."', '"0x1p3"', '"1f"', "[]", "{}"]
    mutations = [b"", *(bytes([byte]) for byte in b' \n,:"{}[]0.-\\\xff\0')]
    values = []
    for _ in range(6000):
        names = [
            *decoding.PAYLOAD_FIELDS,
            *rng.sample(["deviceId", "x", "\\u0074emperature"], rng.choice([0, 0, 1])),
        ]
        value = bytearray(
            (
                "{" + ",".join(f'"{name}":{rng.choice(tokens)}' for name in names) + "}"
            ).encode()
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            position = rng.randrange(len(value) + 1)
            value[position : position + rng.randrange(2)] = rng.choice(mutations)
        values.append(bytes(value))
    assert decode_outcomes(spark, values, TimeSource.PAYLOAD) == [
        reference_decode(value) for value in values
    ]


@pytest.mark.parametrize(("written", "read"), [("-0.0", "-0.0"), ("-0", "0.0")])
def test_sign_of_zero_is_independent_of_whitespace(spark, written, read):
    payload = COMPLETE_PAYLOAD.replace("20.5", written)
    assert [
        repr(outcome[1])
        for outcome in decode_outcomes(
            spark, [payload, f" {payload}"], TimeSource.PAYLOAD
        )
    ] == [read, read]


def test_strict_mode_accepts_only_valid_json(spark):
    valid_df = messages(spark, [COMPLETE_PAYLOAD, None, "7", ' {"a":1,"a":2} '])
    assert len(decoding.require_json(valid_df).collect()) == 4
    for invalid_df in (
        messages(spark, [COMPLETE_PAYLOAD, "{bad"]),
        valid_df.withColumn("msg_key", F.lit(b"unit-7")),
    ):
        with pytest.raises(SparkRuntimeException, match="is not JSON"):
            decoding.require_json(invalid_df).collect()


def test_hash_of_another_message_cannot_spoof_number_or_end_marker(spark):
    original = COMPLETE_PAYLOAD.replace("20.5", "5.5e0")
    marker = hashlib.sha256(original.encode()).hexdigest()[:32]
    spoofed = [
        COMPLETE_PAYLOAD.replace("20.5", f'"{marker}5.5e0"'),
        f'{original},"{marker}"',
        f'{original},"{marker}"]',
    ]
    expected = [(1, 5.5, 50.0, 1000), (1, 0.0, 50.0, 1000), MALFORMED, MALFORMED]
    assert decode_outcomes(spark, [original, *spoofed], TimeSource.PAYLOAD) == expected


def test_flat_object_fast_path_matches_full_parser(spark, monkeypatch):
    def decode_payloads(payloads: list[str]) -> list[str]:
        decoded_df = (
            decoding.decode(messages(spark, payloads), TimeSource.PAYLOAD)
            .drop("msg_value")
            .orderBy("msg_offset")
        )
        return list(map(repr, decoded_df.collect()))

    def make_random_field() -> str:
        return rng.choice(whitespace).join(
            ["", f'"{rng.choice(keys)}"', ":", rng.choice(values), ""]
        )

    rng = random.Random(3)
    whitespace = ["", "", " ", "\r\n\t"]
    keys = [*decoding.PAYLOAD_FIELDS * 3, "", "Humidity", "a:b,}"]
    values = [
        "0",
        "7",
        "-0.0",
        "-1.50",
        "9223372036854775808",
        "true",
        "false",
        "null",
        '""',
        '" 2.5e1 "',
        '"x, y}"',
    ]
    values += ['"humidity"', '":"']
    flat_payloads = [
        "{" + ",".join(make_random_field() for _ in range(rng.randrange(1, 12))) + "}"
        for _ in range(2000)
    ]
    expected = decode_payloads([text[:-1] + ',"nested":[]}' for text in flat_payloads])
    monkeypatch.setattr(json_fields, "parse", lambda text: F.try_parse_json(F.lit("")))
    assert decode_payloads(flat_payloads) == expected


def test_decoder_codegen_stays_under_jit_method_size_limit(spark, capsys):
    messages_df = spark.range(1).selectExpr(
        "current_timestamp() AS record_time", "binary(string(id)) AS msg_value"
    )
    decoding.decode(messages_df, TimeSource.PAYLOAD).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
