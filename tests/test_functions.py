"""Tests for column expressions on boundary and invalid values. Malformed inputs are synthetic."""

import json
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hertzline.functions import numbers, payloads, times
from hertzline.functions.markup import decode_entities, with_xml_leaves
from hertzline.operators.telemetry import profile_fields
from hertzline.schemas import STRING, TIMESTAMP, build_schema, create_local_df
from tests.support import log, rows, values


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def texts(spark, inputs, data_type=STRING):
    return create_local_df(spark, zip(inputs), build_schema(text=data_type))


def evaluate_column(df, column):
    result_rows = rows(df.select("text", column.alias("result")))
    return {row["text"]: row["result"] for row in result_rows}


def assert_cases(spark, function, cases, data_type=STRING):
    assert (
        evaluate_column(texts(spark, cases, data_type), function(F.col("text")))
        == cases
    )


def test_decimal_number_requires_full_match(spark):
    valid = {" 50.1\n": 50.1, "+1": 1.0, "-.5": -0.5, "4.987e1": 49.87}
    invalid = ["50,1", "50d", "12.", "", "NaN", "inf", "0x10", "1 2", "٣", None]
    assert_cases(spark, numbers.decimal_number, valid | dict.fromkeys(invalid))


def test_parse_decimal_or_nan_accepts_nan_literal(spark):
    results = evaluate_column(
        texts(spark, ["NaN", "n/a"]), numbers.parse_decimal_or_nan("text")
    )
    assert math.isnan(results["NaN"]) and results["n/a"] is None


def test_strict_decimal_accepts_decimal_comma_and_rejects_extended_formats(spark):
    invalid = [" 50.1", "50.1\n", "1e2", "+1", ".5", "1,000.5", "", None]
    assert_cases(
        spark,
        numbers.strict_decimal,
        {"50,1": 50.1, "-3": -3.0} | dict.fromkeys(invalid),
    )


def test_leading_decimal_ignores_trailing_text(spark):
    cases = {
        "12,5abc": 12.5,
        " -3,5 s": -3.5,
        ",5": 0.5,
        "1e2x": 100.0,
        "abc": 0.0,
        None: None,
    }
    assert_cases(spark, numbers.leading_decimal, cases)


def test_iso_time_enforces_strict_format(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    valid = {
        "2024-02-29T12:00:00": noon,
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29T08:30:00-03:30": noon,
        "2024-02-29T12:00:00.1234569Z": noon.replace(microsecond=123456),
    }
    invalid = [
        "2023-02-29T12:00:00Z",
        "2024-02-29 12:00:00",
        "2024-02-29",
        "2024-02-29T24:00:00Z",
        "2024-02-29T12:00:00Z\n",
        "2024-02-29T12:00:00+0100",
        "now",
        None,
    ]
    assert_cases(spark, times.iso_time, valid | dict.fromkeys(invalid))


def test_source_clock_requires_valid_zero_padded_date(spark):
    invalid = [
        "31.02.2024 10:00:00",
        "1.2.2024 10:00:00",
        "01.02.2024 10:00:00 ",
        "2024-02-01",
        None,
    ]
    valid = {"01.02.2024 10:00:59": datetime(2024, 2, 1, 10, 0, 59, tzinfo=UTC)}
    assert_cases(spark, times.source_clock, valid | dict.fromkeys(invalid))


def test_pre_epoch_timestamps_are_floored(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    for function, expected in [
        (times.utc_date, date(1969, 12, 31)),
        (times.utc_hour, 23),
        (
            lambda value: times.floor_time(value, times.SECONDS_PER_HOUR),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
        ),
        (
            lambda value: times.format_iso_timestamp(value, 3),
            "1969-12-31T23:59:59.999Z",
        ),
        (lambda value: times.format_iso_timestamp(value, 0), "1969-12-31T23:59:59Z"),
    ]:
        assert_cases(spark, function, {timestamp: expected, None: None}, TIMESTAMP)


def decode_field(spark, inputs, field, column="value"):
    return evaluate_column(
        payloads.parse_json_fields(texts(spark, inputs), "text", {"value": field}),
        F.col(column),
    )


def test_is_object_requires_single_well_formed_json_object(spark):
    objects = [
        "{}",
        ' {"a": 1}\n',
        '{"a":1,"a":2}',
        '{"a":{"b":1,"b":2}}',
        '{"broken":"x"}',
    ]
    non_objects = [
        None,
        "",
        "null",
        "17",
        '"x"',
        '""',
        "[{}]",
        '{"a":1',
        '{"a":1} x',
        "{}{}",
        "{},{}",
    ]
    nonstandard = [
        "{'a':1}",
        '{"a":NaN}',
        '{"z":[NaN],"a":1}',
        '{"a":[tru],"z":1}',
        '{"a":1,}',
        "{}]}",
    ]
    expected = dict.fromkeys(objects, True) | dict.fromkeys(
        non_objects + nonstandard, False
    )
    assert (
        decode_field(spark, expected, payloads.number_field("a"), "is_object")
        == expected
    )


def test_rejects_trailing_text_that_closes_json_wrapper(spark):
    suffixes = ['],"x":[1', '],"read_to_end":true} junk', '],"items":[{"a":2}', ',"x"]']
    objects = ['{"a":1,"z":[{}]}', '{"a":[1],"z":"}]"}']
    expected = dict.fromkeys(objects, True) | {
        '{"a":1}' + suffix: False for suffix in suffixes
    }
    assert (
        decode_field(spark, expected, payloads.number_field("a"), "is_object")
        == expected
    )


def test_number_fields_accept_only_finite_json_numbers(spark):
    valid = {
        "50": 50.0,
        "0.020000000000003126": 0.020000000000003126,
        "-5E-324": -5e-324,
    }
    invalid = ['"50.1"', '"NaN"', "[50]", "true", "null", '{"hz":1}', "1e999"]
    expected = valid | dict.fromkeys(invalid)
    cases = {f'{{"a":{text}}}': value for text, value in expected.items()}
    cases |= {'{"A":1}': None, '{"a":1,"a":2}': 2.0}
    assert decode_field(spark, cases, payloads.number_field("a")) == cases


def test_text_fields_serialize_non_strings_as_compact_json(spark):
    cases = {
        '{"a":" x\\u00e9 "}': " xé ",
        '{"a":""}': "",
        '{"a": [ "A", 1 ]}': '["A",1]',
        '{"a": {"z": true, "b": null}}': '{"z":true,"b":null}',
        '{"a":null}': None,
    }
    assert decode_field(spark, cases, payloads.text_field("a")) == cases


def test_integer_fields_must_fit_32_bits(spark):
    invalid = ["2147483648", "2.0", "2e0", '"2"', "true"]
    cases = {f'{{"a":{text}}}': None for text in invalid} | {
        '{"a":-2147483648}': -(2**31)
    }
    assert (
        decode_field(spark, cases, payloads.variant_field("a", payloads.as_int32))
        == cases
    )


def test_merged_objects_are_valid_json(spark):
    merged = payloads.merge_json_objects(F.lit('{"a":1}'), F.col("text"), F.lit("{}"))
    assert json.loads(
        evaluate_column(texts(spark, ['{"b":{}}']), merged)['{"b":{}}']
    ) == {"a": 1, "b": {}}


def test_xml_leaves_are_consistent_across_fast_and_slow_paths(spark):
    well_formed = {
        "<r><n> a </n><n>b</n></r>": " a ",
        "<r><n/><n>b</n></r>": "",
        "<r><N>a</N><nn>b</nn></r>": "",
        "<r><x><n>a</n></x></r>": "",
        "<q><n>a</n></q>": "",
        '<r><n k="v">a&amp;&#66;<![CDATA[<]]></n></r>': "a&B<",
        "<r><n>a\r\nb></n></r>": "a\nb>",
        '<?xml version="1.0" encoding="ISO-8859-1"?><r><n>é</n></r>': "é",
        "<r>" + "<x>1</x>" * 50_000 + "<n>😀</n></r>": "😀",
    }
    malformed = [
        None,
        "",
        "<r><n>a</n>",
        "<r><n>a</m></r>",
        "<r/><r/>",
        "<r></r>x",
        "<r>&</r>",
    ]
    edge_cases = ["<r><n>\x01</n></r>", '<?xml version="1.0" encoding="nothing"?><r']
    cases = well_formed | dict.fromkeys(malformed + edge_cases)
    assert (
        evaluate_column(
            with_xml_leaves(texts(spark, cases), "text", "r", ["n"]), F.col("leaves.n")
        )
        == cases
    )


def test_entities_are_decoded_once(spark):
    assert_cases(
        spark,
        decode_entities,
        {"&amp;lt; &lt;&gt;&quot;&apos; &#65;": "&lt; <>\"' &#65;"},
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    fields = {name: payloads.number_field(name) for name in "ab"}
    inputs = [
        f'{{"a":{text},"b":2}}'
        for text in ('""', '"x"', '[1,{"b":3}]', '{"b":{"b":3}}')
    ]
    parsed_df = payloads.parse_json_fields(texts(spark, inputs), "text", fields)
    assert rows(parsed_df.select("a", "b")) == [{"a": None, "b": 2.0}] * len(inputs)


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    inputs = ['{"dt":1,"dt":"1","x":null}', '{"dt":2.5,"x":{"y":1,"y":2},"n":[]}', "[]"]
    profile_df = profile_fields(log(spark, [(0, text) for text in inputs]))
    assert values(
        profile_df, "field_name", "json_type", "declared_type", "records"
    ) == [
        ("dt", "number", "number", 1),
        ("dt", "string", "number", 1),
        ("n", "array", "string", 1),
        ("x", "null", None, 1),
        ("x", "object", None, 1),
    ]
