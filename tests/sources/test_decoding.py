"""Tests for decoding raw lines and reporting rejection reasons. All lines are synthetic."""

import json

import pytest

from shoptide.functions.times import MAX_EPOCH_SECONDS, parse_duration
from shoptide.sources.delimited import encode_delimited, encoding_error_reason
from shoptide.sources.feeds import (
    ORDER_EVENT,
    REQUEST,
    SUB_ORDER,
    USER_BEHAVIOR,
    build_request_feed,
)
from shoptide.sources.inputs import Source, validate_rows
from tests.helpers import MIDNIGHT, assert_rows, create_df, get_physical_plan

LINES_SCHEMA = "seq bigint, line string"


def _assert_decoding_outcomes(spark, feed, expected: dict) -> None:
    """Assert that each line in ``expected`` yields the given fields or rejection reason."""
    cases = [(seq, *case) for seq, case in enumerate(expected.items())]
    result = validate_rows(
        create_df(spark, LINES_SCHEMA, [case[:2] for case in cases]), feed
    )
    assert_rows(result.rejected, [case for case in cases if isinstance(case[2], str)])
    accepted = [
        (seq, *fields) for seq, _, fields in cases if not isinstance(fields, str)
    ]
    assert_rows(result.accepted, accepted)


def test_decodes_comma_separated_lines(spark):
    _assert_decoding_outcomes(
        spark,
        USER_BEHAVIOR,
        {
            "1,2,3,pv,4": (1, 2, 3, "pv", 4),
            " +001 ,\t-2,\x003, P v ,0\r,surplus": (1, -2, 3, "P v", 0),
            f"{2**63 - 1},{-(2**63)},{2**31 - 1},,{MAX_EPOCH_SECONDS}": (
                *(2**63 - 1, -(2**63), 2**31 - 1),
                *("", MAX_EPOCH_SECONDS),
            ),
            "1,2,3,\u00a0pv,4": (1, 2, 3, "\u00a0pv", 4),
            None: "too_few_fields",
            "": "too_few_fields",
            "x,2,3,pv": "too_few_fields",
            f"{2**63},2,3,pv,4": "bad_number",
            f"1,2,{2**31},pv,4": "bad_number",
            "1.0,2,3,pv,4": "bad_number",
            '"1",2,3,pv,4': "bad_number",
            "１,2,3,pv,4": "bad_number",
            "1\x7f,2,3,pv,4": "bad_number",
            "user_id,item_id,category_id,behavior,epoch_s": "bad_number",
            "1,2,3,pv,-1": "bad_time",
            "1,2,3,pv,": "bad_time",
            f"1,2,3,pv,{MAX_EPOCH_SECONDS + 1}": "bad_time",
        },
    )


def test_missing_and_numeric_transaction_ids_decode_as_strings(spark):
    _assert_decoding_outcomes(
        spark,
        ORDER_EVENT,
        {"1,create,,5": (1, "create", "", 5), "1,pay,007,6": (1, "pay", "007", 6)},
    )


def test_encoding_round_trips_or_reports_error_reason(spark):
    valid = [(1, -5, 2**62, 3, "pv", 9), (2, 5, 6, 7, "", 0)]
    invalid = [
        (3, None, 6, 7, "pv", 9),
        (4, 5, 6, 7, "p,v", 9),
        (5, 5, 6, 7, "p\nv", 9),
    ]
    encoded_df = create_df(spark, "user_behavior", valid + invalid).select(
        "seq",
        encode_delimited(USER_BEHAVIOR.fields).alias("line"),
        encoding_error_reason(USER_BEHAVIOR.fields).alias("obstacle"),
    )
    assert_rows(
        validate_rows(encoded_df.filter("obstacle IS NULL"), USER_BEHAVIOR).accepted,
        valid,
    )
    assert_rows(
        encoded_df.filter("obstacle IS NOT NULL").drop("line"),
        [
            (3, "missing_user_id"),
            (4, "separator_in_behavior"),
            (5, "separator_in_behavior"),
        ],
    )


def test_decodes_access_log_lines(spark):
    def make_line(time="12/03/2025:00:00:00", url="/A%20b?c"):
        return f"192.0.2.1 - - {time} +0900 GET {url}"

    request = ("192.0.2.1", "-", MIDNIGHT, "GET", "/A%20b?c")
    _assert_decoding_outcomes(
        spark,
        REQUEST,
        {
            make_line(): request,
            f"\t{make_line()}\r 200 512": request,
            make_line().replace(" - -", "  -"): ("192.0.2.1", "", *request[2:]),
            make_line("29/02/2024:00:00:00"): (
                *request[:2],
                1_709_164_800,
                *request[3:],
            ),
            make_line("29/02/2025:00:00:00"): "bad_time",
            make_line("12/03/2025:24:00:00"): "bad_time",
            make_line("12/03/2025:00:00:60"): "bad_time",
            make_line("2/03/2025:00:00:00"): "bad_time",
            make_line("12/Mar/2025:00:00:00"): "bad_time",
            make_line().replace(" ", "  ", 1): "bad_time",
            make_line(url=""): "empty_url",
            make_line().replace(" ", "\t"): "too_few_fields",
            None: "too_few_fields",
        },
    )
    shanghai_request = (*request[:2], MIDNIGHT - 8 * 3600, *request[3:])
    _assert_decoding_outcomes(
        spark, build_request_feed("Asia/Shanghai"), {make_line(): shanghai_request}
    )


def test_decodes_json_order_messages(spark):
    def message(**overrides):
        return json.dumps(
            {"orderId": 1, "siteId": 2, "price": 3, "quantity": -4, "timestamp": 5}
            | overrides
        )

    def fields(**overrides):
        values = {
            "order_id": 1,
            "site_id": 2,
            "price": 3,
            "quantity": -4,
            "epoch_ms": 5,
        } | overrides
        return tuple(values.get(name) for name in SUB_ORDER.fields)

    _assert_decoding_outcomes(
        spark,
        SUB_ORDER,
        {
            f" {message()}\n".replace(",", ",\n\t"): fields(),
            message(siteName=' 岚 "x"', orderStatus=2): fields(
                site_name=' 岚 "x"', order_status=2
            ),
            message(siteName=7, cityName={"a": "b"}, userId="9", cityId=1.0): fields(),
            message(orderStatus=2**31, isNewOrder=True, warehouseId=[1]): fields(),
            message(coupon={"price": 50}, Price=9, UserId=1): fields(),
            message(price=2**40): fields(price=2**40),
            message(price="3"): "missing_price",
            message(price=2**63): "missing_price",
            message(quantity=1.0): "missing_quantity",
            message(orderId=None): "missing_order_id",
            message(timestamp=1_741_737_600_000_000): "bad_time",
            message(timestamp=-1): "bad_time",
            message()[:-1]: "not_a_json_object",
            message() + "}": "not_a_json_object",
            message() + " x": "not_a_json_object",
            message() + "]": "not_a_json_object",
            f"{message()},{message()}": "not_a_json_object",
            "]": "not_a_json_object",
            message() * 2: "not_a_json_object",
            message() + ',"more":1': "not_a_json_object",
            message().replace("}", ",}"): "not_a_json_object",
            message().replace("}", ',"userId":01}'): "not_a_json_object",
            message().replace("}", ',"userId":tru}'): "not_a_json_object",
            message().replace("}", ',"siteName":"a\tb"}'): "not_a_json_object",
            message().replace('"', "'"): "not_a_json_object",
            f"[{message()}]": "not_a_json_object",
            "null": "not_a_json_object",
            "": "not_a_json_object",
            None: "not_a_json_object",
        },
    )


@pytest.mark.parametrize(
    ("feed", "parser"),
    [(USER_BEHAVIOR, "split("), (REQUEST, "split("), (SUB_ORDER, "from_json(")],
)
def test_line_is_parsed_once_regardless_of_filters(spark, feed, parser):
    lines = spark.range(3).selectExpr("id AS seq", "STRING(id) AS line")
    assert (
        get_physical_plan(
            validate_rows(lines, feed, [feed.time_column]).accepted
        ).count(parser)
        == 1
    )


def test_parses_source_specs():
    assert Source.parse("s3a://bucket/events") == Source("table", "s3a://bucket/events")
    assert Source.parse("text:hdfs:///logs") == Source("text", "hdfs:///logs")
    assert Source.parse("/logs", bare="raw") == Source("raw", "/logs")


def test_parses_durations():
    texts = ["90", "61s", "5m", "-8h", "1d"]
    assert [parse_duration(text) for text in texts] == [90, 61, 300, -28_800, 86_400]
    with pytest.raises(ValueError, match="not a duration"):
        parse_duration("1.5h")
