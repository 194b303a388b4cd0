"""Values on the edge of what the input checks accept; all of them are made up for the tests."""

import pytest

from tokenlake.functions.amounts import amount_reject_reason, hex_to_decimal_text
from tokenlake.functions.fields import missing_reason
from tokenlake.operators.pricing import usd_value


def test_amounts_with_a_line_break_are_refused(spark):
    rows = spark.createDataFrame([("0x12\n",), ("0x12",)], "v string").select(amount_reject_reason("v"), hex_to_decimal_text("v")).collect()
    assert [tuple(r) for r in rows] == [("not_hex", None), (None, "18")]


def test_a_field_of_white_space_is_missing(spark):
    rows = spark.createDataFrame([("\t \n",), ("a",), ("",)], "id string").select(missing_reason(["id"], ["id"])).collect()
    assert [r[0] for r in rows] == ["missing:id", None, "missing:id"]


def test_a_value_that_is_no_number_has_no_usd_value(spark):
    rows = spark.createDataFrame([("abc", 2.0, 18, "a", True), ("3", 2.0, 18, "a", True)], "value string, price double, decimals int, asset_id string, is_native_row boolean")
    assert [r[0] for r in rows.select(usd_value()).collect()] == [None, 6.0]
