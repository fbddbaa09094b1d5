import pytest
from pyspark.sql import functions as F

from plover.functions.json_fields import double_field, parse_object
from plover.plans import access


@pytest.mark.parametrize("text, accepted", [
    ('{"page":"a"}', True), (' \n{"page":"a"}\t', True), ("{}", True), ('{"page":"a"}{"page":"b"}', False), ('{"page":"p"}}', False),
    ('{"page":"p"} x }', False), ('{"a":1},{"b":2}', False), ('{"a":1}] [{"b":1}', False), ("[1]", False), ("null", False), ("", False), (None, False),
    ('{"a":1', False)])
def test_exactly_one_object(spark, text, accepted):
    row = spark.createDataFrame([(text,)], "value string").select(parse_object(F.col("value")).isNotNull().alias("ok")).first()
    assert row.ok is accepted


def test_only_decimal_text_is_a_number(spark):
    texts = ["1", " -2.5e3 ", ".5", "12d", "0x1p3", "NaN", "Infinity", ""]
    rows = spark.createDataFrame([(f'{{"x":"{t}"}}',) for t in texts], "value string")
    value, _ = double_field(parse_object(F.col("value")), "x")
    assert [r.v for r in rows.select(value.alias("v")).collect()] == [1.0, -2500.0, 0.5, None, None, None, None, None]


def test_times_outside_the_calendar_are_set_aside(spark):
    rows = spark.createDataFrame([("9223372036854775807", "a"), ("1767225600000", "b"), ("x", "c"), (None, "d")], "time string, openid string")
    assert [r.events for r in access.daily_visitors(rows).collect()] == [1]
