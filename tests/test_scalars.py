"""Tests for strict casting: strings convert only if they exactly match the type's format."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    TimestampNTZType,
)

from layerflow.functions.columns import sql_string_literal
from layerflow.functions.scalars import TimeFormats, try_cast_text
from tests.support import create_df

MONTH_FIRST_FORMATS = TimeFormats("MM-dd-yyyy HH:mm:ss")

VALID_VALUES_BY_TYPE = {
    LongType(): {"007": 7, "+5": 5, "-9223372036854775808": -(2**63)},
    DoubleType(): {
        "1.": 1.0,
        ".5": 0.5,
        "-2e3": -2000.0,
        "9223372036854775808": 2.0**63,
    },
    BooleanType(): {"TRUE": True, "false": False},
    DateType(): {"2024-02-29": date(2024, 2, 29)},
    TimestampNTZType(): {"03-10-2024 02:30:00": datetime(2024, 3, 10, 2, 30)},
}
INVALID_VALUES_BY_TYPE = {
    LongType(): ["9223372036854775808", " 1", "1\n", "1.0", "١٢", "", "-"],
    DoubleType(): ["NaN", "Infinity", "1d", "0x1p3", "1,5", "."],
    BooleanType(): ["y", "1", "true "],
    DateType(): ["2023-02-29", "2024-2-1", "2024-02-01 00:00:00"],
    TimestampNTZType(): [
        "02-30-2024 00:00:00",
        "13-01-2024 00:00:00",
        "01-01-2024 24:00:00",
        "01-01-2024 23:59:60",
        "1-1-2024 00:00:00",
        "2024-01-01 00:00:00",
    ],
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", VALID_VALUES_BY_TYPE, ids=str)
def test_casts_only_strictly_formatted_values(spark, setting, data_type, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    # The valid timestamp falls in this time zone's daylight saving time gap.
    setting("spark.sql.session.timeZone", "America/New_York")
    expected = VALID_VALUES_BY_TYPE[data_type] | dict.fromkeys(
        [*INVALID_VALUES_BY_TYPE[data_type], None]
    )
    input_df = create_df(spark, zip(expected), "text string")
    result_df = input_df.selectExpr(
        "text", try_cast_text("text", data_type, MONTH_FIRST_FORMATS)
    )
    assert dict(result_df.collect()) == expected


def test_formats_with_month_names_fall_back_to_spark_parser(spark):
    input_df = create_df(spark, [("5 Mar 2024",), ("soon",)], "text string")
    result_df = input_df.selectExpr(
        try_cast_text("text", DateType(), TimeFormats(date="d MMM yyyy"))
    )
    assert [day for (day,) in result_df.collect()] == [date(2024, 3, 5), None]


@pytest.mark.parametrize(
    "text", ["it's", "a\\nb", "${spark.app.name}", "100\\%", "\\u0041", "$1"]
)
def test_sql_string_literal_preserves_special_characters(spark, text):
    assert spark.sql(f"SELECT {sql_string_literal(text)}").first()[0] == text
