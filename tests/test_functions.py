"""Edge-case tests for column expressions. All malformed JSON is synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import array, col, isnotnull

from tenderloom.functions import documents, lists, numbers, text, times


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_text_cases(spark, expression, cases):
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, "x string", [(case,) for case in cases], expression),
            )
        )
        == cases
    )


def assert_json_cases(spark, expression, cases):
    parsed_df = documents.with_parsed_json(
        spark.createDataFrame([(case,) for case in cases], "x string"), "x"
    )
    assert dict(parsed_df.select("x", expression).collect()) == cases


def test_parses_only_iso_dates_and_timestamps(spark):
    valid = {
        "2026-03-01": datetime(2026, 3, 1),
        "20260301": datetime(2026, 3, 1),
        "20260110T101010Z": datetime(2026, 1, 10, 10, 10, 10),
        "20260110T1010-03": datetime(2026, 1, 10, 13, 10),
        "2026-01-10T10Z": datetime(2026, 1, 10, 10),
        "2026-01-10T10:10:10,5+01:00": datetime(2026, 1, 10, 9, 10, 10, 500_000),
        "2026-03-01T10:20": datetime(2026, 3, 1, 10, 20),
        "2026-03-01T10:20+03:00": datetime(2026, 3, 1, 7, 20),
        "2026-03-01T00:00:00-0130": datetime(2026, 3, 1, 1, 30),
        "2026-03-01T10:20:30.25Z": datetime(2026, 3, 1, 10, 20, 30, 250_000),
    }
    invalid = [None, "", "2026", "2026-3-1", "2026-02-30", "01.03.2026"]
    invalid += [
        " 2026-03-01",
        "2026-03-01\n",
        "2026-03-01T25:00",
        "2026-0301",
        "20260301T",
    ]
    assert_text_cases(
        spark, times.parse_iso_timestamp(col("x")), valid | dict.fromkeys(invalid)
    )


def test_shift_month_crosses_year_boundaries():
    assert times.shift_month(date(2026, 1, 31), -1) == date(2025, 12, 1)
    assert times.shift_month(date(2025, 12, 5), 13) == date(2027, 1, 1)


def test_parses_leading_integer(spark):
    cases = {
        "77abc": 77,
        " 077": 77,
        "\t+5.9": 5,
        "-3": -3,
        "x7": 0,
        "": 0,
        None: 0,
        "2147483648": 0,
    }
    assert_text_cases(spark, text.parse_leading_integer("x"), cases)


def test_extract_words_ignores_case_and_punctuation(spark):
    cases = {
        "Бумага, «А4»_№ 5!": ["бумага", "а4", "5"],
        "İzmir": ["İzmir".lower()],
        "?! \U0001f600": [],
        None: None,
    }
    assert_text_cases(spark, text.extract_words("x"), cases)


def test_format_thousands_rounds_half_away_from_zero(spark):
    cases = {
        "0": "0",
        "999.49": "999",
        "999.50": "1 000",
        "12344.50": "12 345",
        "-1234566.50": "-1 234 567",
    }
    assert_text_cases(
        spark, text.format_thousands(col("x").cast("decimal(20,2)")), cases
    )


def test_document_must_be_exactly_one_json_value(spark):
    valid = dict.fromkeys(["[]", " {} ", "null", '{"a": 1, "a": 2}'], True)
    invalid = dict.fromkeys(
        [None, "", " ", "[1", "[1]]", "[1][2]", "1,2", "404 Not Found", "{'a': 1}"],
        False,
    )
    assert_json_cases(spark, isnotnull("document"), valid | invalid)


def test_decimal_parsing_preserves_precision(spark):
    valid = {
        "123456789012345678.91": "123456789012345678.91",
        '"-0.005"': "-0.01",
        "1.005": "1.01",
        "1.5e7": "15000000.00",
        "100.004" + "9" * 39: "100.00",
        "-1234567890123456789.1e-1": "-123456789012345678.91",
    }
    invalid = [
        '"1.5e7"',
        '"+1"',
        '"1."',
        '" 1"',
        '"12 500,00"',
        '""',
        "true",
        "[1]",
        "null",
        "1e30",
        "1" + "0" * 18,
    ]
    cases = {
        f'{{"v": {value}}}': expected
        for value, expected in (valid | dict.fromkeys(invalid)).items()
    }
    assert_json_cases(
        spark, documents.DOCUMENT["v"].decimal("decimal(20,2)").cast("string"), cases
    )


def test_json_parsing_preserves_arbitrary_length_numbers_and_strings(spark):
    digits = "1234567890" * 4
    record = f'{{"a":"\\":{digits},","b":[{digits},2.5],"c":-0.{digits},"d":"{"x" * 100_000}"}}'
    document = documents.DOCUMENT
    assert_json_cases(
        spark,
        document.json(),
        {record: record, f"[0{digits}]": None, f"{{{digits}:1}}": None},
    )
    assert_json_cases(spark, document["b"].texts(), {record: [digits, "2.5"]})
    assert_json_cases(
        spark,
        array(document["a"].is_string(), document["c"].is_string()),
        {record: [True, False]},
    )


def test_integer_parsing_rejects_fractions_and_overflow(spark):
    expected = {
        "77": 77,
        '"077"': 77,
        "77.0": 77,
        "-2147483648": -(2**31),
        "77.5": None,
        "2147483648": None,
    }
    cases = {f'{{"v": {value}, "V": 1}}': number for value, number in expected.items()}
    assert_json_cases(spark, documents.DOCUMENT["v"].integer(), cases)


def test_dumping_pct_matches_exact_arithmetic(spark):
    def compute_exact_pct(price, start_price):
        tenths = (
            math.floor(
                1000 * (1 - Fraction(price) / Fraction(start_price)) + Fraction(1, 2)
            )
            if start_price > 0
            else None
        )
        return None if tenths is None or tenths < -99_999 else Decimal(tenths) / 10

    rng = random.Random(1)
    pairs = [
        (112_250, 100_000),
        (87_750, 100_000),
        (100_999.5, 1000),
        (100_999.51, 1000),
    ]
    pairs += [(1e17, 1e-12), (5, 0), (5, -1)]
    pairs += [
        (rng.randrange(1, 10**5) / 100, rng.choice([200, 0.125, 333.33, 1e15]))
        for _ in range(500)
    ]
    rows = [
        (Decimal(str(price)), Decimal(str(start_price))) for price, start_price in pairs
    ]
    schema = f"price decimal(20,2), start {numbers.START_PRICE_TYPE}"
    actual = evaluate(
        spark, schema, rows, numbers.dumping_pct(col("price"), col("start"))
    )
    assert actual == [compute_exact_pct(*row) for row in rows]


def test_mean_price_avoids_double_rounding_for_large_groups(spark):
    count = 10**11
    rows = [
        (Decimal("0.005") * count + Decimal(delta), count) for delta in ("-0.01", "0")
    ]
    rows += [(Decimal("-0.01"), 2), (None, 0)]
    means = evaluate(
        spark,
        "total decimal(30,2), n long",
        rows,
        numbers.mean_price(col("total"), col("n")),
    )
    assert means == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]


def test_explode_flags_count_arrays_and_distinct_elements(spark):
    df = spark.createDataFrame(
        [([None, "b", "a", "b", ""],), ([None],), (None,)], "entries array<string>"
    )
    counts_df = lists.explode_non_null(df, "entries", "e").selectExpr(
        "count(*)", "count_if(e_is_first)", "count_if(e_leads)"
    )
    assert tuple(counts_df.first()) == (4, 3, 1)
