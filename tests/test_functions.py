"""Tests for scalar functions, using plain Python as the reference implementation."""

import itertools
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from tallyshelf.functions import text
from tallyshelf.functions.amounts import gross_amount, net_amount
from tallyshelf.functions.draws import random_int_between, permute_id
from tallyshelf.schemas import TEXT, schema
from tallyshelf.session import create_control_df, run_concurrently


def evaluate(spark, column, inputs):
    df = create_control_df(
        spark, [{"value": value} for value in inputs], schema(value=TEXT)
    )
    return [result for (result,) in df.select(column).collect()]


def test_rtrim_removes_only_trailing_spaces(spark):
    assert evaluate(
        spark, text.rtrim_column("value"), [None, " 01  ", "a\t", "   "]
    ) == ["", " 01", "a\t", ""]


def test_max_length_counts_characters_before_trimming(spark):
    inputs = [None, "żżż", "\N{BOOKS}" * 3, "abc ", "żżżż"]
    assert evaluate(spark, text.exceeds_max_length("value", 3), inputs) == [
        False,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_matches_reference_pattern(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("+-.1e0 ,\n", repeat=length)
    ]
    inputs += [
        "9" * 12 + "." + "9" * 6,
        "9" * 13,
        "1." + "1" * 7,
        "NaN",
        "Infinity",
        "1d",
    ]
    number_pattern = re.compile(r"[+-]?[0-9]{1,12}(\.[0-9]{1,6})?")
    expected = [
        Decimal(value) if number_pattern.fullmatch(value.rstrip(" ")) else None
        for value in inputs
    ]
    assert evaluate(spark, text.to_number("value"), inputs) == expected


def test_valid_ids(spark):
    valid = ["0", "-0", "+5", "007", "2147483647", "7 "]
    invalid = ["-1", "1.0", "abc", "2147483648", " 1", "", None]
    assert evaluate(spark, text.is_valid_id("value"), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-01",
        "2024",
        "2024-01-01T",
        " 2024-01-01",
        None,
    ]
    expected = [date.fromisoformat(value) for value in valid] + [None] * len(invalid)
    assert evaluate(spark, text.to_date("value"), valid + invalid) == expected
    assert evaluate(spark, text.month_key("value"), valid) == [
        "202402",
        "000101",
        "158210",
        "999912",
    ]


def test_amounts_are_exact_and_round_half_away_from_zero(spark):
    inputs = [
        f"{sign}{integer_part}.50" for sign in "+-" for integer_part in range(200)
    ] + ["999999999999.999999"]
    amount = text.to_number("value")
    factor = lit(Decimal("0.23"))

    def compute_expected(multiplier):
        return [
            (Decimal(value) * Decimal(multiplier)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            for value in inputs
        ]

    assert evaluate(spark, gross_amount(amount, factor), inputs) == compute_expected(
        "1.23"
    )
    assert evaluate(spark, net_amount(amount, factor), inputs) == compute_expected(
        "0.23"
    )


def test_random_int_between_is_uniform_over_inclusive_range(spark):
    counts = dict(
        spark.range(50_000)
        .groupBy(random_int_between(3, 7, "id", 1, "test"))
        .count()
        .collect()
    )
    assert sorted(counts) == [3, 4, 5, 6, 7]
    assert all(abs(count - 10_000) < 400 for count in counts.values())


def test_permuted_ids_never_collide(spark):
    ids_df = spark.range(1, 1_000_001).select(permute_id("id", seed=3).alias("id"))
    distinct_count, min_id, max_id = ids_df.agg(
        count_distinct("id"), F.min("id"), F.max("id")
    ).first()
    assert distinct_count == 1_000_000
    assert 1 <= min_id < 50_000 and text.MAX_ID - 50_000 < max_id <= text.MAX_ID


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
