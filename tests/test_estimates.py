"""Check that estimates stay within their error bounds, on inputs large enough to make the sketches lossy."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from tallyshelf.operators import sketches
from tallyshelf.operators.sampling import stratified_sample
from tallyshelf.plans import estimates
from tests.support import rows, sale, stored


@pytest.fixture(scope="module")
def fact(spark):
    """Synthetic sales skewed by country: one large country, one small and one with a single sale."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "string(id) AS sales_id",
        "CASE WHEN id = 0 THEN '' WHEN id % 1000 = 1 THEN 'small' ELSE 'large' END AS country",
        "string(id % 3) AS sale_month",
        "string(id % 70001 DIV 10) AS client_name",
        "string(id % 70001 % 10) AS client_nip",
        "CAST(pmod(hash(id), 100000) / 100 - 50 AS decimal(18,2)) AS brutto_value",
    )


def test_distinct_client_estimates_are_within_five_percent_at_every_rollup_level(fact):
    exact_df = fact.rollup("country", "sale_month").agg(
        count("*"), count_distinct("client_name", "client_nip")
    )
    estimated_df = sketches.estimate_distinct_clients(
        sketches.client_sketches(fact)
    ).drop("level")
    assert rows(estimated_df) == [
        (*group, pytest.approx(client_count, rel=0.05, abs=2))
        for *group, client_count in rows(exact_df)
    ]


def test_approx_distinct_clients_labels_rollup_levels_and_writes_reusable_sketches(
    spark, dataset, tmp_path
):
    purchases = [
        ("PL", 1, "A"),
        ("PL", 1, "A"),
        ("PL", 1, "B"),
        ("PL", 2, "A"),
        ("DE", 1, "C"),
    ]
    sales = [
        stored(str(n), date(2024, m, 1), country=c, client_name=name)
        for n, (c, m, name) in enumerate(purchases)
    ]
    estimated_df = estimates.approx_distinct_clients(
        spark, dataset(sales_fact=sales).folder, str(tmp_path)
    )
    assert rows(estimated_df) == [
        ("all", None, None, 5, 3),
        ("country", "DE", None, 1, 1),
        ("country", "PL", None, 4, 2),
        ("month", "DE", "202401", 1, 1),
        ("month", "PL", "202401", 3, 2),
        ("month", "PL", "202402", 1, 1),
    ]
    stored_sketches_df = spark.read.parquet(str(tmp_path / "client_sketches" / "*"))
    assert rows(sketches.estimate_distinct_clients(stored_sketches_df)) == rows(
        estimated_df
    )


def test_quantiles_are_observed_values_within_rank_error(fact):
    cents_by_country = (
        fact.selectExpr("country", "bigint(brutto_value * 100) AS cents")
        .toPandas()
        .groupby("country")
        .cents
    )
    quantiles = sketches.estimate_gross_quantiles(fact).collect()
    assert len(quantiles) == 15
    for country, percentile, sale_count, gross in quantiles:
        cents = cents_by_country.get_group(country).to_numpy()
        estimate = int(gross * 100)
        assert sale_count == len(cents) and estimate in cents
        assert np.mean(cents < estimate) <= percentile / 100 + 0.002
        assert np.mean(cents <= estimate) >= percentile / 100 - 0.002


def test_quantile_sketch_preserves_precision_at_max_magnitude(spark, dataset):
    data = dataset(sales_fact=[stored(brutto_value="-9999999999999999.99")])
    gross_amounts = {
        row.gross
        for row in estimates.approx_amount_quantiles(spark, data.folder).collect()
    }
    assert gross_amounts == {Decimal("-9999999999999999.99")}


def test_best_sellers_are_detected_in_long_tail_distribution(spark):
    book_id_expr = "CASE WHEN id % 3 = 0 THEN 'top ' WHEN id % 498 = 1 THEN 'just in' WHEN id % 1002 = 2 THEN 'just out'"
    sales_df = spark.range(600_000, numPartitions=6).selectExpr(
        f"{book_id_expr} ELSE string(id) END AS book_id"
    )
    blank_ids_df = spark.range(9_000).selectExpr("if(id % 2 = 0, ' ', NULL)")
    assert rows(sketches.estimate_best_sellers(sales_df.union(blank_ids_df))) == [
        ("just in", pytest.approx(1205, abs=600), 600_000),
        ("top", pytest.approx(200_000, abs=600), 600_000),
    ]


def test_known_sales_filter_has_no_false_negatives_and_few_false_positives(
    spark, dataset
):
    incoming_sales = [sale(str(n)) for n in range(10_000, 40_000)] + [
        sale("10000 "),
        sale(" "),
        sale(None),
    ]
    data = dataset(
        sales_fact=[stored(str(n)) for n in range(20_000)], sales_feed=incoming_sales
    )
    result_pdf = estimates.approx_known_sales(spark, data.folder).toPandas()
    is_stored = result_pdf.sales_id.astype(int) < 20_000
    assert (len(result_pdf), result_pdf.row_count.sum()) == (30_000, 30_001)
    assert result_pdf.maybe_stored[is_stored].all()
    assert result_pdf.maybe_stored[~is_stored].mean() < 0.02


def test_stratified_sample_is_exactly_sized_unbiased_and_deterministic(fact):
    sample_pdf = stratified_sample(fact).toPandas()
    population_pdf = fact.toPandas()
    strata = population_pdf.groupby(["country", "sale_month"])
    sampled_strata = sample_pdf.groupby(["country", "sale_month"])
    for key, size in strata.size().items():
        assert sorted(sampled_strata.get_group(key).draw_no) == list(
            range(1, math.ceil(size / 100) + 1)
        )
        assert set(sampled_strata.get_group(key).group_rows) == {size}
    for sort_columns in (["brutto_value", "sales_id"], ["sales_id"]):
        sorted_ids = (
            population_pdf.sort_values(sort_columns)
            .groupby(["country", "sale_month"])
            .sales_id
        )
        percentile_ranks = (
            (sorted_ids.cumcount() + 0.5) / sorted_ids.transform("size")
        ).sort_index()
        assert abs(
            percentile_ranks[population_pdf.sales_id.isin(sample_pdf.sales_id)].mean()
            - 0.5
        ) < 1.5 / math.sqrt(len(sample_pdf))

    assert rows(stratified_sample(fact.repartition(5, "brutto_value"))) == rows(
        stratified_sample(fact)
    )
    assert rows(stratified_sample(fact, seed=2)) != rows(stratified_sample(fact))
