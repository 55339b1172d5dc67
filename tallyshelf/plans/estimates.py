"""Plans for sketch-based approximations and audit sampling."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators import sketches
from tallyshelf.operators.sampling import stratified_sample
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.store import TableStore


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a client sketch per country and month, and estimate distinct clients at three aggregation levels."""
    sketches_df = sketches.client_sketches(Dataset(spark, data_dir).read("sales_fact"))
    return sketches.estimate_distinct_clients(
        TableStore(spark, output_dir).save("client_sketches", sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the gross amount per country."""
    return sketches.estimate_gross_quantiles(
        Dataset(spark, data_dir).read("sales_fact")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best-selling books (heavy hitters) in the sales feed."""
    return sketches.estimate_best_sellers(Dataset(spark, data_dir).read("sales_feed"))


def approx_known_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of fact table IDs and use it to separate definitely new sales from possible corrections."""
    dataset = Dataset(spark, data_dir)
    bloom_df = TableStore(spark, output_dir).save(
        "sale_id_filter", sketches.build_id_bloom_filter(dataset.read("sales_fact"))
    )
    return sketches.probe_id_bloom_filter(dataset.read("sales_feed"), bloom_df)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible 1% sample of sales, stratified by country and month, for manual audit."""
    return stratified_sample(Dataset(spark, data_dir).read("sales_fact"), seed=seed)
