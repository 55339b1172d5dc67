"""Plans that query the history of catalogue snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators import catalogue
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.store import TableStore


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books added, removed or changed between consecutive catalogue snapshots."""
    return catalogue.detect_catalogue_changes(
        Dataset(spark, data_dir).read("books_feed")
    )


def catalogue_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each book's price and tax rate history, which would otherwise be lost when the catalogue is overwritten."""
    history_df = catalogue.price_history(Dataset(spark, data_dir).read("books_feed"))
    return TableStore(spark, output_dir).save("price_history", history_df)


def price_at_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price with the catalogue covering its sale date, to diagnose late-arriving sale failures."""
    dataset = Dataset(spark, data_dir)
    return catalogue.compare_prices_at_sale_date(
        *dataset.feeds(), dataset.read("feed_batches")
    )


def orphan_sales_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country and tax rate in other catalogues for sales dropped because they have no matching book."""
    return catalogue.recover_orphan_sales(*Dataset(spark, data_dir).feeds())


def unsold_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List books in the current catalogue that have no sales and are therefore missing from all reports."""
    dataset = Dataset(spark, data_dir)
    return catalogue.find_unsold_books(
        dataset.read("books_feed"),
        dataset.read("sales_feed"),
        dataset.read("sales_fact"),
    )
