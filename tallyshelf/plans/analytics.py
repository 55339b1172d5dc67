"""Exact analytical queries over the sales fact table."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators import summaries
from tallyshelf.operators.baskets import find_copurchased_pairs
from tallyshelf.operators.identity import resolve_client_identities, similar_names
from tallyshelf.operators.purchase_graph import compute_book_pagerank
from tallyshelf.sources.dataset import Dataset


def vat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net, tax and gross by country, month and tax rate."""
    return summaries.compute_vat_totals(Dataset(spark, data_dir).read("sales_fact"))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by country, year and month, with subtotals and a grand total."""
    return summaries.compute_rollup_totals(Dataset(spark, data_dir).read("sales_fact"))


def top_books_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten books by net revenue in each country and month."""
    return summaries.rank_top_books(Dataset(spark, data_dir).read("sales_fact"))


def client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's monthly purchases, with running totals."""
    return summaries.build_monthly_statements(
        Dataset(spark, data_dir).read("sales_fact")
    )


def genre_author_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by genre and author, which are only available in the catalogue."""
    dataset = Dataset(spark, data_dir)
    return summaries.revenue_by_genre_and_author(
        dataset.read("sales_fact"), dataset.read("books_feed")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price deviates from the book's median by more than 50%."""
    return summaries.find_price_outliers(Dataset(spark, data_dir).read("sales_fact"))


def books_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of books bought by the same client on the same day, with their lift."""
    return find_copurchased_pairs(Dataset(spark, data_dir).read("sales_fact"))


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client names within a case-insensitive edit distance of 1, which can split one client in reports."""
    return similar_names(Dataset(spark, data_dir).read("sales_fact"))


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve clients whose name or tax id changed to a single identity."""
    return resolve_client_identities(Dataset(spark, data_dir).read("sales_fact"))


def book_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank books by PageRank on the client-book graph, so that one wholesaler's volume does not dominate."""
    return compute_book_pagerank(Dataset(spark, data_dir).read("sales_fact"))
