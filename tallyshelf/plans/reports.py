"""Plans that produce the XML reports as DataFrames and as files."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators import reports
from tallyshelf.operators.upsert import compute_net_changes, prepare_load
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.scratch import new_scratch_path
from tallyshelf.sources.xml_files import read_reports, write_reports


def report_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each sale as one XML element with all twelve fact columns."""
    return reports.sale_pieces(
        Dataset(spark, data_dir).read_spread("sales_fact"), reports.FLAT
    )


def report_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render sales nested by client, one XML fragment per sale."""
    return reports.sale_pieces(
        Dataset(spark, data_dir).read_spread("sales_fact"), reports.BY_CLIENT
    )


def report_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render sales nested by book and then client, one XML fragment per sale."""
    return reports.sale_pieces(
        Dataset(spark, data_dir).read_spread("sales_fact"), reports.BY_BOOK
    )


def report_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render sales nested by country, one XML fragment per sale."""
    return reports.sale_pieces(
        Dataset(spark, data_dir).read_spread("sales_fact"), reports.BY_COUNTRY
    )


def client_sales_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sales as paginated arrays of typed structs, for non-XML consumers."""
    return reports.sale_pages(
        Dataset(spark, data_dir).read("sales_fact"), reports.BY_CLIENT
    )


def xml_reports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four reports as XML files and read them back as typed rows."""
    reports_path = write_reports(
        Dataset(spark, data_dir).read("sales_fact"),
        output_dir or new_scratch_path(spark, "reports"),
    )
    return read_reports(spark, reports_path)


def stale_report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the client, book and country report sections that become stale after upserting the batches."""
    dataset = Dataset(spark, data_dir)
    fact_df = dataset.read("sales_fact")
    return reports.stale_sections(
        fact_df, compute_net_changes(fact_df, prepare_load(*dataset.feeds()).writes)
    )
