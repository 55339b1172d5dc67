"""Plans that train and apply each model on the tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyshelf.models import genre
from tallyshelf.models.forecast import forecast_sales
from tallyshelf.models.recommend import recommend
from tallyshelf.models.retention import predict_retention
from tallyshelf.models.segments import segment
from tallyshelf.models.unusual import score_sales
from tallyshelf.operators.validation import classify_sales
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.scratch import materialize
from tallyshelf.sources.store import TableStore


def predict_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each book's genre with its own label held out, and save the model to ``output_dir`` for reuse."""
    features_df = materialize(
        genre.extract_book_features(Dataset(spark, data_dir).read("books_feed")),
        "book-words",
    )
    with TableStore(spark, output_dir).update() as update:
        update.replace(genre.GENRE_MODEL, genre.train(features_df))
    return genre.predict(
        features_df, update.read(genre.GENRE_MODEL), trained_on_these=True
    )


def recommend_books(
    spark: SparkSession, data_dir: str, today: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend five books per client, excluding books the client purchased before ``today``."""
    return recommend(
        Dataset(spark, data_dir).read("sales_fact").filter(col("sale_date") < today)
    )


def forecast_daily_sales(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Return a four-week forecast of daily sales per country, alongside the actuals."""
    return forecast_sales(Dataset(spark, data_dir).read("sales_fact"), start)


def segment_clients(
    spark: SparkSession, data_dir: str, today: date = date(2025, 1, 1)
) -> DataFrame:
    """Group clients into five segments by recency, frequency and monetary value (RFM)."""
    return segment(Dataset(spark, data_dir).read("sales_fact"), today)


def predict_client_return(
    spark: SparkSession, data_dir: str, today: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each client's probability of a repeat purchase in the quarter starting on ``today``."""
    return predict_retention(
        Dataset(spark, data_dir).read("sales_fact"), today, timedelta(days=92)
    )


def score_unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for incoming sales that pass validation, and flag the outliers."""
    dataset = Dataset(spark, data_dir)
    return score_sales(
        classify_sales(dataset.deliveries()).filter("reason IS NULL"),
        dataset.read("sales_fact"),
    )
