"""Genre classification from a book's title, description and author, using multinomial naive Bayes.

The model is a table of counts, so training is a single aggregation and the vocabulary size is unbounded. A book
from the training set is scored with its own counts subtracted. This is exactly equivalent to training without it,
so the predictions provide leave-one-out cross-validation at no extra cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
)

from tallyshelf.functions.scores import deterministic_sum
from tallyshelf.operators.catalogue import get_latest_listings
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import LONG, TEXT, schema
from tallyshelf.sources.store import Table

# Document frequency of each word per genre. Unlabelled books only contribute to the vocabulary.
GENRE_MODEL = Table("genre_model", schema(word=TEXT, genre=TEXT, books=LONG))

SMOOTHING = 0.5

# Sentinel token added to every book so that it joins to every genre. Its counts are the number of books per genre.
_ALL_BOOKS_TOKEN = ""


def extract_book_features(books: DataFrame) -> DataFrame:
    """Return ``book_id``, ``given_genre`` (null if blank) and distinct ``words`` per book's latest unique listing."""
    text = lower(concat_ws(" ", "title", "descr"))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    special_tokens = array(concat(lit("by:"), "author"), lit(_ALL_BOOKS_TOKEN))
    return get_latest_listings(books, ["title", "descr", "author", "genre"]).select(
        "book_id",
        nullif("genre", lit("")).alias("given_genre"),
        array_union(words, special_tokens).alias("words"),
    )


def train(features: DataFrame) -> DataFrame:
    """Count books per word and genre to produce the rows of ``GENRE_MODEL``."""
    words = features.select(
        explode("words").alias("word"), col("given_genre").alias("genre")
    )
    return words.groupBy("word", "genre").agg(count("*").alias("books"))


def predict(
    features: DataFrame, model: DataFrame, trained_on_these: bool = False
) -> DataFrame:
    """Return each book's ``predicted_genre``, which is null only if the model contains no other labelled book.

    Set ``trained_on_these`` if ``model`` was trained on ``features``, to exclude each book's own label.
    """
    own_count = f"int({trained_on_these} AND genre <=> given_genre)"
    vocab_size = model.select("word").distinct().count()
    labelled_counts = model.filter("genre IS NOT NULL")
    genre_totals = labelled_counts.groupBy("genre").agg(
        F.max("books").alias("genre_books"), F.sum("books").alias("genre_words")
    )
    words = features.selectExpr(
        "book_id", "given_genre", "size(words) AS length", "explode(words) AS word"
    )
    evidence = (
        skew_join(words, labelled_counts, ["word"], "left")
        .groupBy("book_id", "given_genre", "length", "genre")
        .agg(
            deterministic_sum(f"log1p((books - {own_count}) / {SMOOTHING}D)").alias(
                "evidence"
            )
        )
    )
    log_prior = f"ln(genre_books - {own_count})"
    log_norm = (
        f"length * ln(genre_words - {own_count} * length + {SMOOTHING * vocab_size}D)"
    )
    candidate = expr(
        f"if(genre_books > {own_count}, struct({log_prior} + evidence - {log_norm}, genre), NULL)"
    )
    return (
        skew_join(evidence, genre_totals, ["genre"], "left")
        .groupBy("book_id", "given_genre")
        .agg(F.max(candidate)["genre"].alias("predicted_genre"))
    )
