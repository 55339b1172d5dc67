"""Staging table constraints: not null, not blank (where required) and maximum length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, isnull, lit, named_struct, when

from tallyshelf.functions.text import is_blank, exceeds_max_length
from tallyshelf.schemas import Feed, Field


def first_constraint_violation(field: Field) -> Column:
    """Return a field's first violation (``null``, ``too_wide`` or ``blank``), or null if the value is valid."""
    violation = when(isnull(field.name), "null").when(
        exceeds_max_length(field.name, field.width), "too_wide"
    )
    return (
        violation
        if field.may_be_blank
        else violation.when(is_blank(field.name), "blank")
    )


def find_constraint_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each distinct value that violates a constraint, per batch and column, with its row count."""
    checks = [
        named_struct(
            lit("column_name"),
            lit(field.name),
            lit("problem"),
            first_constraint_violation(field),
            lit("bad_value"),
            field.name,
        )
        for field in feed.fields
    ]
    return (
        df.select(lit(feed.name).alias("feed"), "batch_id", inline(array(*checks)))
        .filter("problem IS NOT NULL")
        .groupBy("feed", "batch_id", "column_name", "problem", "bad_value")
        .agg(count("*").alias("bad_rows"))
    )
