"""Read and write the XML report files.

Each report has its own folder. Concatenated in name order, its part files form one UTF-8 document with a single root
and no whitespace between tags. Spark's XML source is unsuitable for both writing and reading: it writes a root element
into every part file, and it reads each parent element, however large, as a single row.

Uncompressed, the four reports are about fifty times the size of the fact table, so the parts of a large report are
gzipped and named ``*.gz``. Concatenated in name order, they form one gzip file of the same document.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_xml,
    inline,
    instr,
    isnotnull,
    last,
    lit,
    max_by,
    regexp_substr,
    substr,
    when,
)
from pyspark.sql.types import StructType

from tallyshelf.functions.xml import XML_NAMES
from tallyshelf.operators.reports import REPORTS, Report, document
from tallyshelf.schemas import FACT_COLUMNS, FACT_SCHEMA, schema
from tallyshelf.session import releasing_shuffles, run_concurrently
from tallyshelf.sources.editions import new_edition
from tallyshelf.sources.records import SPLIT_KEY, read_records
from tallyshelf.sources.scratch import materialize

# Spark pads part numbers to five digits. With more parts, their names would no longer sort in order.
_MAX_PART_FILES = 100_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# A report with this many sales is about 16 MB uncompressed.
MAX_UNCOMPRESSED_SALES = 50_000
# XML tags are highly repetitive, so a fast compression level is sufficient.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_report(
    fact: DataFrame, report: Report, edition: str, compress: bool = False
) -> None:
    """Write one report to the new folder ``<edition>/<report name>``, gzipping the parts if ``compress`` is set."""
    for setting in _PARTITION_SETTINGS:
        if int(fact.sparkSession.conf.get(setting, None) or 0) > _MAX_PART_FILES:
            raise ValueError(
                f"{setting} must be at most {_MAX_PART_FILES} for a report's parts to sort by name"
            )
    # The text writer requires a line separator. Every row ends with ">", so strip it and use it as the separator.
    xml_df = document(fact, report).selectExpr(
        "string(substring(binary(xml), 1, octet_length(xml) - 1))"
    )
    writer = xml_df.write.options(
        maxRecordsPerFile=0, **(_GZIP_OPTIONS if compress else {})
    )
    writer.text(f"{edition}/{report.name}", lineSep=">")


def write_reports(fact: DataFrame, folder: str, compress: bool | None = None) -> str:
    """Replace the four reports in ``folder`` with a new edition, and return its path.

    All four reflect the same snapshot of the fact table, because a DataFrame's file list is fixed when it is created.
    If ``compress`` is ``None``, they are compressed when ``fact`` has more than ``MAX_UNCOMPRESSED_SALES`` rows.
    """
    if compress is None:
        compress = fact.count() > MAX_UNCOMPRESSED_SALES
    with releasing_shuffles(fact.sparkSession), new_edition(
        fact.sparkSession, folder
    ) as edition:
        run_concurrently(
            fact.sparkSession,
            *[partial(write_report, fact, r, edition, compress) for r in REPORTS],
        )
    return edition


def _parse_element(
    element: Column, attributes: Sequence[str], children: Sequence[str] = ()
) -> Column:
    """Parse one XML element into a struct of fact columns with their declared types."""
    fields = {f"_{XML_NAMES[name]}": FACT_SCHEMA[name] for name in attributes}
    fields |= {XML_NAMES[name]: FACT_SCHEMA[name] for name in children}
    xml_schema = schema(**{tag: field.dataType for tag, field in fields.items()})
    options = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}
    return from_xml(element, xml_schema, options).cast(
        StructType(list(fields.values()))
    )


def _read_parsed_records(
    spark: SparkSession, report: Report, edition: str
) -> DataFrame:
    """Split the document on each sale's end tag and parse the resulting records.

    Each row has a ``sale`` column and one column per parent tag, which is set if that parent opens in the record.
    """
    end_tag = f"</{report.sale_tag}>"
    sale_start = instr(
        "value", f"<{report.sale_tag}{' ' if report.sale_attributes else '>'}"
    )
    # The last record of a part file may contain only parent tags.
    sale = when(sale_start > 0, concat(substr("value", sale_start), lit(end_tag)))
    columns = {
        "report": lit(report.name),
        "sale": _parse_element(sale, report.sale_attributes, report.sale_children),
    }
    for level in report.levels:
        start_tag = regexp_substr("value", lit(f"<{level.tag} [^>]*"))
        columns[level.tag] = _parse_element(concat(start_tag, lit("/>")), level.keys)
    return (
        read_records(spark, [f"{edition}/{report.name}"], end_tag)
        .withColumns(columns)
        .drop("value")
    )


def _forward_fill(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten the ``sale`` struct and forward-fill nulls in ``columns`` in document order.

    Values are filled within each split. A split that begins inside a parent element gets its initial values from a
    summary with one row per split, so no task has to hold an entire parent. Splits in which no parent opens are
    not shuffled.
    """
    preceding_splits = (
        Window.partitionBy("report")
        .orderBy(*SPLIT_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = (
        records.groupBy("report", *SPLIT_KEY)
        .agg(
            *[
                max_by(name, when(isnotnull(name), col("position"))).alias(name)
                for name in columns
            ]
        )
        .select(
            "report",
            *SPLIT_KEY,
            count("*").over(preceding_splits).alias("split_no"),
            expr(" OR ".join(f"{name} IS NOT NULL" for name in columns)).alias(
                "has_parents"
            ),
            *[
                last(name, ignorenulls=True).over(preceding_splits).alias(f"_{name}")
                for name in columns
            ],
        )
    )
    splits = materialize(splits, "report-splits")
    indexed_df = records.join(
        splits.select(*SPLIT_KEY, "split_no", "has_parents"), list(SPLIT_KEY)
    )
    with_parents, without_parents = (
        indexed_df.filter(condition).select("split_no", "position", "sale.*", *columns)
        for condition in ("has_parents", "NOT has_parents")
    )
    fill_window = (
        Window.partitionBy("split_no")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = with_parents.withColumns(
        {name: last(name, ignorenulls=True).over(fill_window) for name in columns}
    ).union(without_parents)
    return filled_df.join(splits, "split_no").withColumns(
        {name: coalesce(name, f"_{name}") for name in columns}
    )


def read_report(spark: SparkSession, report: Report, edition: str) -> DataFrame:
    """Read a report written by ``write_report`` into typed fact rows, with its name in the ``report`` column."""
    records = _read_parsed_records(spark, report, edition)
    if parent_tags := [level.tag for level in report.levels]:
        sales = _forward_fill(
            materialize(records, f"{report.name}-report"), parent_tags
        )
        sale_columns = [*report.sale_attributes, *report.sale_children]
        sales = sales.select(
            "report", *sale_columns, *[f"{tag}.*" for tag in parent_tags]
        )
    else:
        sales = records.select("report", inline(array("sale")))
    return sales.filter("sales_id IS NOT NULL").select("report", *FACT_COLUMNS)


def read_reports(spark: SparkSession, edition: str) -> DataFrame:
    """Read all four reports and union their sales."""
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(read_report, spark, r, edition) for r in REPORTS]
        ),
    )
