"""Tests that skew-handling operators match brute-force results and distribute hot keys across tasks."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyshelf.operators.baskets import find_copurchased_pairs
from tallyshelf.operators.components import connected_components
from tallyshelf.operators.diagnostics import find_amount_mismatches
from tallyshelf.operators.fact import find_key_conflicts, with_book
from tallyshelf.operators.identity import similar_names
from tallyshelf.operators.joins import skew_join
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.operators.purchase_graph import compute_book_pagerank
from tallyshelf.operators.upsert import prepare_load
from tallyshelf.plans import analytics_sql, catalogue, validation
from tallyshelf.sources.dataset import Dataset
from tests.support import (
    to_multiset,
    batch,
    book,
    measured,
    rows,
    run_sql,
    sale,
    stored,
    write_parquet,
)


def get_executed_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def copies(spark, row, count, **overrides):
    columns = {name: lit(value) for name, value in row.items()} | {
        "batch_id": lit(1).cast("bigint"),
        **overrides,
    }
    return spark.range(count, numPartitions=8).withColumns(columns).drop("id")


@pytest.fixture
def tiny_partitions(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.mark.usefixtures("tiny_partitions")
def test_price_at_sale_date_splits_skewed_partition(spark, tmp_path, capsys):
    write_parquet(tmp_path / "feed_batches.parquet", "feed_batches", [batch(1)])
    write_parquet(
        tmp_path / "books_feed.parquet",
        "books_feed",
        [book(str(n)) for n in range(100)],
    )
    sales_df = copies(
        spark,
        sale(),
        60_000,
        sales_id=expr("md5(string(id))"),
        book_id=expr("string(id * (id % 3))"),
    )
    sales_df.write.parquet(str(tmp_path / "sales_feed.parquet"))
    assert "skew=true" in get_executed_plan(
        catalogue.price_at_sale_date(spark, str(tmp_path)), capsys
    )


@pytest.mark.usefixtures("tiny_partitions")
def test_book_join_splits_skewed_partition(spark, capsys):
    sales_df = copies(
        spark,
        sale(),
        60_000,
        sales_id=expr("md5(string(id))"),
        book_id=expr("string(id * (id % 3))"),
    )
    books_df = copies(spark, book(), 5_000, book_id=expr("string(id)"))
    assert "skew=true" in get_executed_plan(
        with_book(sales_df, books_df).agg(F.max("sales_id"), F.sum("listings")), capsys
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="hash differently"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_duplicate_books_do_not_cause_join_explosion(spark):
    sales_df = copies(spark, sale(), 200_000)
    books_df = copies(spark, book(), 200_000)
    assert rows(find_key_conflicts(sales_df, books_df)) == [
        (1, "1", 200_000**2, 200_000, "both")
    ]
    assert [
        result.conflicting_ids for result in prepare_load(sales_df, books_df).verdicts
    ] == [1]
    assert (
        find_amount_mismatches(
            sales_df, books_df.union(copies(spark, book(netto_value="11"), 1))
        ).count()
        == 200_000
    )


def test_single_rule_prunes_unused_columns(spark, small_dir, capsys):
    plan = get_executed_plan(validation.sales_book_exists(spark, small_dir), capsys)
    schemas = {line for line in plan.splitlines() if line.startswith("ReadSchema")}
    assert schemas == {"ReadSchema: struct<book_id:string,batch_id:bigint>"}


def test_running_totals_continue_across_range_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "11",
        }
    )
    df = spark.range(500).selectExpr(
        "if(id % 2 = 0, 0, id % 40) AS key", "id", "id % 7 AS weight"
    )
    expected = []
    for _, group in itertools.groupby(rows(df), key=lambda record: record[0]):
        group = list(group)
        sums = list(itertools.accumulate(weight for _, _, weight in group))
        expected += [
            (*record, running, sums[-1]) for record, running in zip(group, sums)
        ]
    totals_df = with_running_total(df, ["key"], ["id"], col("weight"))
    assert rows(totals_df, "key", "id", "weight", "running", "total") == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(1000)] + [(2000, n) for n in range(2000, 2500)]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(300)
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


@pytest.mark.parametrize("block_size", [2, 7, 32])
def test_pairs_from_large_baskets_split_into_blocks_match_brute_force(
    dataset, block_size
):
    rng = random.Random(2)
    sizes = [55, 30, 30, *rng.choices(range(1, 5), k=80)]
    baskets = [sorted(map(str, rng.sample(range(60), size))) for size in sizes]
    fact = [
        stored(
            f"{n}/{book_id}/{copy}",
            date(2024, 1, 1 + n % 2),
            client_nip=str(n // 2),
            book_id=book_id,
        )
        for n, basket in enumerate(baskets)
        for book_id in basket
        for copy in range(rng.choice([1, 1, 2]))
    ]
    book_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            book_counts[a],
            book_counts[b],
            count * len(baskets) / (book_counts[a] * book_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert to_multiset(
        find_copurchased_pairs(
            dataset(sales_fact=fact).read("sales_fact"), block_size
        ).collect()
    ) == to_multiset(expected)


def test_single_large_basket_produces_no_pairs(spark):
    fact_df = copies(spark, stored(), 300_000, book_id=expr("string(id)"))
    assert find_copurchased_pairs(fact_df).isEmpty()


def test_wholesale_basket_shuffle_is_proportional_to_output_pairs(spark, tmp_path):
    day = expr("date_add(DATE'2024-01-01', int(id DIV 600))")
    book_id = expr("string(pmod(xxhash64(id), 60000))")
    with measured(spark, tmp_path) as metrics:
        pair_count = find_copurchased_pairs(
            copies(spark, stored(), 100 * 600, sale_date=day, book_id=book_id)
        ).count()
    assert 50_000 < pair_count and metrics["shuffled"] < 20 * pair_count


def test_similar_names_match_brute_force(dataset):
    names = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product("aŻż\N{BOOKS}", repeat=size)
    ]
    names += ["x" * 300 + "a" + "y" * 300, "x" * 300 + "y" * 300, "İ", "i"]

    def distance(a, b):
        a, b = sorted((a.lower(), b.lower()), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b))
        return 1 if any(b[:i] + b[i + 1 :] == a for i in range(len(b))) else 2

    fact = [
        stored(str(index), client_name=name, client_nip=str(len(name)))
        for index, name in enumerate(names)
    ]
    pairs = itertools.combinations(sorted(names), 2)
    expected = [
        (a, b, distance(a, b), len(a) == len(b)) for a, b in pairs if distance(a, b) < 2
    ]
    assert rows(similar_names(dataset(sales_fact=fact).read("sales_fact"))) == expected


def test_splitting_high_degree_nodes_preserves_pagerank(spark, hostile_dir):
    ranks = rows(
        compute_book_pagerank(
            Dataset(spark, hostile_dir).read("sales_fact"), edges_per_slice=3
        )
    )
    expected = sorted(run_sql(hostile_dir, analytics_sql.BOOK_RANK)[1])
    assert ranks == [
        (book_id, pytest.approx(score, rel=1e-12), clients)
        for book_id, score, clients in expected
    ]
