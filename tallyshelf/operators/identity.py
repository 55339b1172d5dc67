"""Client entity resolution: fuzzy name matching and transitive linking on shared names and tax ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from tallyshelf.operators.components import connected_components
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import CLIENT_KEY
from tallyshelf.sources.scratch import materialize


def _find_single_edit_pairs(normalized_names: DataFrame) -> DataFrame:
    """Return each pair of strings ``(form_a, form_b)`` with an edit distance of 1, exactly once.

    Each string gets one join key per character: the hash of the string with that character deleted. Two strings
    differ by a substitution iff they share a key at the same position, and by a deletion iff a key of one is the
    hash of the other. The joins therefore match only true pairs, however many strings share a prefix or suffix.
    """
    deletion_keys = (
        normalized_names.filter("form != ''")
        .selectExpr("form AS form_a", "explode(sequence(1, length(form))) AS gap")
        .withColumn("key", expr("xxhash64(overlay(form_a PLACING '' FROM gap FOR 1))"))
        # Spark would estimate this side from its size before the explode, and might broadcast it.
        .hint("merge")
    )
    right_keys = deletion_keys.withColumnRenamed("form_a", "form_b")
    substitution_pairs = deletion_keys.join(right_keys, ["key", "gap"]).filter(
        "form_a < form_b"
    )
    # Deleting any character in a run of identical characters gives the same string, so only try the first.
    deletion_pairs = deletion_keys.filter(
        "gap = 1 OR substr(form_a, gap, 1) != substr(form_a, gap - 1, 1)"
    ).join(
        normalized_names.selectExpr("form AS form_b", "xxhash64(form) AS key"), "key"
    )
    candidates = substitution_pairs.unionByName(deletion_pairs).select(
        "form_a", "form_b"
    )
    return candidates.filter(levenshtein("form_a", "form_b") == 1)


def similar_names(fact: DataFrame) -> DataFrame:
    """Return all pairs of distinct client names with a case-insensitive edit distance of 0 or 1."""
    clients = materialize(
        fact.select(*CLIENT_KEY).distinct().withColumn("form", lower("client_name")),
        "clients",
    )
    names = clients.groupBy("form", "client_name").agg(count("*").alias("tax_ids"))
    normalized_names = names.groupBy("form").count()
    matches = (
        _find_single_edit_pairs(normalized_names.select("form"))
        .withColumn("distance", lit(1))
        .union(normalized_names.filter("count > 1").select("form", "form", lit(0)))
    )
    for side in "ab":
        matches = skew_join(
            matches,
            names.toDF(f"form_{side}", f"name_{side}", f"tax_ids_{side}"),
            [f"form_{side}"],
        )
    pairs = matches.filter("distance = 1 OR name_a < name_b").selectExpr(
        "if(tax_ids_a < tax_ids_b, name_a, name_b) AS rarer",
        "if(tax_ids_a < tax_ids_b, name_b, name_a) AS commoner",
        "distance",
    )
    pairs = materialize(pairs, "similar-names")

    # Join on the name with fewer tax ids first, so that a very common name does not fan out for each of its matches.
    tax_ids = clients.select(*CLIENT_KEY)
    candidate_tax_ids = skew_join(pairs, tax_ids.toDF("rarer", "client_nip"), ["rarer"])
    shared_tax_ids = skew_join(
        candidate_tax_ids,
        tax_ids.toDF("commoner", "client_nip"),
        ["commoner", "client_nip"],
        "left_semi",
    )
    linked_pairs = shared_tax_ids.select(
        "rarer", "commoner", lit(True).alias("shared")
    ).distinct()
    return pairs.join(linked_pairs, ["rarer", "commoner"], "left").selectExpr(
        "least(rarer, commoner) AS name_a",
        "greatest(rarer, commoner) AS name_b",
        "distance",
        "shared IS NOT NULL AS shares_nip",
    )


def resolve_client_identities(fact: DataFrame) -> DataFrame:
    """Group clients transitively linked by shared names or tax ids, labelling each group with its minimum client key.

    Names are compared ignoring case and spaces. Tax ids are compared by their digits, and link clients only if they
    have exactly ten. Names and tax ids are the nodes and clients are the edges, so a widely shared value does not
    cause pairwise fan-out.
    """
    normalized_name = replace(lower("client_name"), lit(" "))
    tax_id_digits = regexp_replace("client_nip", "[^0-9]", "")
    name_node = when(normalized_name != "", concat(lit("name:"), normalized_name))
    tax_id_node = when(length(tax_id_digits) == 10, concat(lit("nip:"), tax_id_digits))
    fallback_node = to_json(array(*CLIENT_KEY))
    clients = (
        fact.groupBy(*CLIENT_KEY)
        .agg(count("*").alias("sales"))
        .withColumns(
            {
                "node": coalesce(name_node, tax_id_node, fallback_node),
                "tax_id_node": tax_id_node,
            }
        )
    )
    clients = materialize(clients, "clients")

    edges = clients.filter("node != tax_id_node").selectExpr(
        "node AS a", "tax_id_node AS b"
    )
    members = skew_join(
        clients, connected_components(edges), ["node"], "left"
    ).selectExpr(*CLIENT_KEY, "sales", "coalesce(component, node) AS component")
    members = materialize(members, "group-members")
    canonical_client = F.min(struct(*CLIENT_KEY))
    groups = members.groupBy("component").agg(
        canonical_client["client_name"].alias("group_name"),
        canonical_client["client_nip"].alias("group_nip"),
        count("*").alias("group_size"),
        F.sum("sales").alias("group_sales"),
    )
    return skew_join(members, groups, ["component"]).drop("component", "sales")
