"""Identity resolution: find customer accounts that probably belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    lower,
    nullif,
    trim,
)

from tillhouse.functions.text import phone_digits
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import SaltedJoin, lookup, with_group_aggregates
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.scratch import materialize

_HOUSEHOLD_KEY = ("geo_country", "geo_state", "geo_city", "last_name")
_PERSON_KEY = (*_HOUSEHOLD_KEY, "first_name")
_ACCOUNTS_PER_SALT_BUCKET = 256


def cluster_accounts_by_phone(staged: DataFrame) -> DataFrame:
    """Cluster accounts that are linked by shared phone numbers, directly or transitively.

    Each account is linked only to the lowest account id for each of its phone numbers. This gives
    the same connected components as linking every pair of accounts that share a number.
    """
    account_phones = materialize(
        staged.dropna(subset="customer_id")
        .select("customer_id", phone_digits("customer_phone").alias("phone"))
        .distinct()
    )
    edges = with_group_aggregates(
        account_phones.dropna(), ["phone"], first_holder=F.min("customer_id")
    )
    roots = connected_components(edges.select("customer_id", "first_holder"))
    cluster_sizes = (
        roots.groupBy("root").agg(count("*") + 1).toDF("cluster_id", "cluster_size")
    )

    accounts = account_phones.select("customer_id").distinct()
    clustered = lookup(
        accounts, roots.toDF("customer_id", "root"), ["customer_id"]
    ).select("customer_id", coalesce("root", "customer_id").alias("cluster_id"))
    return lookup(clustered, cluster_sizes, ["cluster_id"]).fillna({"cluster_size": 1})


def find_duplicate_candidates(staged: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find account pairs with the same city and last name, and first names within `max_edits` edits.

    Distinct names are matched first, and only the matches are expanded into account pairs, which
    avoids generating pairs whose names do not match.
    """
    normalized = staged.withColumns(
        {name: _normalize_name(f"customer_{name}") for name in _PERSON_KEY[-2:]}
    )
    accounts = materialize(
        normalized.select("customer_id", *_PERSON_KEY).dropna().distinct()
    )
    name_counts = materialize(
        accounts.groupBy(*_PERSON_KEY).agg(count("*").alias("holders"))
    )

    exact_matches = name_counts.filter("holders > 1").select(
        *_PERSON_KEY, "first_name", lit(0)
    )
    fuzzy_matches = find_similar_pairs(
        name_counts, _HOUSEHOLD_KEY, "first_name", max_edits
    )
    matches = fuzzy_matches.union(exact_matches).toDF(
        *_PERSON_KEY, "similar_name", "edits"
    )
    return (
        _expand_to_account_pairs(matches, accounts, name_counts)
        .filter("one <> other")
        .groupBy(
            least("one", "other").alias("customer_a"),
            greatest("one", "other").alias("customer_b"),
        )
        .agg(F.min("edits").alias("name_distance"))
    )


def _expand_to_account_pairs(
    matches: DataFrame, accounts: DataFrame, name_counts: DataFrame
) -> DataFrame:
    """Expand name matches into account pairs: `one` has `first_name` and `other` has `similar_name`.

    The join is salted so that the pairs for a very common name are spread across tasks.
    """
    salted_join = SaltedJoin(_PERSON_KEY, "holders", _ACCOUNTS_PER_SALT_BUCKET)
    left_accounts = salted_join.assign(
        lookup(accounts.toDF("one", *_PERSON_KEY), name_counts, _PERSON_KEY), "one"
    )
    join_keys = [*_HOUSEHOLD_KEY, "similar_name"]
    right_accounts = lookup(matches, name_counts, _PERSON_KEY).join(
        accounts.toDF("other", *join_keys), join_keys
    )
    return salted_join.join(left_accounts.drop("holders"), right_accounts)


def _normalize_name(column: str) -> Column:
    return nullif(lower(trim(column)), lit(""))
