"""Compare the generic operators with brute-force results on multi-partition DataFrames."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, input_file_name, lit

from tests.builders import create_df
from tests.comparison import to_multiset
from tillhouse.model.tables import CATEGORIES, SUBCATEGORIES
from tillhouse.operators import baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import (
    ConstraintViolation,
    audit_tables,
    require_audit_passed,
)
from tillhouse.operators.dedupe import first_per_key, last_per_key
from tillhouse.operators.joins import null_safe_anti_join, as_of_join, lookup
from tillhouse.operators.numbering import (
    BlockNumbering,
    number_rows,
    with_running_totals,
    with_lead,
)
from tillhouse.operators.rows import conform_to_schema
from tillhouse.operators.similarity import find_similar_pairs

pytestmark = pytest.mark.usefixtures("many_partitions")


def nulls_last(value):
    return value is None, value or 0


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_first_and_last_per_key_keep_whole_rows_and_sort_nulls_last(spark):
    df = create_df(
        spark,
        "key string, a int, b string",
        [("k", 1, None), ("k", 2, "x"), ("k", None, "a"), (None, 5, "n")],
    )
    assert set(to_multiset(first_per_key(df, ["key"], ["a", "b"]))) == {
        ("k", 1, None),
        (None, 5, "n"),
    }
    assert set(to_multiset(last_per_key(df, ["key"], ["a", "b"]))) == {
        ("k", None, "a"),
        (None, 5, "n"),
    }


def test_joins_are_null_safe_and_distinguish_null_from_empty_string(spark):
    df = create_df(spark, "key string", [(None,), ("",), ("a",), ("a",)])
    lookup_df = create_df(spark, "key string, found int", [(None, 1), ("a", 2)])
    assert to_multiset(lookup(df, lookup_df, ["key"])) == {
        (None, 1): 1,
        ("", None): 1,
        ("a", 2): 2,
    }
    assert to_multiset(null_safe_anti_join(df, lookup_df, ["key"])) == {("",): 1}


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    rng, random_date = Random(1), lambda: date(2024, 1, 1) + timedelta(
        rng.randrange(30)
    )
    rows = [(rng.choice("aaab c"), random_date()) for _ in range(200)]
    events = {(rng.choice("abd"), random_date()) for _ in range(12)}
    expected = Counter()
    for key, row_date in rows:
        candidate_dates = [
            event_date
            for event_key, event_date in events
            if event_key == key
            and (event_date >= row_date if forward else event_date <= row_date)
        ]
        expected[
            key, row_date, (min if forward else max)(candidate_dates, default=None)
        ] += 1
    input_dfs = create_df(spark, "key string, day date", rows), create_df(
        spark, "key string, at date", events
    )
    assert to_multiset(as_of_join(*input_dfs, "key", "day", "at", forward)) == expected


@pytest.mark.parametrize("small_block", [0, 1000], ids=["hot block", "even blocks"])
def test_row_numbers_are_contiguous_with_many_duplicates(spark, small_block):
    values = [*range(400), *[123] * 200, None, None]
    Random(2).shuffle(values)
    df = create_df(spark, "value int", zip(values))
    block = coalesce(floor(col("value") / 7), lit(999))
    numbered_df = BlockNumbering(df, block, small_block).number(
        df, "n", ["value"], after=10
    )
    assert sorted(numbered_df.collect()) == list(
        enumerate(sorted(values, key=nulls_last), start=11)
    )


def test_number_rows_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(4000).select(lit(1).alias("value"))
    numbered_df = number_rows(duplicates_df, "n", ["value"], has_copies=True)
    rows_per_file_df = numbered_df.groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 1000


def test_unordered_row_numbers_are_contiguous(spark):
    numbered_df = number_rows(
        spark.range(100, numPartitions=7).filter("id NOT BETWEEN 20 AND 59"), "n"
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 61))


@pytest.mark.parametrize("grouped", [False, True])
def test_running_totals(spark, grouped):
    rng = Random(3)
    rows = [
        (rng.choice([1, 1, 1, 1, 2, 3, None]), step, rng.randrange(-5, 9))
        for step in range(300)
    ]

    def get_group_key(row):
        return nulls_last(row[0]) if grouped else 0

    expected = Counter()
    for _, group_rows in groupby(sorted(rows, key=get_group_key), key=get_group_key):
        group_rows = list(group_rows)
        expected.update(
            (*row, total)
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        )
    df = create_df(spark, "key int, step int, amount int", rows)
    result_df = with_running_totals(
        df, ["step"], {"total": col("amount")}, ["key"] if grouped else []
    )
    assert to_multiset(result_df) == expected


def test_with_lead_returns_null_for_last_row_in_group(spark):
    df = create_df(
        spark,
        "key string, step int",
        [(key, step) for key in "ab" for step in range(40)],
    )
    result = with_lead(df, ["key"], ["step"], {"following": "step"}).collect()
    assert len(result) == 80
    assert all(
        row.following == (row.step + 1 if row.step < 39 else None) for row in result
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = Random(4).sample(range(100, 300), 200)
    edges = [
        *pairwise(chain),
        *((50, spoke) for spoke in range(20, 80)),
        (1, 2),
        (2, 3),
        (3, 1),
        (9, 9),
    ]
    expected = {
        node: component[0]
        for component in (range(100, 300), range(20, 80), range(1, 4))
        for node in component[1:]
    }
    assert to_multiset(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == Counter(expected.items())


@pytest.mark.parametrize("max_edits", [1, 2])
def test_find_similar_pairs_on_short_and_long_strings(spark, max_edits):
    rng, rows = Random(5), set()
    for length in (1, 3, 8, 23, 24, 25, 26, 27, 70):
        base_chars = rng.choices("ab\U0001f600", k=length)
        for _ in range(12):
            variant = list(base_chars)
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(2)] = rng.choice(["", "c"])
            rows.add((rng.choice(["x", None]), "".join(variant)))
    expected = Counter(
        (left_block, *sorted([left, right]), distance)
        for (left_block, left), (right_block, right) in combinations(rows, 2)
        if left_block == right_block
        and (distance := edit_distance(left, right)) <= max_edits
    )
    df = create_df(spark, "town string, name string", rows)
    assert to_multiset(find_similar_pairs(df, ["town"], "name", max_edits)) == expected


def test_basket_metrics_are_exact_when_large_baskets_are_handled_separately(spark):
    rng = Random(6)
    basket_items = [
        rng.sample(range(40), size)
        for size in (40, 30, 30, 22, 12, 9, 6, *[1, 2, 3, 4] * 15)
    ]
    basket_items += [[90], [91, 92, 93, 94, 95, 96]]
    basket_items_df = create_df(
        spark,
        "basket int, item int",
        [
            (basket_id, item)
            for basket_id, items in enumerate(basket_items)
            for item in items
        ],
    )
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    adjacency = defaultdict(dict)
    for (left, right), count in pair_counts.items():
        adjacency[left][right] = adjacency[right][left] = count

    item_counts = Counter(item for items in basket_items for item in items)
    expected_pairs = Counter(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 3
    )
    assert (
        to_multiset(baskets.find_frequent_pairs(basket_items_df, 3, small=4))
        == expected_pairs
    )
    expected_degrees = Counter(
        (item, len(neighbours)) for item, neighbours in adjacency.items()
    )
    assert (
        to_multiset(baskets.count_neighbours(basket_items_df, small=4))
        == expected_degrees
    )

    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(3):
        contributions = {
            item: score / sum(adjacency[item].values())
            for item, score in scores.items()
        }
        scores = {
            item: 0.15 / len(adjacency)
            + 0.85
            * sum(
                contributions[neighbour] * count
                for neighbour, count in neighbours.items()
            )
            for item, neighbours in adjacency.items()
        }
    result_df = baskets.page_rank(
        basket_items_df, iterations=3, damping=0.85, rows_per_slice=4
    )
    assert dict(result_df.select("item", "score").collect()) == pytest.approx(scores)


def test_single_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(100_000).selectExpr("0 AS basket", "int(id) AS item")
    basket_items_df = large_basket_df.union(
        create_df(spark, "basket int, item int", [(1, 5), (1, 6), (2, 5), (2, 6)])
    )
    assert baskets.find_frequent_pairs(basket_items_df, 3).collect() == [
        (5, 6, 3, 3, 3)
    ]
    assert to_multiset(
        baskets.count_neighbours(basket_items_df).groupBy("neighbours").count()
    ) == {(99_999, 100_000): 1}


def test_audit_detects_duplicate_keys_orphans_and_invalid_values(spark):
    categories_df = create_df(
        spark,
        "category_id long, category_name string, source_system string",
        [(1, "a", "s"), (1, None, "s")],
    )
    subcategories_df = create_df(
        spark,
        "subcategory_id long, subcategory_name string, category_id long",
        [(1, "x" * 101, 2), (2, "y", 3)],
    )
    tables = {
        CATEGORIES.name: conform_to_schema(categories_df, CATEGORIES),
        SUBCATEGORIES.name: conform_to_schema(subcategories_df, SUBCATEGORIES),
    }
    report_df = audit_tables([CATEGORIES, SUBCATEGORIES], tables)
    assert sorted(report_df.collect()) == [
        (CATEGORIES.name, 2, 1, 0, 1),
        (SUBCATEGORIES.name, 2, 2, 2, 1),
    ]
    with pytest.raises(ConstraintViolation):
        require_audit_passed(report_df)
    require_audit_passed(audit_tables([SUBCATEGORIES], tables, inherited=tables))


def test_overlapping_large_baskets_avoid_pair_explosion(spark):
    large_baskets_df = spark.range(500_000).selectExpr(
        "int(id % 5) AS basket", "int(id div 5) AS item"
    )
    extra_rows = [(0, -1), (1, -2), (8, -1), (8, -2), (9, 7), (9, -3)]
    basket_items_df = large_baskets_df.union(
        create_df(spark, "basket int, item int", extra_rows)
    )
    counts = dict(baskets.count_neighbours(basket_items_df).collect())
    assert [counts.pop(item) for item in (-1, -2, -3, 7)] == [
        100_001,
        100_001,
        1,
        100_002,
    ]
    assert Counter(counts.values()) == {100_001: 99_999}
