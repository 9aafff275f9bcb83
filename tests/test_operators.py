"""Tests that compare general-purpose operators and expressions with brute-force results."""

from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise, permutations
from random import Random

import pyarrow as pa
import pytest

from salesfolio.functions.amounts import magnitude_band
from salesfolio.functions.text import literal
from salesfolio.insights.baskets import (
    Baskets,
    find_related_items,
    find_frequent_itemsets,
)
from salesfolio.operators.components import connected_components
from salesfolio.operators.joins import HotKeys, is_broadcastable, join_lookup
from salesfolio.operators.numbering import add_row_numbers
from tests.comparing import assert_same_rows, collect_records, values


def make_dataframe(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(0, 24_000, 1, 16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    lookup_df = make_dataframe(spark, key=[0, 0, 2, 5, None], label=list("abcde"))
    assert values(join_lookup(make_skewed_df(spark), lookup_df, "key", how)) == values(
        make_skewed_df(spark).join(lookup_df, "key", how)
    )


def test_skew_detection_returns_only_hot_keys(spark):
    assert HotKeys(make_skewed_df(spark)).of("key") == [0]
    assert HotKeys(make_skewed_df(spark).limit(0)).of("key") == []


def test_is_broadcastable_uses_source_size(spark):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**9).filter("id < 5"))


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = [f"chain{n}" for n in Random(1).sample(range(300), 300)]
    edges = [*pairwise(chain), *(("hub", f"leaf{n}") for n in range(200))]
    edges += [("x", "y"), ("y", "x"), ("z", "z"), ("w", None)]
    nodes_by_component = {}
    for node, component in values(
        connected_components(
            make_dataframe(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
        )
    ):
        nodes_by_component.setdefault(component, []).append(node)
    star = sorted(["hub", *(f"leaf{n}" for n in range(200))])
    assert sorted(nodes_by_component.values()) == [sorted(chain), star, ["x", "y"]]


def test_rows_are_numbered_across_partitions(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_row_numbers(
        spark.range(500).selectExpr("id * 7 % 500 AS value"), "value"
    )
    assert values(numbered_df, "value", "number") == [(n, n) for n in range(500)]


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "",
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\u0041",
        "50%_",
        "two\nlines",
        "\U0001f529",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_magnitude_bands_are_monotonic(spark):
    amounts = [
        Decimal(text)
        for text in "0 0.0001 0.0009 0.001 0.0099 0.01 9.9999 10 10.9 11 99999999.9999".split()
    ]
    bands = [
        band
        for _, band in values(
            make_dataframe(spark, amount=amounts), "amount", magnitude_band("amount")
        )
    ]
    assert bands == sorted(bands) and len(set(bands)) == len(amounts) - 1


@pytest.fixture(scope="module", params=[0, 2, 5, 12], ids="{} large baskets".format)
def orders(request, spark):
    """Generate many small baskets of a few common items, plus large baskets that include otherwise rare items."""
    rng = Random(request.param)
    items = [f"i{n:02d}" for n in range(40)]
    transactions = [rng.sample(items[:14], rng.randint(1, 4)) for _ in range(150)]
    transactions += [rng.sample(items, 2) for _ in range(30)]
    transactions += [
        rng.sample(items, rng.randint(15, 34)) for _ in range(request.param)
    ]
    rows = [
        (f"o{n}", item) for n, basket in enumerate(transactions) for item in basket
    ] * 2 + [(None, "i00"), ("o", None)]
    order_numbers, item_ids = zip(*rows, strict=True)
    lines_df = make_dataframe(
        spark, order_no=order_numbers, item_id=item_ids, qty_shipped=[1] * len(rows)
    )
    return transactions, Baskets.of(lines_df, block_size=6)


def test_related_items_match_brute_force_across_basket_sizes(orders):
    transactions, baskets = orders
    item_counts = Counter(item for basket in transactions for item in basket)
    pair_counts = Counter(
        pair for basket in transactions for pair in permutations(basket, 2)
    )
    expected_rows = []
    for item in item_counts:
        top_related = sorted(
            (-n, other)
            for (first, other), n in pair_counts.items()
            if first == item and n >= 3
        )[:4]
        for rank, (n, other) in enumerate(top_related, start=1):
            lift = -n * len(transactions) / (item_counts[item] * item_counts[other])
            expected_rows.append(
                {
                    "item_id": item,
                    "other_item_id": other,
                    "together": -n,
                    "lift": lift,
                    "r": rank,
                }
            )
    assert_same_rows(
        collect_records(find_related_items(baskets, length=4)), expected_rows
    )


def test_frequent_itemsets_match_brute_force_across_basket_sizes(orders):
    transactions, baskets = orders
    support = Counter(
        itemset
        for basket in transactions
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected_rows = [
        {"item_set": list(itemset), "set_size": len(itemset), "baskets": n}
        for itemset, n in support.items()
        if n >= 4
    ]
    assert_same_rows(
        collect_records(find_frequent_itemsets(baskets, min_baskets=4)), expected_rows
    )
