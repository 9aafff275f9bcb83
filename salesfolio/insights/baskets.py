"""Market basket analysis. All counts are exact and cover baskets of every size.

Enumerating a basket's item combinations is at least quadratic in its size, so the largest baskets are never
expanded. Instead, each is assigned one bit, and every item has a bitmask (``mask``) of the masked baskets that
contain it. An itemset's support count in those baskets is the popcount of the bitwise AND of its items' masks.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import is_one_of, literal
from salesfolio.operators.grouping import union_by_name, aggregate_by, top_n_per_group
from salesfolio.operators.joins import broadcast_if_small, join_lookup
from salesfolio.sources.scratch import frees_intermediates, stage
from salesfolio.sources.warehouse import Warehouse

TOP_RELATED_ITEMS = 10
MIN_COOCCURRENCES = 3

MAX_ITEMSET_SIZE = 4
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_RATIO = Fraction(5, 10_000)

# Baskets with more than BLOCK_SIZE items are large. Up to MASK_BITS of the largest are encoded in the bitmask;
# the other large baskets are split into blocks.
BLOCK_SIZE = 256
MASK_BITS = 8

_SUPPORT_COUNT_SQL = "count(*) + max(bit_count(mask))"


@dataclass(frozen=True)
class Baskets:
    """The distinct items shipped per order."""

    members: DataFrame
    sizes: DataFrame
    count: int
    block_size: int

    @classmethod
    def of(cls, lines: DataFrame, block_size: int = BLOCK_SIZE) -> "Baskets":
        shipped_lines = lines.filter(
            "order_no IS NOT NULL AND item_id IS NOT NULL AND qty_shipped > 0"
        )
        members = stage(
            shipped_lines.select("order_no", "item_id").distinct(), "baskets"
        )
        sizes = stage(aggregate_by(members, ["order_no"], size="count(*)"), "sizes")
        return cls(members, sizes, sizes.count(), block_size)

    def large(self) -> DataFrame:
        return self.sizes.filter(f"size > {self.block_size}")

    def largest(self, limit: int) -> list[str]:
        sorted_baskets = self.large().orderBy(["size", "order_no"], ascending=False)
        return [row.order_no for row in sorted_baskets.take(limit)]

    def items(self, min_baskets: int, masked_orders: list[str]) -> DataFrame:
        """Return items in at least ``min_baskets`` baskets, with their support count (``baskets``) and ``mask``."""
        cases = "".join(
            f"WHEN order_no = {literal(order)} THEN {1 << bit} "
            for bit, order in enumerate(masked_orders)
        )
        mask_expr = f"bit_or(CASE {cases}ELSE 0 END)" if masked_orders else "0"
        item_counts = aggregate_by(
            self.members, ["item_id"], baskets="count(*)", mask=mask_expr
        )
        return stage(item_counts.filter(f"baskets >= {min_baskets}"), "items")

    def unmasked(self, items: DataFrame, masked_orders: list[str]) -> DataFrame:
        """Return the order-item rows for ``items`` with each item's mask, excluding ``masked_orders``."""
        members = self.members.filter(f"NOT {is_one_of('order_no', masked_orders)}")
        return join_lookup(members, items.select("item_id", "mask"), "item_id")


def generate_basket_pairs(baskets: Baskets, members: DataFrame) -> DataFrame:
    """Generate the pairs ``item_1`` < ``item_2`` of each basket's ``members``, with the bitwise AND of their masks.

    Large baskets are hashed into blocks, and each pair of blocks gets its own join key to limit skew.
    """
    blocks = baskets.large().selectExpr(
        "order_no", f"CAST(ceil(size / {baskets.block_size}) AS INT) AS blocks"
    )
    members = join_lookup(
        members, blocks, "order_no", "left", skewed_like=baskets.members
    ).fillna({"blocks": 1})
    item_block = "pmod(hash(item_id), blocks)"
    all_blocks = "explode(sequence(0, blocks - 1))"
    left = members.selectExpr(
        "order_no",
        "item_id AS a",
        "mask AS mask_a",
        f"{item_block} AS i",
        f"{all_blocks} AS j",
    )
    right = members.selectExpr(
        "order_no",
        "item_id AS b",
        "mask AS mask_b",
        f"{all_blocks} AS i",
        f"{item_block} AS j",
    )
    pairs = left.join(right.hint("merge"), ["order_no", "i", "j"]).filter("a < b")
    return pairs.selectExpr(
        "order_no", "a AS item_1", "b AS item_2", "mask_a & mask_b AS mask"
    )


def extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate (k+1)-itemsets by self-joining a basket's k-itemsets that differ only in their last item.

    The shared prefix is part of the join key.
    """
    *prefix_cols, last_col = sorted(
        name for name in itemsets.columns if name.startswith("item_")
    )
    new_col = f"item_{len(prefix_cols) + 2}"
    right = itemsets.selectExpr(
        "order_no", *prefix_cols, f"{last_col} AS {new_col}", "mask AS other_mask"
    )
    joined = itemsets.join(right.hint("merge"), ["order_no", *prefix_cols]).filter(
        f"{last_col} < {new_col}"
    )
    return joined.selectExpr(
        "order_no", *prefix_cols, last_col, new_col, "mask & other_mask AS mask"
    )


def _count_unmasked_pairs(baskets: Baskets, members: DataFrame) -> DataFrame:
    """Return pairs that co-occur in an unmasked basket, in both directions, with their count over all baskets."""
    pairs = aggregate_by(
        generate_basket_pairs(baskets, members),
        ["item_1", "item_2"],
        together=_SUPPORT_COUNT_SQL,
    )
    return pairs.selectExpr(
        "stack(2, item_1, item_2, item_2, item_1) AS (item_id, other_item_id)",
        "together",
    )


def _count_masked_pairs(items: DataFrame, num_bits: int, length: int) -> DataFrame:
    """Return pairs that could reach an item's top N from masked baskets alone, counted over only those baskets.

    Items with the same mask tie on that count, and ties are broken by the smaller id. Only the first ``length`` + 1
    items per mask are therefore candidates; the extra one allows for dropping an item's pair with itself.
    """
    items = items.filter(f"bit_count(mask) >= {MIN_COOCCURRENCES}")
    candidates = (
        top_n_per_group(items, ["mask"], "item_id", length + 1)
        .selectExpr(
            "item_id AS other_item_id",
            "mask AS other_mask",
            f"explode(sequence(1, {2**num_bits - 1})) AS mask",
        )
        .selectExpr(
            "other_item_id",
            "mask",
            "CAST(bit_count(mask & other_mask) AS BIGINT) AS together",
        )
        .filter(f"together >= {MIN_COOCCURRENCES}")
    )
    top_candidates = stage(
        top_n_per_group(
            candidates, ["mask"], "together DESC, other_item_id", length + 1
        ),
        "offers",
    )
    pairs = join_lookup(items, top_candidates, "mask").filter(
        "item_id <> other_item_id"
    )
    return pairs.select("item_id", "other_item_id", "together")


def find_related_items(baskets: Baskets, length: int = TOP_RELATED_ITEMS) -> DataFrame:
    """Return each item's top co-occurring items, with their co-occurrence count (``together``) and lift."""
    masked_orders = baskets.largest(MASK_BITS)
    items = baskets.items(MIN_COOCCURRENCES, masked_orders)
    pairs = _count_unmasked_pairs(
        baskets, baskets.unmasked(items, masked_orders)
    ).filter(f"together >= {MIN_COOCCURRENCES}")
    if len(masked_orders) >= MIN_COOCCURRENCES:
        pairs = pairs.unionByName(
            _count_masked_pairs(items, len(masked_orders), length)
        )
        pairs = aggregate_by(
            pairs, ["item_id", "other_item_id"], together="max(together)"
        )
    ranked = top_n_per_group(pairs, ["item_id"], "together DESC, other_item_id", length)
    for key in ("item_id", "other_item_id"):
        counts = items.selectExpr(f"item_id AS {key}", f"baskets AS {key}_baskets")
        ranked = join_lookup(
            ranked,
            counts,
            key,
            skewed_like=baskets.members.selectExpr(f"item_id AS {key}"),
        )
    lift_expr = f"together * {baskets.count}D / (CAST(item_id_baskets AS DOUBLE) * other_item_id_baskets) AS lift"
    return ranked.selectExpr("item_id", "other_item_id", "together", lift_expr, "r")


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, max_size: int = MAX_ITEMSET_SIZE
) -> DataFrame:
    """Find all itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets, using Apriori.

    Fewer than ``min_baskets`` baskets are masked, so every frequent itemset occurs in an unmasked basket. Only
    frequent itemsets are extended, and no basket is ever collected into a single task.
    """
    masked_orders = baskets.largest(min(MASK_BITS, min_baskets - 1))
    candidates = generate_basket_pairs(
        baskets,
        stage(
            baskets.unmasked(baskets.items(min_baskets, masked_orders), masked_orders),
            "members",
        ),
    )
    columns, frequent_itemsets = ["item_1"], []
    for size in range(2, max_size + 1):
        if frequent_itemsets:
            candidates = extend_itemsets(
                stage(
                    candidates.join(
                        broadcast_if_small(frequent_itemsets[-1]), columns, "left_semi"
                    ),
                    "held",
                )
            )
        columns.append(f"item_{size}")
        support_counts = aggregate_by(candidates, columns, baskets=_SUPPORT_COUNT_SQL)
        frequent_itemsets.append(
            stage(support_counts.filter(f"baskets >= {min_baskets}"), "sets")
        )
    results = [
        itemsets.selectExpr(
            f"array({', '.join(columns[:size])}) AS item_set",
            f"{size} AS set_size",
            "baskets",
        )
        for size, itemsets in enumerate(frequent_itemsets, start=2)
    ]
    return union_by_name(results)


@frees_intermediates
def items_bought_together(
    spark: SparkSession, source: str, length: int = TOP_RELATED_ITEMS
) -> DataFrame:
    """Find the items most often ordered with each item, and their lift, for cross-selling."""
    return find_related_items(
        Baskets.of(Warehouse(spark, source).table("fact_sales")), length
    )


@frees_intermediates
def frequent_item_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find sets of two to four items that are frequently ordered together, as candidates for kits."""
    baskets = Baskets.of(Warehouse(spark, source).table("fact_sales"))
    return find_frequent_itemsets(
        baskets, max(MIN_SUPPORT_COUNT, ceil(MIN_SUPPORT_RATIO * baskets.count))
    )
