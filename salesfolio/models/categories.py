"""Predict item categories from item descriptions."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.text import literal
from salesfolio.operators.grouping import aggregate_by
from salesfolio.report.periods import UNASSIGNED
from salesfolio.sources.scratch import stage
from salesfolio.sources.warehouse import Warehouse

HOLDOUT_MODULUS = 5

_WORD_BUCKETS = 2**14
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_WORDS_SQL = (
    f"regexp_extract_all(lower(coalesce(item_desc, '')), {literal(_WORD_PATTERN)}, 0)"
)


def _get_category_labels(warehouse: Warehouse) -> DataFrame:
    """Return each item's most frequently invoiced category, ignoring unassigned lines."""
    invoice_lines = warehouse.attach(
        warehouse.table("fact_sales"), "product_group_key", "cat", how="inner"
    )
    counts = aggregate_by(
        invoice_lines.filter(f"cat <> '{UNASSIGNED}'"),
        ["item_key", "cat"],
        n="count(*)",
    )
    return aggregate_by(counts, ["item_key"], known_cat="min(struct(-n, cat)).cat")


def item_category_model(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a category for each item with a description, using naive Bayes, to help classify uncategorised sales.

    Every item is scored. One in five is ``held_out`` from training to evaluate suggestions against known categories.
    """
    warehouse = Warehouse(spark, source)
    items = warehouse.table("dim_item").join(
        stage(_get_category_labels(warehouse), "categories"), "item_key", "left"
    )
    items = items.selectExpr(
        "*", f"item_key % {HOLDOUT_MODULUS} = 0 AS held_out", f"{_WORDS_SQL} AS words"
    )
    items = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS, binary=True
    ).transform(items)
    training = items.filter("known_cat IS NOT NULL AND NOT held_out")
    categories = sorted(
        row.known_cat for row in training.select("known_cat").distinct().collect()
    )
    prediction_expr = literal(categories[0]) if categories else "CAST(NULL AS STRING)"
    if len(categories) > 1:
        categories_expr = f"array({', '.join(map(literal, categories))})"
        labelled = training.selectExpr(
            "features", f"array_position({categories_expr}, known_cat) - 1 AS label"
        )
        items = NaiveBayes(smoothing=0.1).fit(labelled).transform(items)
        prediction_expr = f"{categories_expr}[CAST(prediction AS INT)]"
    return items.selectExpr(
        "item_key",
        "known_cat",
        "held_out",
        f"if(trim(item_desc) <> '', {prediction_expr}, NULL) AS suggested_cat",
    )
