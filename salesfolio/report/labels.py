"""Label lookups for report codes. Duplicate codes resolve to the row with the lowest primary key."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.errors import SourceError
from salesfolio.functions.text import clean_label
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.schemas import PRIMARY_KEYS
from salesfolio.sources.warehouse import Warehouse

MAX_CATEGORIES = 10_000


def _get_first_labels(
    warehouse: Warehouse, dimension: str, code_column: str, **label_exprs: str
) -> DataFrame:
    agg_exprs = {
        name: f"min_by({expr}, {PRIMARY_KEYS[dimension]})"
        for name, expr in label_exprs.items()
    }
    return aggregate_by(warehouse.table(dimension), [code_column], **agg_exprs)


def get_category_codes(warehouse: Warehouse, dimension: str) -> list[str]:
    """Collect a dimension's sorted, distinct category codes, for layouts with one entry per category."""
    rows = (
        warehouse.table(dimension)
        .select("cat")
        .dropna()
        .distinct()
        .take(MAX_CATEGORIES + 1)
    )
    if len(rows) > MAX_CATEGORIES:
        raise SourceError(f"{dimension} has over {MAX_CATEGORIES} categories")
    return sorted(row.cat for row in rows)


def category_names(warehouse: Warehouse) -> DataFrame:
    """Return a lookup from ``cat`` to its raw ``cat_desc``."""
    return _get_first_labels(warehouse, "dim_lookup", "cat", cat_desc="cat_desc")


def subcategory_names(warehouse: Warehouse) -> DataFrame:
    """Return a lookup from ``rcat`` to its cleaned ``rcatdesc``."""
    description_expr = clean_label("product_group_desc")
    names = _get_first_labels(
        warehouse, "dim_productgroup", "product_group_id", rcatdesc=description_expr
    )
    return names.withColumnRenamed("product_group_id", "rcat")


def vendor_names(warehouse: Warehouse, number: str = "vendor_id") -> DataFrame:
    """Return a lookup from ``vendor_id`` (read from the supplier column ``number``) to its cleaned ``vendor`` name."""
    names = _get_first_labels(
        warehouse, "dim_supplier", number, vendor=clean_label("vendor_name")
    )
    return names.withColumnRenamed(number, "vendor_id")


def item_names(warehouse: Warehouse) -> DataFrame:
    """Return the cleaned number, description and vendor per ``item_id``, using its lowest valid supplier key."""
    items = _get_first_labels(
        warehouse, "dim_item", "item_id", item_key="item_key", item_desc="item_desc"
    )
    inventory = warehouse.attach(
        warehouse.table("dim_invloc"), "supplier_key", how="left_semi"
    )
    suppliers = aggregate_by(inventory, ["item_key"], supplier_key="min(supplier_key)")
    items_with_vendor = warehouse.attach(
        items.join(suppliers, "item_key", "left"), "supplier_key", "vendor_name"
    )
    return items_with_vendor.selectExpr(
        "item_id",
        f"{clean_label('item_id')} AS item",
        f"{clean_label('item_desc')} AS itemdesc",
        f"{clean_label('vendor_name')} AS vendor",
    )


def item_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return one cleaned label and vendor name per item number, regardless of how many branches stock it."""
    return item_names(Warehouse(spark, source))
