"""Warehouse schema definitions: columns, primary keys and foreign keys."""

IDENTITY_COLUMNS = ("origin", "p21_customer_id", "ship_to_id", "legacy_customer")
SECTION_COLUMNS = (
    "cust_data",
    "spend",
    "orders",
    "trend",
    "cat",
    "rcat",
    "vendors",
    "item_sls",
    "item_qty",
    "returns",
    "quotes",
    "projects",
    "tf",
    "category",
)
REPORT_COLUMNS = IDENTITY_COLUMNS + SECTION_COLUMNS

SCHEMAS: dict[str, dict[str, str]] = {
    "fact_sales": {
        "invoice_line_id": "bigint",
        "order_no": "string",
        "item_id": "string",
        "qty_shipped": "bigint",
        "extended_price": "decimal(12,4)",
        "invoice_date_key": "string",
        "customer_key": "bigint",
        "item_key": "bigint",
        "product_group_key": "bigint",
        "carrier_key": "bigint",
        "supplier_key": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "fact_orders": {
        "order_no": "string",
        "line_no": "int",
        "customer_id": "string",
        "customer_key": "bigint",
        "order_date_key": "string",
        "location_key": "bigint",
        "pid_key": "bigint",
        "qty_ordered": "decimal(12,2)",
        "quote_flag": "string",
        "project_quote_flag": "string",
        "loaded_at": "timestamp_ntz",
    },
    "fact_credit": {
        "ship_to_id": "string",
        "terms_key": "bigint",
        "custcredit_key": "bigint",
        "amount_paid": "decimal(12,2)",
        "credit_limit": "decimal(12,2)",
    },
    "dim_customer": {
        "customer_key": "bigint",
        "customer_id": "string",
        "ship_to_id": "string",
        "legacy_customer": "string",
        "ship_to_name": "string",
        "date_created": "date",
        "freightcode_key": "bigint",
        "location_key": "bigint",
    },
    "report_list": {"customer": "string"},
    "dim_item": {"item_key": "bigint", "item_id": "string", "item_desc": "string"},
    "dim_invloc": {
        "item_key": "bigint",
        "location_key": "bigint",
        "supplier_key": "bigint",
    },
    "harmonized_dataset": dict.fromkeys(REPORT_COLUMNS, "string"),
    "dim_fiscaldates": {
        "date_key": "string",
        "date_id": "int",
        "dt": "date",
        "ytd_flag": "int",
        "mtd_flag": "int",
        "daily_flag": "int",
        "date_fiscal_yyyy": "string",
        "date_fiscal_yyyymm": "string",
        "date_id_py": "int",
        "week_day": "int",
    },
    "dim_productgroup": {
        "product_group_key": "bigint",
        "product_group_id": "string",
        "product_group_desc": "string",
        "cat": "string",
    },
    "dim_supplier": {
        "supplier_key": "bigint",
        "vendor_id": "string",
        "vendor_name": "string",
        "legacy_vendor_nbr": "string",
    },
    "dim_lookup": {
        "lookup_key": "bigint",
        "kind": "string",
        "cat": "string",
        "cat_desc": "string",
        "order_type": "string",
        "freight_cd": "string",
        "freight_desc": "string",
        "terms_desc": "string",
        "city": "string",
        "st": "string",
        "emp_name": "string",
    },
}

PRIMARY_KEYS = {
    "dim_customer": "customer_key",
    "dim_item": "item_key",
    "dim_fiscaldates": "date_key",
    "dim_productgroup": "product_group_key",
    "dim_supplier": "supplier_key",
    "dim_lookup": "lookup_key",
}

# Maps each foreign key to the (dimension, column) it references, regardless of which table contains the key.
FOREIGN_KEYS = {
    "invoice_date_key": ("dim_fiscaldates", "date_key"),
    "order_date_key": ("dim_fiscaldates", "date_key"),
    "customer_key": ("dim_customer", "customer_key"),
    "ship_to_id": ("dim_customer", "ship_to_id"),
    "item_key": ("dim_item", "item_key"),
    "product_group_key": ("dim_productgroup", "product_group_key"),
    "supplier_key": ("dim_supplier", "supplier_key"),
    "carrier_key": ("dim_lookup", "lookup_key"),
    "location_key": ("dim_lookup", "lookup_key"),
    "pid_key": ("dim_lookup", "lookup_key"),
    "terms_key": ("dim_lookup", "lookup_key"),
    "freightcode_key": ("dim_lookup", "lookup_key"),
}

# Join keys whose lookup tables grow with the data and may be too large to broadcast.
HIGH_CARDINALITY_KEYS = ("customer_key", "ship_to_id", "item_key", "item_id")

# Tables that incremental loads append to.
LOADED_TABLES = ("fact_sales", "fact_orders")


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string for Spark's readers."""
    return ", ".join(
        f"`{column}` {data_type}" for column, data_type in SCHEMAS[table].items()
    )
