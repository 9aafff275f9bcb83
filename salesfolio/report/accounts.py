"""Account selection and header data for the report."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import is_broadcastable, join_lookup
from salesfolio.report.sales import get_listed_customers, window_lines
from salesfolio.sources.warehouse import Warehouse


def get_account_identities(warehouse: Warehouse) -> DataFrame:
    """Return each listed account's customer ID and legacy number from its listed row with the lowest customer key."""
    return aggregate_by(
        get_listed_customers(warehouse).withColumnRenamed("ship_to_id", "cust"),
        ["cust"],
        customer_id="min_by(customer_id, customer_key)",
        legacy_customer="min_by(legacy_customer, customer_key)",
    )


def get_reported_customers(warehouse: Warehouse) -> DataFrame:
    """Return all customer rows for reported accounts, including rows that are not on the report list."""
    buyers = window_lines(warehouse).select("customer_key").distinct()
    accounts = (
        get_listed_customers(warehouse)
        .join(buyers, "customer_key", "left_semi")
        .select("ship_to_id")
    )
    return join_lookup(
        warehouse.table("dim_customer"), accounts, "ship_to_id", "left_semi"
    )


def aggregate_customer_purchases(warehouse: Warehouse) -> DataFrame:
    """Return the account, ``listed`` flag, latest ``dt`` and ``window_lines`` count per ``customer_key`` with sales.

    A single two-column scan of the full history gives both activity in the reporting window and the last purchase
    date. Lines are aggregated to one row per customer key before joining the customer dimension.
    """
    window_dates = warehouse.calendar.window.selectExpr(
        "date_key AS invoice_date_key", "true AS in_window"
    )
    lines = warehouse.attach(warehouse.table("fact_sales"), "invoice_date_key", "dt")
    lines = warehouse.join(lines, window_dates, "invoice_date_key", "left")
    purchases = aggregate_by(
        lines, ["customer_key"], dt="max(dt)", window_lines="count(in_window)"
    )
    accounts = warehouse.table("dim_customer").select("customer_key", "ship_to_id")
    listed_customers = get_listed_customers(warehouse).selectExpr(
        "customer_key", "true AS listed"
    )
    return purchases.join(accounts, "customer_key", "left").join(
        listed_customers, "customer_key", "left"
    )


def _with_last_purchase(warehouse: Warehouse, purchases: DataFrame) -> DataFrame:
    """Return the same rows as ``get_reported_customers``, with a ``lastpurchased`` column."""
    is_reported = "max(listed AND window_lines > 0)"
    accounts = aggregate_by(
        purchases, ["ship_to_id"], lastpurchased="max(dt)", reported=is_reported
    )
    return join_lookup(
        warehouse.table("dim_customer"),
        accounts.filter("reported").drop("reported"),
        "ship_to_id",
    )


def filter_to_accounts(warehouse: Warehouse, accounts: DataFrame) -> Warehouse:
    """Return a warehouse with ``dim_customer`` filtered to ``accounts``, keeping all of their customer rows."""
    customers = join_lookup(
        warehouse.table("dim_customer"), accounts, "ship_to_id", "left_semi"
    )
    return warehouse.replacing(dim_customer=customers)


def get_buyer_accounts(warehouse: Warehouse, buyers: DataFrame) -> DataFrame:
    """Look up the ``ship_to_id`` for each distinct ``customer_key`` in ``buyers``."""
    customer_keys = buyers.select("customer_key").distinct()
    return (
        warehouse.table("dim_customer")
        .join(customer_keys, "customer_key", "left_semi")
        .select("ship_to_id")
    )


def get_credit_records(warehouse: Warehouse) -> DataFrame:
    """Return credit records with the report's column names. Note that ``amount_paid`` maps to ``pastdue``."""
    records = warehouse.attach(
        warehouse.table("fact_credit"), "terms_key", "terms_desc"
    )
    return records.selectExpr(
        "ship_to_id",
        "credit_limit AS credit",
        "terms_desc AS creditterms",
        "amount_paid AS pastdue",
    )


def _with_credit(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    records = get_credit_records(warehouse)
    if is_broadcastable(records):
        return join_lookup(customers, records, "ship_to_id", "left")
    # Skewed partitions on the right side of a left join cannot be split. Adding a null-filled record for each
    # account without one allows an inner join, which can spread a hot key across many tasks.
    accounts = warehouse.table("dim_customer").select("ship_to_id").distinct()
    without_credit = accounts.join(
        records.select("ship_to_id").distinct(), "ship_to_id", "left_anti"
    )
    padded_records = records.unionByName(without_credit, allowMissingColumns=True)
    return join_lookup(
        padded_records,
        customers,
        "ship_to_id",
        skewed_like=warehouse.hot_keys("fact_credit"),
    )


def build_headers(
    warehouse: Warehouse, purchases: DataFrame | None = None
) -> DataFrame:
    """Build one header row per combination of customer row and credit record for each reported account.

    Pass ``purchases`` to reuse a staged result of ``aggregate_customer_purchases``.
    """
    purchases = (
        aggregate_customer_purchases(warehouse) if purchases is None else purchases
    )
    customers = warehouse.attach(
        _with_last_purchase(warehouse, purchases), "freightcode_key", "freight_desc"
    )
    return _with_credit(warehouse, customers).selectExpr(
        "ship_to_id AS cust",
        "ship_to_id AS custnum",
        "trim(ship_to_name) AS custname",
        "date_created AS established",
        "lastpurchased",
        "credit",
        "creditterms",
        "pastdue",
        "freight_desc AS freightterms",
    )


def get_account_aliases(warehouse: Warehouse) -> DataFrame:
    """Return the distinct customer ID and legacy number pairs for each reported account."""
    return (
        get_reported_customers(warehouse)
        .select("customer_id", "ship_to_id", "legacy_customer")
        .distinct()
    )


def report_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per reported account, customer ID and legacy number."""
    return get_account_aliases(Warehouse(spark, source))


def last_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's latest invoice date across all history. Unknown customers group under a null account."""
    warehouse = Warehouse(spark, source)
    lines = warehouse.attach(warehouse.table("fact_sales"), "invoice_date_key", "dt")
    latest_purchases = aggregate_by(lines, ["customer_key"], dt="max(dt)")
    accounts = latest_purchases.join(
        warehouse.table("dim_customer"), "customer_key", "left"
    )
    return aggregate_by(accounts, ["ship_to_id"], last_purchased="max(dt)")


def account_header(spark: SparkSession, source: str) -> DataFrame:
    """Return report headers with each account's name, creation date, last purchase, credit and freight terms."""
    return build_headers(Warehouse(spark, source))
