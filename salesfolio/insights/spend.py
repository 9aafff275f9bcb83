"""Spend breakdowns and year-over-year variance analysis."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.functions.amounts import (
    cents,
    exact_sum,
    magnitude_band,
    sum_where,
    sum_rounded_to_cents,
)
from salesfolio.operators.grouping import aggregate_by, top_n_per_group
from salesfolio.operators.joins import join_lookup
from salesfolio.report.kpis import period_sales_aggregates
from salesfolio.report.periods import explode_timeframes, with_total_category
from salesfolio.report.sales import (
    IS_RETURN,
    IS_SALE,
    get_account_sales,
    get_sales_at_grain,
    aggregate_sales_base,
)
from salesfolio.sources.scratch import stage
from salesfolio.sources.warehouse import Warehouse

MOVERS_LIST_LENGTH = 10

# An account is in a class if the cumulative spend of larger accounts is below this percentage of total spend.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def customer_spend_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up current and prior-year spend by account, by paying customer and as a grand total."""
    accounts = aggregate_by(
        explode_timeframes(get_sales_at_grain(Warehouse(spark, source))),
        ["tf", "customer_id", "cust"],
        cy=sum_where("sls", "is_current"),
        py=sum_where("sls", "NOT is_current"),
        in_cy="max(is_current)",
        in_py="max(NOT is_current)",
    )
    levels = """stack(3, 'account', customer_id, cust,
                         'customer', customer_id, NULL,
                         'total', NULL, NULL) AS (level, customer_id, ship_to_id)"""
    group_keys = ["tf", "level", "customer_id", "ship_to_id"]
    accounts_by_level = aggregate_by(
        accounts.selectExpr("* EXCEPT (customer_id)", levels),
        [*group_keys, "cust"],
        cy="sum(cy)",
        py="sum(py)",
        in_cy="max(in_cy)",
        in_py="max(in_py)",
    )
    return aggregate_by(
        accounts_by_level,
        group_keys,
        cy=sum_rounded_to_cents("cy"),
        py=sum_rounded_to_cents("py"),
        accounts_cy="count_if(in_cy)",
        accounts_py="count_if(in_py)",
    )


def item_movers(
    spark: SparkSession, source: str, length: int = MOVERS_LIST_LENGTH
) -> DataFrame:
    """Return each account's largest sales gains and losses by item, including items it no longer buys."""
    sales = get_account_sales(Warehouse(spark, source)).filter("item_id IS NOT NULL")
    items = aggregate_by(
        explode_timeframes(sales),
        ["cust", "tf", "item_id"],
        status="CASE WHEN min(is_current) THEN 'new' WHEN max(is_current) THEN 'kept' ELSE 'lost' END",
        **period_sales_aggregates(),
    )
    variances = items.filter("cy <> py").selectExpr(
        "cust",
        "tf",
        "item_id",
        "if(cy > py, 'gain', 'loss') AS direction",
        "status",
        "cy AS slscy",
        "py AS slspy",
        f"{cents('cy - py')} AS slsvar",
    )
    return top_n_per_group(
        variances, ["cust", "tf", "direction"], "abs(slsvar) DESC", length
    )


def price_volume_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each account's change in year-to-date spend into new items, lost items, price and volume.

    The price and volume indices compare spend on items bought in both years with current-year quantities valued
    at prior-year prices.
    """
    sales = aggregate_sales_base(Warehouse(spark, source)).filter(
        "item_id IS NOT NULL AND qty > 0 AND sls > 0"
    )
    items = aggregate_by(
        sales.withColumnRenamed("ship_to_id", "cust"),
        ["cust", "item_id"],
        slscy=sum_where("sls", "fy = 'CY'"),
        slspy=sum_where("sls", "fy = 'PY'"),
        qtycy=sum_where("qty", "fy = 'CY'"),
        qtypy=sum_where("qty", "fy = 'PY'"),
    )
    accounts = aggregate_by(
        items,
        ["cust"],
        new_sls=exact_sum("slscy", "slspy IS NULL"),
        lost_sls=exact_sum("slspy", "slscy IS NULL"),
        kept_cy=exact_sum("slscy", "slspy IS NOT NULL"),
        kept_py=exact_sum("slspy", "slscy IS NOT NULL"),
        at_prior_prices="sum(CAST(slspy AS DOUBLE) * qtycy / qtypy)",
    )
    return accounts.selectExpr(
        "* EXCEPT (at_prior_prices)",
        "try_divide(kept_cy, at_prior_prices) AS price_index",
        "try_divide(at_prior_prices, kept_py) AS volume_index",
    )


def vendor_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report each vendor's buyer count, sales growth and returns across reported accounts, by category and overall."""
    sales = get_account_sales(
        Warehouse(spark, source), "cat", "vendor_id", "order_type"
    )
    buyer_totals = aggregate_by(
        with_total_category(
            sales.filter("vendor_id IS NOT NULL AND order_type IS NOT NULL")
        ),
        ["vendor_id", "cat", "cust"],
        buys=f"max({IS_SALE} AND fy = 'CY')",
        sold_cy=sum_where("sls", f"{IS_SALE} AND fy = 'CY'"),
        sold_py=sum_where("sls", f"{IS_SALE} AND fy = 'PY'"),
        returned_cy=sum_where("-sls", f"{IS_RETURN} AND fy = 'CY'"),
    )
    amount_aggs = {
        name: sum_rounded_to_cents(name)
        for name in ("sold_cy", "sold_py", "returned_cy")
    }
    return aggregate_by(
        buyer_totals, ["vendor_id", "cat"], buyers="count_if(buys)", **amount_aggs
    ).selectExpr(
        "*",
        "if(sold_cy > 0, CAST(returned_cy AS DOUBLE) / sold_cy, NULL) AS return_rate",
        "rank() OVER (PARTITION BY cat ORDER BY sold_cy DESC) AS r",
    )


def _rank_spend_amounts(accounts: DataFrame) -> DataFrame:
    """Return the rank ``r``, cumulative ``spend_above`` and grand ``total`` for each distinct ``spend``.

    A global running sum would run in a single task. Instead, the window is partitioned by narrow bands of amounts,
    and only the band totals (fewer than 2,000 rows) go through an unpartitioned window.
    """
    amounts = aggregate_by(accounts, ["spend"], n="count(*)", together="sum(spend)")
    amounts = amounts.selectExpr("*", f"{magnitude_band('spend')} AS band")
    band_offsets = aggregate_by(
        amounts, ["band"], n="sum(n)", together="sum(together)"
    ).selectExpr(
        "band",
        "sum(n) OVER (ORDER BY band DESC) - n AS n_in_higher_bands",
        "sum(together) OVER (ORDER BY band DESC) - together AS in_higher_bands",
        "sum(together) OVER () AS total",
    )
    band_window = "OVER (PARTITION BY band ORDER BY spend DESC)"
    return amounts.join(band_offsets, "band").selectExpr(
        "spend",
        f"n_in_higher_bands + sum(n) {band_window} - n + 1 AS r",
        f"{cents(f'in_higher_bands + sum(together) {band_window} - together')} AS spend_above",
        "total",
    )


def account_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank accounts by year-to-date spend and classify them as A, B or C by cumulative share of spend."""
    sales = get_sales_at_grain(Warehouse(spark, source)).filter("fy = 'CY'")
    accounts = stage(
        aggregate_by(sales, ["cust"], spend=sum_rounded_to_cents("sls")).filter(
            "spend > 0"
        ),
        "spend",
    )
    cases = (
        f"WHEN 100 * spend_above < {pct} * total THEN '{label}'"
        for label, pct in ABC_CLASS_THRESHOLDS.items()
    )
    return join_lookup(accounts, _rank_spend_amounts(accounts), "spend").selectExpr(
        "cust",
        "spend",
        "r",
        "spend_above",
        f"CASE {' '.join(cases)} ELSE 'C' END AS abc",
    )
