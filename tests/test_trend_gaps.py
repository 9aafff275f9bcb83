"""Tests for gap filling in nested trend arrays."""

from salesfolio import Warehouse
from salesfolio.report.trend import TrendGrid


def test_gaps_are_zero_filled_in_chart_order_without_per_slot_lookup(
    spark, source_with
):
    grid = TrendGrid(Warehouse(spark, source_with()))
    slots = [
        (slot.tf, slot.cat, slot.dt) for slot in grid.slots.orderBy("slot").collect()
    ]
    slots_by_customer = {
        "all": slots,
        "first": slots[:1],
        "last": slots[-1:],
        "some": slots[-2::-3],
        "none": [(None, None, None)],
    }
    rows = [
        (cust, *slot)
        for cust, sales_slots in slots_by_customer.items()
        for slot in sales_slots
    ]
    totals_df = spark.createDataFrame(
        rows, "cust string, tf string, cat string, dt int"
    )
    totals_df = totals_df.selectExpr(
        "*", "CAST(1 AS DECIMAL(20, 2)) AS cy", "CAST(2 AS DECIMAL(20, 2)) AS py"
    )
    trends = (
        grid.filled_slots(totals_df)
        .selectExpr("cust", f"{grid.as_array()} AS trend")
        .collect()
    )
    assert {cust: list(map(tuple, trend)) for cust, trend in trends} == {
        cust: [
            (*slot, 1, 2) if slot in sales_slots else (*slot, 0, 0) for slot in slots
        ]
        for cust, sales_slots in slots_by_customer.items()
    }
    assert "filled[" not in grid.as_array()
