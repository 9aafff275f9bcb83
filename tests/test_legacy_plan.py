"""Query plan test that guards against unnecessary shuffles in the legacy report."""

import re

from salesfolio import Warehouse
from salesfolio.legacy.published import build_legacy_report
from tests.warehouses import sale


def test_legacy_rankings_reuse_account_bucketing(spark, source_with, capsys):
    build_legacy_report(Warehouse(spark, source_with(fact_sales=[sale(1)]))).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan
    assert not re.findall(
        r"Exchange hashpartitioning\(cust#[^)]*(?:item_id|vendor_id|rcat)#", plan
    )
