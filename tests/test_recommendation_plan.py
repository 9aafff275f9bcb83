"""Tests that the recommendation plan does not broadcast candidates through the driver."""

from salesfolio.models.recommendations import recommend
from salesfolio.operators.joins import BROADCAST_LIMIT_SETTING


def test_full_candidate_set_is_not_broadcast(spark, with_settings, capsys):
    with_settings(
        {
            BROADCAST_LIMIT_SETTING: "20000",
            "spark.sql.autoBroadcastJoinThreshold": "20000",
        }
    )
    columns = (
        "string(id % 2) AS ship_to_id",
        "string(id) AS item_id",
        "1L AS product_group_key",
    )
    recommend(spark.range(20_000).selectExpr(*columns)).explain()
    assert "SortMergeJoin [number#" in capsys.readouterr().out
