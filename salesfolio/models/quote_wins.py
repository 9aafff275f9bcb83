"""Quote win probability model."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.insights.quotes import WIN_WINDOW_DAYS, dated_quote_lines, with_outcome
from salesfolio.models.learning import fit_logistic_model
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.sources.scratch import stage
from salesfolio.sources.warehouse import Warehouse

SCORING_WINDOW_DAYS = 270

# Avoid leakage: every training outcome is final before the oldest scored quote was created.
_IS_TRAINING = f"age >= {SCORING_WINDOW_DAYS + WIN_WINDOW_DAYS}"
_ENTITY_COLUMNS = ("customer_id", "pid_key", "location_key")
# Smooth each entity's win rate towards the global rate, using a prior weighted as this many quotes.
_PRIOR_QUOTES = 20
_FEATURES = (
    "log(lines)",
    "log1p(amount)",
    "pow(log1p(amount), 2)",
    *(f"{entity}_record" for entity in _ENTITY_COLUMNS),
)


def _get_initial_quotes(warehouse: Warehouse) -> DataFrame:
    """Return one row per quote, aggregated from only the lines of its first day."""
    entity_aggs = {entity: f"min({entity})" for entity in _ENTITY_COLUMNS}
    lines = aggregate_by(
        dated_quote_lines(warehouse),
        ["order_no", "dt", "line_no"],
        amount="max(qty_ordered)",
        **entity_aggs,
    )
    amount_expr = "greatest(CAST(sum(amount) AS DOUBLE), 0)"
    daily_totals = aggregate_by(
        lines, ["order_no", "dt"], lines="count(*)", amount=amount_expr, **entity_aggs
    )
    first_day_aggs = {
        name: f"min_by({name}, dt)" for name in ("lines", "amount", *_ENTITY_COLUMNS)
    }
    age_expr = f"datediff({warehouse.calendar.days_ago(0)}, min(dt))"
    return aggregate_by(
        daily_totals, ["order_no"], quoted="min(dt)", age=age_expr, **first_day_aggs
    )


def _with_win_rate_features(quotes: DataFrame) -> DataFrame:
    """Target-encode customer, employee and branch as their smoothed training win rate minus the global rate.

    Training quotes are split into two folds and encoded out-of-fold to avoid target leakage.
    """
    quotes = quotes.selectExpr(
        "*", f"if({_IS_TRAINING}, pmod(hash(order_no), 2), -1) AS half"
    )
    train_df = quotes.filter(_IS_TRAINING)
    global_rate = train_df.selectExpr(
        "coalesce(avg(CAST(won AS DOUBLE)), 0.5D)"
    ).first()[0]

    def encoding_expr(cond: str) -> str:
        return f"(count_if(won AND {cond}) - {global_rate!r}D * count_if({cond})) / (count_if({cond}) + {_PRIOR_QUOTES})"

    fold_encodings_expr = f"array({encoding_expr('true')}, {encoding_expr('half = 1')}, {encoding_expr('half = 0')})"
    features_df = quotes
    for entity in _ENTITY_COLUMNS:
        encodings = aggregate_by(train_df, [entity], records=fold_encodings_expr)
        features_df = join_lookup(
            features_df, encodings, entity, "left", skewed_like=quotes
        )
        features_df = features_df.selectExpr(
            "* EXCEPT (records)", f"coalesce(records[half + 1], 0) AS {entity}_record"
        )
    return features_df


def quote_win_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each recent quote is invoiced, from its size and win rate features."""
    warehouse = Warehouse(spark, source)
    quotes = _with_win_rate_features(
        stage(with_outcome(warehouse, _get_initial_quotes(warehouse)), "quotes")
    )
    probability_expr = fit_logistic_model(quotes.filter(_IS_TRAINING), _FEATURES, "won")
    return quotes.filter(f"age < {SCORING_WINDOW_DAYS}").selectExpr(
        "order_no",
        "quoted",
        f"if(age >= {WIN_WINDOW_DAYS}, won, NULL) AS won",
        f"{probability_expr} AS win_chance",
    )
