"""Derive risk bands, recommended actions, summaries and the call list from churn probabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.measures import churn_rate_pct, churner_count, customer_count
from staywise.functions.playbook import advice_for, recommended_action
from staywise.functions.risk import annual_revenue, risk_level
from staywise.operators.ordering import add_row_numbers
from staywise.settings import OFFER_COST, SAVE_RATE
from staywise.sources.scratch import materialize

DECISION_COLUMNS = (
    "churn_probability",
    "risk_level",
    "risk_score",
    "flagged_for_outreach",
    "revenue_at_risk_annual",
    "recommended_action",
)

_EXACT_PROBABILITY = "CAST(churn_probability AS decimal(5,4))"
_EXACT_REVENUE = "CAST(revenue_at_risk_annual AS decimal(13,2))"


def decide(scored_df: DataFrame, model_name: str, threshold_pct: int) -> DataFrame:
    """Add the decision columns to scored model inputs.

    The probability is rounded to 4 decimals first, so that the risk band always matches the
    value shown to agents.
    """
    probability = F.col("churn_probability")
    decisions_df = scored_df.withColumn(
        "churn_probability", F.round(probability, 4)
    ).withColumns(
        {
            "risk_level": risk_level(probability, F.lit(threshold_pct)),
            "risk_score": F.expr(
                "CAST(rint(rint(churn_probability * 10000) / 100) AS int)"
            ),
            "flagged_for_outreach": probability >= threshold_pct / 100,
            "revenue_at_risk_annual": annual_revenue().cast("double"),
            "recommended_action": recommended_action(),
            "decision_threshold": F.lit(threshold_pct / 100),
            "model_name": F.lit(model_name),
        }
    )
    return with_advice(decisions_df)


def with_advice(rows: DataFrame) -> DataFrame:
    """Add ``advice``, the agent-facing description of the ``recommended_action``."""
    return rows.withColumn("advice", advice_for("recommended_action"))


def risk_band_aggregates(rejected_condition: str) -> list[Column]:
    """Build aggregates over decisions and unscored rows. ``rejected_condition`` is a SQL predicate for rejected rows."""
    revenue_at_risk_sql = f"sum(IF(risk_level = 'High', {_EXACT_REVENUE}, 0))"
    return [
        F.expr("count(risk_level) AS scored"),
        F.expr(f"count_if({rejected_condition}) AS rejected"),
        F.expr("count_if(risk_level = 'High') AS flagged_for_outreach"),
        *(
            F.expr(f"count_if(risk_level = '{level}') AS {level.lower()}_risk")
            for level in ("High", "Medium", "Low")
        ),
        F.expr(f"CAST({revenue_at_risk_sql} AS double) AS annual_revenue_at_risk"),
    ]


def batch_summary(entries_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one summary row per batch, from its unpacked entries and the decisions for the valid ones."""
    unscored_df = entries_df.where("status != 'valid'").select("batch_id", "status")
    scored_df = decisions_df.select("batch_id", "risk_level", "revenue_at_risk_annual")
    by_batch = scored_df.unionByName(unscored_df, allowMissingColumns=True).groupBy(
        "batch_id"
    )
    return by_batch.agg(
        F.expr("any(status <=> 'bad_batch') AS bad_batch"),
        *risk_band_aggregates("status = 'rejected'"),
    )


def call_list(flagged_df: DataFrame) -> DataFrame:
    """Rank flagged customers from 1 by descending expected loss (churn probability times annual revenue)."""
    calls_df = flagged_df.selectExpr(
        "customer_id",
        "churn_probability",
        f"{_EXACT_PROBABILITY} * {_EXACT_REVENUE} AS loss",
        "recommended_action",
    )
    # Materialize first: the sort samples its input, which would otherwise run the model a second time.
    ranked_df = add_row_numbers(
        materialize(calls_df), [F.desc("loss"), "customer_id"], "priority"
    )
    return ranked_df.selectExpr(
        "customer_id",
        "priority",
        "churn_probability",
        "CAST(loss AS double) AS expected_loss",
        "recommended_action",
    )


def outreach_value_by_action(flagged_df: DataFrame) -> DataFrame:
    """Compute the cost and expected value of contacting the flagged customers for each action."""
    cost_sql = f"count(*) * {OFFER_COST}"
    expected_saved_sql = f"sum({_EXACT_PROBABILITY} * {_EXACT_REVENUE}) * {SAVE_RATE}"
    metric_exprs = {
        "offer_cost": cost_sql,
        "annual_revenue_at_risk": f"sum({_EXACT_REVENUE})",
        "expected_saved": expected_saved_sql,
        "net_value": f"{expected_saved_sql} - {cost_sql}",
    }
    return flagged_df.groupBy("recommended_action").agg(
        customer_count().alias("customers"),
        *(F.expr(sql).cast("double").alias(name) for name, sql in metric_exprs.items()),
    )


def summarize_churn_by_action(customers_df: DataFrame) -> DataFrame:
    """Summarize the observed churn of labelled customers by recommended action, and add the advice text."""
    summary_df = customers_df.groupBy(
        recommended_action().alias("recommended_action")
    ).agg(
        customer_count().alias("customers"),
        churner_count().alias("churned"),
        churn_rate_pct().alias("churn_rate_pct"),
    )
    return with_advice(summary_df)
