"""Customer-level tables for audience selection: activity profiles, RFM scores and a random holdout."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import to_money
from promolens.operators.joins import lookup
from promolens.operators.ordered import number_rows, compute_value_ranks
from promolens.plans.purchases import (
    purchase_aggregates,
    purchase_rollup_aggregates,
    valid_purchases,
)
from promolens.session import checkpoint
from promolens.settings import SEED

# The holdout samples the same fraction from each combination of these columns.
STRATIFICATION_COLUMNS = ("risk_segment", "income_range")


def build_activity_profile(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    merchants: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Summarize products, spending and campaign response for each row of the customer dimension."""
    account_counts = accounts.groupBy("customer_id").agg(
        F.count("*").alias("num_accounts")
    )
    categories = merchants.select("merchant_id", "merchant_category")
    category_spending = (
        lookup(valid_purchases(transactions), categories, "merchant_id", "left")
        .groupBy("customer_id", "merchant_category")
        .agg(
            *purchase_aggregates(),
            F.expr(
                "sum(amount) FILTER (WHERE is_3_installments) AS installment_amount"
            ),
            F.max("transaction_date").alias("last_purchase_at"),
        )
    )
    spending = category_spending.groupBy("customer_id").agg(
        *purchase_rollup_aggregates(),
        F.sum("installment_amount").alias("installment_amount"),
        F.max("last_purchase_at").alias("last_purchase_at"),
        F.expr("""min_by(merchant_category, struct(-purchase_amount, merchant_category))
                  FILTER (WHERE merchant_category IS NOT NULL) AS top_category"""),
    )
    response = mart.groupBy("customer_id").agg(
        F.count("*").alias("campaigns_reached"),
        F.count_if("has_interacted").alias("campaigns_interacted"),
        F.count_if("is_converted").alias("campaigns_converted"),
    )
    return (
        customers.select("customer_id", "risk_segment", "num_cards")
        .join(account_counts, "customer_id", "left")
        .join(spending, "customer_id", "left")
        .join(response, "customer_id", "left")
        .fillna(0, ["num_accounts", "purchase_count", *response.columns[1:]])
        .withColumns(
            {name: to_money(name) for name in ("purchase_amount", "installment_amount")}
        )
    )


def compute_rfm_scores(
    customers: DataFrame, transactions: DataFrame, as_of: datetime, num_bins: int = 5
) -> DataFrame:
    """Score each known buyer on recency, frequency and spend by the fraction of buyers ranked strictly lower.

    Exact ranks are used only to find the lower bound of each bin. These few thresholds are
    collected and applied as a column expression, which avoids another join.
    """
    recency = F.datediff(F.lit(as_of.date()), F.max("day")).alias("recency_days")
    totals = (
        valid_purchases(transactions)
        .groupBy("customer_id")
        .agg(recency, *purchase_aggregates())
    )
    buyers = checkpoint(totals.join(customers, "customer_id", "left_semi"))
    metrics = {
        "recency_score": to_money(-F.col("recency_days")),
        "frequency_score": to_money("purchase_count"),
        "monetary_score": F.col("purchase_amount"),
    }
    ranks = compute_value_ranks(
        buyers.withColumns(metrics).unpivot([], [*metrics], "score", "merit"),
        ["score"],
        "merit",
    )
    bin_expr = F.expr(f"int(1 + {num_bins:d} * rows_below div rows_in_group) AS grade")
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, lower_bound in sorted(
        ranks.groupBy("score", bin_expr).agg(F.min("merit")).collect()
    ):
        scores[name] = F.when(metrics[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def assign_stratified_holdout(
    customers: DataFrame, cards: DataFrame, one_in_n: int = 10, seed: int = SEED
) -> DataFrame:
    """Assign active customers with an active credit card to the target or holdout ``arm``.

    Each stratum holds out exactly ``stratum_size // one_in_n`` customers: those with the smallest hash
    of seed and customer ID. The assignment is therefore independent of input order and partitioning.
    """
    cardholders = (
        cards.filter("status = 'active' AND card_type = 'credit'")
        .select("customer_id")
        .distinct()
    )
    eligible = customers.filter("customer_status = 'active'").join(
        cardholders, "customer_id", "left_semi"
    )
    hashed = eligible.select(
        "customer_id",
        *STRATIFICATION_COLUMNS,
        F.xxhash64(F.lit(seed), "customer_id").alias("ticket"),
    )
    return number_rows(
        hashed,
        STRATIFICATION_COLUMNS,
        ["ticket", "customer_id"],
        "place",
        size="stratum_size",
    ).selectExpr(
        "customer_id",
        *STRATIFICATION_COLUMNS,
        f"IF(place <= stratum_size div {one_in_n:d}, 'holdout', 'target') AS arm",
    )
