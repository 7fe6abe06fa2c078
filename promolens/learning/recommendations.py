"""Recommend merchants that a customer has not bought from yet.

Merchants are ranked by buyer count at three levels: national, per region, and per region and
category. The ``chart`` column identifies the ranking. Each customer has a weight per ranking, and a
merchant's score is the maximum of weight times buyers. Each ranking is therefore already sorted by
score, and its first ``visited + top_k`` entries must contain its top unvisited merchants. Scanning
each ranking to that depth gives the exact top-k without cross joining customers and merchants.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.dedup import top_n_per_key
from promolens.operators.joins import lookup
from promolens.operators.ordered import number_rows
from promolens.operators.reshape import union_by_name
from promolens.plans.purchases import merchant_visits, valid_purchases
from promolens.session import fits_broadcast, write_through

# Smoothing prior: the customer count at which regional and national popularity have equal weight.
_REGION_PRIOR = 20
# Smoothing prior: the visited-merchant count at which personal and global preferences have equal weight.
_PREFERENCE_PRIOR = 10
# Ranking positions represented by one row while candidates are repartitioned across tasks.
_BLOCK_SIZE = 1000
# Histories with at most this many merchants are collected into one array per customer.
_SHORT_HISTORY_THRESHOLD = 64

_RANKING_KEY_TEMPLATE = "named_struct('level', {level}, 'region', string({region}), 'category', string({category}))"
_NATIONAL_RANKING_KEY = _RANKING_KEY_TEMPLATE.format(
    level=0, region="NULL", category="NULL"
)
_REGIONAL_RANKING_KEY = _RANKING_KEY_TEMPLATE.format(
    level=1, region="region", category="NULL"
)
_CATEGORY_RANKING_KEY = _RANKING_KEY_TEMPLATE.format(
    level=2, region="region", category="merchant_category"
)


class Recommender:
    """Popularity-based recommender built from valid purchases before ``cutoff`` by known customers at known merchants."""

    def __init__(
        self,
        customers: DataFrame,
        merchants: DataFrame,
        transactions: DataFrame,
        cutoff: date,
    ):
        self._held_out = valid_purchases(transactions).filter(F.col("day") >= cutoff)
        train_purchases = (
            valid_purchases(transactions).filter(F.col("day") < cutoff).drop("day")
        )
        visits = merchant_visits(train_purchases, customers, merchants, "region")
        self._history = write_through(visits.drop("visits"), "history")
        ranking_entries = self._history.selectExpr(
            f"explode(array({_NATIONAL_RANKING_KEY}, {_REGIONAL_RANKING_KEY}, {_CATEGORY_RANKING_KEY})) AS chart",
            "merchant_id",
        )
        buyer_counts = ranking_entries.groupBy("chart", "merchant_id").agg(
            F.count("*").alias("buyers")
        )
        rankings = number_rows(
            buyer_counts.selectExpr("*", "-buyers AS rank"),
            ["chart"],
            ["rank", "merchant_id"],
            "place",
        )
        self._charts = write_through(rankings.drop("rank"), "charts")

    def personal(self, top_k: int = 5) -> DataFrame:
        """Recommend merchants popular in each customer's region, boosting their preferred categories.

        The score is the share of the region's customers who buy from the merchant, scaled by the
        customer's category affinity and activity level.
        """
        customers = self._history.groupBy("customer_id", "region").agg(
            F.count("*").alias("visited")
        )
        customers = write_through(customers, "customers")
        customer_count, total_visits = customers.agg(
            F.count("*"), F.sum("visited")
        ).first()
        regions = customers.groupBy(F.expr(f"{_REGIONAL_RANKING_KEY} AS chart")).agg(
            (1 / (F.count("*") + _REGION_PRIOR)).alias("per_buyer")
        )
        # Customers who have visited more merchants than average are more likely to try a new one.
        activity_ratio = F.col("visited") * customer_count / F.lit(total_visits)
        regional_weights = lookup(
            customers.selectExpr("*", f"{_REGIONAL_RANKING_KEY} AS chart"),
            regions,
            "chart",
        ).select(
            "customer_id",
            "region",
            "chart",
            "visited",
            (F.col("per_buyer") * activity_ratio).alias("weight"),
        )
        national_weights = regional_weights.withColumns(
            {
                "chart": F.expr(_NATIONAL_RANKING_KEY),
                "weight": F.col("weight") * _REGION_PRIOR / customer_count,
            }
        )
        return self._best_unvisited(
            union_by_name(
                [
                    national_weights,
                    regional_weights,
                    self._favourites(regional_weights, total_visits),
                ]
            ),
            top_k,
        )

    def popular(self, top_k: int = 5) -> DataFrame:
        """Return the popularity baseline: the unvisited merchants with the most buyers nationally."""
        customers = self._history.groupBy("customer_id").agg(
            F.count("*").alias("visited")
        )
        return self._best_unvisited(
            customers.selectExpr(
                "*", f"{_NATIONAL_RANKING_KEY} AS chart", "1D AS weight"
            ),
            top_k,
        )

    def evaluation(self, recommendations: DataFrame, top_k: int = 5) -> DataFrame:
        """Return one row of hit counts for the model and the baseline.

        A hit is a customer who bought from a recommended merchant on or after the cutoff.
        """
        variants = {True: recommendations, False: self.popular(top_k)}
        predictions = union_by_name(
            df.withColumn("by_model", F.lit(by_model))
            for by_model, df in variants.items()
        )
        visits = self._held_out.select("customer_id", "merchant_id").distinct()
        hits = (
            predictions.join(visits, visits.columns)
            .select("customer_id", "by_model")
            .distinct()
        )
        return hits.selectExpr(
            "count_if(by_model) AS model_hits",
            "count_if(NOT by_model) AS baseline_hits",
        )

    def _favourites(
        self, regional_weights: DataFrame, total_visits: int | None
    ) -> DataFrame:
        """Compute weights for categories with above-average affinity; others cannot outscore the regional ranking."""
        global_shares = self._history.groupBy("merchant_category").agg(
            (F.count("*") / F.lit(total_visits)).alias("usual_share")
        )
        category_counts = self._history.groupBy("customer_id", "merchant_category").agg(
            F.count("*").alias("in_category")
        )
        affinity_expr = f"(in_category / usual_share + {_PREFERENCE_PRIOR}) / (visited + {_PREFERENCE_PRIOR})"
        return (
            lookup(
                lookup(category_counts, global_shares, "merchant_category"),
                regional_weights,
                "customer_id",
            )
            .filter(f"{affinity_expr} > 1")
            .selectExpr(
                "customer_id",
                f"{_CATEGORY_RANKING_KEY} AS chart",
                "in_category AS visited",
                f"weight * {affinity_expr} AS weight",
            )
        )

    @cached_property
    def _regulars(self) -> DataFrame:
        """The small set of customers whose history exceeds ``_SHORT_HISTORY_THRESHOLD`` merchants."""
        counts = self._history.groupBy("customer_id").count()
        return write_through(
            counts.filter(F.col("count") > _SHORT_HISTORY_THRESHOLD).select(
                "customer_id"
            ),
            "regulars",
        )

    def _best_unvisited(self, weights: DataFrame, top_k: int) -> DataFrame:
        """Return the ``top_k`` unvisited merchants for each customer.

        Short histories only need the top entries of each ranking. If those can be broadcast, their
        candidates are not shuffled.
        """
        top_entries = write_through(
            self._charts.filter(
                F.col("place") <= _SHORT_HISTORY_THRESHOLD + top_k
            ).hint("rebalance"),
            "heads",
        )
        if not fits_broadcast(top_entries):
            return _select_top_k(
                self._from_whole_charts(weights, self._history, top_k), top_k
            )
        weights = write_through(
            weights.select("customer_id", "chart", "visited", "weight"), "weights"
        )
        long_history_inputs = [
            lookup(df, self._regulars, "customer_id", "left_semi")
            for df in (weights, self._history)
        ]
        candidates = [
            self._from_heads(weights, top_entries, top_k),
            self._from_whole_charts(*long_history_inputs, top_k),
        ]
        return union_by_name(_select_top_k(df, top_k) for df in candidates)

    def _from_heads(
        self, weights: DataFrame, top_entries: DataFrame, top_k: int
    ) -> DataFrame:
        # Rows are exploded after this shuffle, so set the partition count to prevent AQE coalescing.
        num_partitions = int(
            weights.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        short_histories = lookup(
            self._history, self._regulars, "customer_id", "left_anti"
        ).repartition(num_partitions, "customer_id")
        visited_merchants = short_histories.groupBy("customer_id").agg(
            F.collect_list("merchant_id").alias("seen")
        )
        positions = weights.join(visited_merchants, "customer_id").withColumn(
            "place", F.expr(f"explode(sequence(1, visited + {top_k:d}))")
        )
        return _score_candidates(
            lookup(positions, top_entries, ["chart", "place"]).filter(
                "NOT array_contains(seen, merchant_id)"
            )
        )

    def _from_whole_charts(
        self, weights: DataFrame, history: DataFrame, top_k: int
    ) -> DataFrame:
        depth_expr = f"visited + {top_k:d}"
        positions = (
            weights.withColumn(
                "block", F.expr(f"explode(sequence(1, {depth_expr}, {_BLOCK_SIZE}))")
            )
            .repartition("customer_id", "block")
            .withColumn(
                "place",
                F.expr(
                    f"explode(sequence(block, least(block + {_BLOCK_SIZE - 1}, {depth_expr})))"
                ),
            )
        )
        scores = _score_candidates(lookup(positions, self._charts, ["chart", "place"]))
        return scores.join(history, ["customer_id", "merchant_id"], "left_anti")


def _score_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("customer_id", "merchant_id").agg(
        F.expr("max(weight * buyers) AS score")
    )


def _select_top_k(scores: DataFrame, top_k: int) -> DataFrame:
    top_scores = top_n_per_key(
        scores, ["customer_id"], ["score DESC", "merchant_id"], top_k, "position"
    )
    return top_scores.select("customer_id", "position", "merchant_id", "score")
