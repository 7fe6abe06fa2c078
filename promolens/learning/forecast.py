"""Daily purchase volume forecasts by merchant category."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.plans.purchases import valid_purchases, with_category
from promolens.settings import COMPARISON_DAYS

# Days of the month on or just after payday.
_PAYDAYS = (28, 29, 30, 31, 1, 2, 3)
# Days with residuals beyond this many standard deviations, such as sales or outages, are downweighted.
_OUTLIER_DEVIATIONS = 1.5
# Ridge penalty that shrinks the coefficients of low-volume categories toward zero.
_SHRINKAGE = 10.0


def forecast_daily_purchases(
    transactions: DataFrame,
    merchants: DataFrame,
    start_date: date,
    horizon_days: int = COMPARISON_DAYS,
    half_life: int = 120,
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date`` for every category with an earlier purchase.

    Daily counts are aggregated in Spark. A robust Poisson regression on weekday, payday and trend is
    then fitted to each category's full history, with sample weights halving every ``half_life`` days of age.
    For evaluation, ``naive`` is the mean for the same weekday over the previous four weeks, and ``actual``
    is the observed count.
    """

    def fit_robust_poisson(
        design: np.ndarray, counts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        coefficients = np.append(
            np.log(np.average(counts, weights=weights)), np.zeros(design.shape[1] - 1)
        )
        penalty = np.diag(np.append(0, np.full(design.shape[1] - 1, _SHRINKAGE)))
        for _ in range(50):
            mean = np.exp(design @ coefficients)
            abs_residuals = np.abs(counts - mean) / np.sqrt(mean + 1)
            median_residual = np.quantile(
                abs_residuals, 0.5, weights=weights, method="inverted_cdf"
            )
            outlier_threshold = _OUTLIER_DEVIATIONS * max(1.0, 1.4826 * median_residual)
            robust_weights = (
                weights
                * outlier_threshold
                / np.maximum(abs_residuals, outlier_threshold)
            )
            gradient = (
                design.T @ (robust_weights * (counts - mean)) - penalty @ coefficients
            )
            step = np.linalg.solve(
                design.T * (robust_weights * mean) @ design + penalty, gradient
            )
            coefficients += step / max(1.0, np.abs(step).max())
        return coefficients

    def forecast_category(series: pd.DataFrame) -> pd.DataFrame:
        if series["day"].min() >= start_date:
            return pd.DataFrame()
        offsets = np.arange(
            min((series["day"].min() - start_date).days, -28), horizon_days
        )
        dates = np.array(
            [start_date + timedelta(days=int(offset)) for offset in offsets]
        )
        counts = series.set_index("day")["n"].reindex(dates, fill_value=0).to_numpy()
        is_payday = [day.day in _PAYDAYS for day in dates]
        # The trend is roughly linear over the last year and then saturates, so a very old date cannot skew it.
        design = np.column_stack(
            [
                np.ones(len(offsets)),
                np.eye(7)[offsets % 7],
                is_payday,
                np.tanh(offsets / 365),
            ]
        )
        train_mask = (offsets < 0) & (dates >= series["day"].min())
        forecast_mask = offsets >= 0
        weights = 2.0 ** (offsets[train_mask] / half_life)
        is_active = weights @ counts[train_mask] > np.finfo(float).eps
        last_four_weeks = counts[offsets < 0][-28:].reshape(4, 7)
        return pd.DataFrame(
            {
                "merchant_category": series["merchant_category"].iloc[0],
                "day": dates[forecast_mask],
                "forecast": (
                    np.exp(
                        design[forecast_mask]
                        @ fit_robust_poisson(
                            design[train_mask], counts[train_mask], weights
                        )
                    )
                    if is_active
                    else 0.0
                ),
                "naive": last_four_weeks.mean(axis=0)[offsets[forecast_mask] % 7],
                "actual": counts[forecast_mask],
            }
        )

    merchant_counts = (
        valid_purchases(transactions).groupBy("merchant_id", "day").count()
    )
    category_counts = (
        with_category(merchant_counts, merchants)
        .groupBy("merchant_category", "day")
        .agg(F.sum("count").alias("n"))
    )
    schema = "merchant_category string, day date, forecast double, naive double, actual bigint"
    return category_counts.groupBy("merchant_category").applyInPandas(
        forecast_category, schema
    )


def forecast_evaluation(forecasts: DataFrame) -> DataFrame:
    """Return one row with total actual purchases and the total absolute errors of the model and naive baseline."""
    return forecasts.agg(
        F.sum("actual").alias("purchases"),
        F.expr("sum(abs(forecast - actual)) AS forecast_error"),
        F.expr("sum(abs(naive - actual)) AS naive_error"),
    )
