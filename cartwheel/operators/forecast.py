"""Customers' future order revenue, learned from their own past."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import parse as P

DAYS = 90
#: Past periods that the model learns to predict from what lies before them.
LESSONS = 2
#: Added to each squared input, as a share of its sum, so that few customers can't tilt the fit.
SHRINKAGE = 0.05


def clv_forecast(users: DataFrame, orders: DataFrame, cutoff: str = "2024-05-27") -> DataFrame:
    """Per user: predicted and actual order revenue of the ``DAYS`` days from ``cutoff`` on.

    A customer's revenue of a period is predicted from that of the period before and
    from the mean of all earlier ones, by one linear model. It is fitted to the last periods
    before the cutoff; all it needs from the data are a few sums over the customers.
    Orders from the cutoff on are never read for a prediction.
    """
    day = F.datediff(P.date("order_date"), F.lit(cutoff).cast("date"))
    sales = orders.select("user_id", F.floor(day / DAYS).alias("period"), P.money("total_amount").alias("amount")).where("period <= 0 AND amount IS NOT NULL")
    first = sales.agg(F.min("period")).first()[0] or 0
    # Period 0 is the one to predict. Of the periods before it, each lesson has its own last one.
    sums = [F.sum(F.when(F.col("period") == 0, F.col("amount"))).alias("actual")]
    for k in range(LESSONS + 1):
        sums.append(F.sum(F.when(F.col("period") == -k - 1, F.col("amount").cast("double"))).alias(f"last_{k}"))
        sums.append(F.sum(F.when(F.col("period") < -k - 1, F.col("amount").cast("double"))).alias(f"before_{k}"))
    rows = users.select("user_id").join(sales.groupBy("user_id").agg(*sums), "user_id", "left").na.fill(0.0)

    def inputs(k: int) -> list[Column]:
        earlier = max(-first - k - 1, 1)  # number of periods behind "before"
        return [F.lit(1.0), F.col(f"last_{k}"), F.col(f"before_{k}") / earlier]

    lessons = [k for k in range(1, LESSONS + 1) if -first > k] or [1]
    weights = _fitted(rows, [(inputs(k), F.col(f"last_{k - 1}")) for k in lessons])
    predicted = sum((x * w for x, w in zip(inputs(0), weights)), F.lit(0.0))
    return rows.select(
        "user_id",
        F.greatest(F.lit(0.0), predicted).alias("predicted_revenue"),
        F.coalesce("actual", F.lit(0)).cast(P.MONEY).alias("actual_revenue"),
    )


def _fitted(rows: DataFrame, lessons: list[tuple[list[Column], Column]]) -> list[float]:
    """Least squares over all rows and lessons, from sums of products alone."""
    size = len(lessons[0][0])
    products = [
        F.sum(sum((x[i] * (x[j] if j < size else y) for x, y in lessons), F.lit(0.0)))
        for i in range(size)
        for j in range(size + 1)
    ]
    total = np.array([v or 0.0 for v in rows.agg(*[p.alias(f"p{i}") for i, p in enumerate(products)]).first()]).reshape(size, size + 1)
    left, right = total[:, :size], total[:, size]
    left = left + np.diag(np.concatenate([[0.0], SHRINKAGE * np.diag(left)[1:]]))
    return [float(w) for w in np.linalg.lstsq(left, right, rcond=None)[0]]
