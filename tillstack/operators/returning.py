"""Forecast of which shoppers will buy again soon.

A logistic regression learns from the past: at several earlier days it
describes each shopper by the receipts until then, and sees who came back in
the days after.  All examples end by the cutoff, so nothing later is used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 60
ACTIVE_DAYS = 180
WINDOWS = (14, 30, 60, 90, ACTIVE_DAYS)


def habits(receipts: DataFrame, days: list[_dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each shopper active in the half year up to one of the ``days``, as of that day.

    Recency, age and numbers of receipts enter by their logarithms.
    ``returned`` is 1 if a receipt follows within ``horizon`` days.
    """
    age = F.datediff("day", "receipt_date")
    seen = receipts.select("member_id", "receipt_date", F.explode(F.array(*map(F.lit, days))).alias("day")).withColumn("age", age)
    past = F.when(F.col("age") >= 0, F.col("age"))
    counts = {f"in_{n}": F.count_if(F.col("age").between(0, n - 1)) for n in WINDOWS}
    rows = seen.groupBy("member_id", "day").agg(
        *(c.alias(name) for name, c in counts.items()), F.min(past).alias("recency"), F.max(past).alias("known"),
        F.max(F.col("age").between(-horizon, -1).cast("int")).alias("returned"),
    )
    active = rows.filter(F.col(f"in_{ACTIVE_DAYS}") > 0)
    return active.select("member_id", "returned", *(F.log1p(c).alias(c) for c in (*counts, "recency", "known")))


def member_return_forecast(receipts: DataFrame, cutoff: str | _dt.date | None = None, horizon: int = HORIZON_DAYS, examples: int = 5) -> DataFrame:
    """The chance that each recent shopper has a receipt in the ``horizon`` days after ``cutoff``.

    ``receipts`` has ``member_id`` and ``receipt_date``.  The cutoff defaults to
    ``horizon`` days before the last receipt.  Examples are taken ``horizon``
    days apart.  Without any, every chance is a half.
    """
    if cutoff is None:
        last = receipts.agg(F.max("receipt_date")).first()[0]
        cutoff = last and last - _dt.timedelta(days=horizon)
    elif isinstance(cutoff, str):
        cutoff = _dt.date.fromisoformat(cutoff)
    if cutoff is None:
        return receipts.select("member_id", F.lit(0.5).alias("return_probability")).limit(0)
    known = receipts.filter(F.col("receipt_date") <= F.lit(cutoff))
    days = [cutoff - _dt.timedelta(days=horizon * k) for k in range(1, examples + 1)]
    past, now = habits(known, days, horizon), habits(known, [cutoff], horizon)
    vector = VectorAssembler(inputCols=[c for c in now.columns if c not in ("member_id", "returned")], outputCol="features")
    past = vector.transform(past).select("features", "returned").persist()
    if past.isEmpty():
        return now.select("member_id", F.lit(0.5).alias("return_probability"))
    model = LogisticRegression(labelCol="returned", regParam=1e-4, maxIter=50).fit(past)
    past.unpersist()
    return model.transform(vector.transform(now)).select("member_id", vector_to_array("probability")[1].alias("return_probability"))
