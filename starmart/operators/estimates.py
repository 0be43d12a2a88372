"""Regression estimates: a price from the columns of its row, and the chance of an event.

The price model explains the logarithm of the price, so effects multiply and an estimate is never
negative.  It is fitted in one pass over the training rows: each task sums up products of
features, whose number does not grow with the data.  The chance is a logistic regression over
counts of equal examples, so its repeated passes read a small table, whatever the data's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values of a category with an effect of their own, the most frequent ones; others share one.
MAX_LEVELS = 20
# Effects are pulled towards none as if this many training rows showed none.
ROWS_WITHOUT_EFFECT = 10


def category_features(training: DataFrame, name: str, value: Column) -> dict[str, Column]:
    """One 0/1 feature per frequent non-NULL value that ``value`` takes in ``training``."""
    levels = training.select(value.alias("level")).where("level is not null").groupBy("level").count()
    frequent = levels.orderBy(F.desc("count"), "level").limit(MAX_LEVELS).collect()
    return {f"{name} {i}": F.coalesce((value == r.level).cast("double"), F.lit(0.0)) for i, r in enumerate(frequent)}


def number_features(name: str, value: Column) -> dict[str, Column]:
    """``value`` straight and as a logarithm, and a feature that says it is NULL; it must not be negative."""
    known = F.coalesce(value.cast("double"), F.lit(0.0))
    return {name: known, f"log {name}": F.log1p(known), f"no {name}": value.isNull().cast("double")}


def season_features(name: str, date: Column) -> dict[str, Column]:
    """The place of ``date`` in the year, as a point on a circle."""
    angle = F.dayofyear(date) * (2 * 3.141592653589793 / 365.25)
    return {f"{name} {f.__name__}": F.coalesce(f(angle), F.lit(0.0)) for f in (F.sin, F.cos)}


def estimated(rows: DataFrame, training: DataFrame, target: str, features: dict[str, Column], output: str) -> DataFrame:
    """``rows`` with ``output``: what ``target`` should be by ``features``, learned from ``training``.

    Only rows of ``training`` with a target count, a negative one as 0.  The estimate is the middle
    of the prices to expect, rounded to hundredths, and lies within the prices learned from; without
    any training row it is 0.
    """
    def assembled(df: DataFrame, **more: Column) -> DataFrame:
        vector = VectorAssembler(inputCols=[f"feature {n}" for n in features], outputCol="feature vector")
        wide = df.select("*", *(c.alias(n) for n, c in more.items()), *(f.alias(f"feature {n}") for n, f in features.items()))
        return vector.transform(wide).drop(*vector.getInputCols())

    known = training.where(F.col(target).isNotNull())
    paid = F.greatest(F.col(target), F.lit(0)).cast("double")
    n, lowest, highest = known.agg(F.count("*"), F.min(paid), F.max(paid)).first()
    if not n:
        return rows.withColumn(output, F.lit(0.0))
    regression = LinearRegression(
        featuresCol="feature vector", labelCol="target logarithm", predictionCol="expected logarithm",
        solver="normal", regParam=ROWS_WITHOUT_EFFECT / n,
    )
    model = regression.fit(assembled(known, **{"target logarithm": F.log1p(paid)}).select("feature vector", "target logarithm"))
    price = F.round(F.least(F.greatest(F.expm1("expected logarithm"), F.lit(lowest)), F.lit(highest)), 2)
    return model.transform(assembled(rows)).select(*rows.columns, price.alias(output))


def magnitude(amount: Column) -> Column:
    """Logarithm of 1 + ``amount`` in steps of a half, so that few distinct values remain."""
    return F.round(2 * F.log2(1 + amount)) / 2


def estimated_chance(rows: DataFrame, examples: DataFrame, outcome: str, features: list[str], output: str) -> DataFrame:
    """``rows`` with ``output``: how likely the boolean ``outcome`` is, learned from ``examples``.

    ``features`` are numeric columns of both, never NULL and with few distinct values each (see
    ``magnitude``).  If all examples ended alike, or there is none, every row gets their smoothed
    share, which is 0.5 without examples.  The order and partitions of the examples change nothing.
    """
    happened = F.count_if(outcome)
    total, positive = examples.agg(F.count("*"), happened).first()
    if not 0 < positive < total:
        return rows.withColumn(output, F.lit((positive + 0.5) / (total + 1)))
    equal = examples.groupBy(*features, F.col(outcome).cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    assembler = VectorAssembler(inputCols=features, outputCol="feature vector")
    ordered = equal.repartition(1).sortWithinPartitions(*features, "label")
    regression = LogisticRegression(
        featuresCol="feature vector", labelCol="label", weightCol="weight",
        regParam=ROWS_WITHOUT_EFFECT / total,
    )
    model = regression.fit(assembler.transform(ordered).select("feature vector", "label", "weight"))
    # Written out as a column: the fitted model's own function takes the session along, which cannot
    # be sent to tasks once the session has observed a write.
    weights = zip(features, model.coefficients.tolist())
    odds = reduce(lambda total, w: total + F.col(w[0]) * w[1], weights, F.lit(model.intercept))
    return rows.withColumn(output, F.round(1 / (1 + F.exp(-odds)), 6))
