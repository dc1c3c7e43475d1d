"""Models over the access history, trained and scored with Spark MLlib.

Features are built with native expressions from silver and gold; MLlib fits the models
with distributed passes over the training rows.  Both models are evaluated on held-out
later dates, so no future entry informs a past prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _split_by_date(df: DataFrame, date_col: str, holdout_fraction: float):
    """Training rows before a cut date, test rows from it on; the cut is an approximate quantile.

    The features are checkpointed to the shared folder first: model fitting makes many
    passes, and each would otherwise recompute the whole cleaning plan.
    """
    df = df.checkpoint(eager=True)
    cut = df.agg(F.percentile_approx(F.unix_date(F.col(date_col)), 1 - holdout_fraction, 10000)).first()[0]
    before = F.unix_date(F.col(date_col)) < F.lit(int(cut))
    return df.filter(before), df.filter(~before)


def capacity_features(silver: DataFrame) -> DataFrame:
    """One row per valid entry: label (over capacity) and calendar, hour and type features."""
    return silver.filter(F.col("is_valid")).select(
        "event_date",
        F.col("over_capacity").cast("double").alias("label"),
        F.col("event_hour").cast("double").alias("hour"),
        (F.dayofweek("event_date") - 1).cast("double").alias("weekday_num"),
        F.col("vehicle_type"),
        F.col("is_holiday").cast("double").alias("holiday"),
        F.col("is_vacation").cast("double").alias("vacation"),
        F.month("event_date").cast("double").alias("month"),
    )


def overcapacity_classifier(silver: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Fit a logistic model on earlier entries and score later ones.

    Returns one row per held-out entry with its date, hour, type, the observed label, the
    predicted probability of finding the car park over capacity and the predicted label.
    Over-capacity entries are rare, so few probabilities reach a half: the label is true from
    the probability on that as many training entries reach as were over capacity.
    """
    data = capacity_features(silver)
    train, test = _split_by_date(data, "event_date", holdout_fraction)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["vehicle_type", "hour", "weekday_num"], outputCols=["type_ix", "hour_ix", "dow_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_ix", "hour_ix", "dow_ix"], outputCols=["type_oh", "hour_oh", "dow_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["type_oh", "hour_oh", "dow_oh", "holiday", "vacation", "month"], outputCol="features"),
        LogisticRegression(maxIter=30, regParam=0.01),
    ])
    model = pipeline.fit(train)
    probability = vector_to_array("probability")[1]
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    least = model.transform(train).agg(F.percentile_approx(probability, 1 - rate, 10_000)).first()[0]
    return model.transform(test).select(
        "event_date", F.col("hour").cast("int").alias("event_hour"), "vehicle_type",
        F.col("label").cast("boolean").alias("over_capacity"),
        probability.alias("probability"),
        (F.lit(rate > 0) & (probability >= least)).alias("predicted_over_capacity"),
    )


def classifier_quality(scored: DataFrame) -> dict:
    """How well held-out probabilities rank over-capacity entries (AUC), and both labels' rates."""
    rates = scored.agg(
        F.avg(F.col("predicted_over_capacity").cast("double")).alias("predicted_rate"),
        F.avg(F.col("over_capacity").cast("double")).alias("positive_rate"),
    ).first()
    labelled = scored.select("probability", F.col("over_capacity").cast("double").alias("label"))
    return {"auc": BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled), **rates.asDict()}


def demand_features(hourly: DataFrame, coming_days: int = 7) -> DataFrame:
    """Entries of every type, date and hour, those without any included, and what was known before.

    Covers every month that holds entries, up to the last date that is not in the future, so
    a stray early date adds no more than its month, and the ``coming_days`` after that date,
    whose entries are NULL.  Past means end ``coming_days`` before
    a day, so they are known for every day to forecast.  Coming days count as normal days.
    """
    past = hourly.filter(F.col("event_date") <= F.current_date())
    counts = past.groupBy("event_date", "event_hour", "vehicle_type").agg(F.sum("total_accesses").cast("double").alias("entries"))
    flags = past.groupBy("event_date").agg(*[
        (F.avg(F.col(c).cast("double")) > 0.5).cast("double").alias(n) for c, n in (("is_holiday", "holiday"), ("is_vacation", "vacation"))
    ])
    first, last, months = past.agg(F.min("event_date"), F.max("event_date"), F.collect_set(F.trunc("event_date", "month"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    held = F.flatten(F.transform(F.array(*map(F.lit, months)).cast("array<date>"), lambda m: F.sequence(m, F.last_day(m))))
    days = F.concat(F.filter(held, lambda d: d.between(first, last)), F.sequence(F.date_add(last, 1), F.date_add(last, coming_days)))
    grid = past.select("vehicle_type").distinct().select("vehicle_type", F.explode(days).alias("event_date"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("event_hour"))
    rows = grid.join(counts, ["event_date", "event_hour", "vehicle_type"], "left").join(flags, "event_date", "left")
    rows = rows.select(
        "event_date", "event_hour", "vehicle_type", F.when(F.col("event_date") <= last, F.coalesce("entries", F.lit(0.0))).alias("label"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("holiday", "vacation")],
        F.dayofweek("event_date").alias("weekday"), F.unix_date("event_date").alias("day"),
    )

    def mean_before(days: int, *keys: str):
        """Mean of the same type and hour over so many days; a partition holds one row a day."""
        window = Window.partitionBy("vehicle_type", "event_hour", *keys).orderBy("day").rangeBetween(1 - coming_days - days, -coming_days)
        return F.coalesce(F.avg("label").over(window), F.lit(0.0))

    rows = rows.select("*", mean_before(28).alias("month_mean"), mean_before(364).alias("year_mean"), mean_before(182, "weekday").alias("weekday_mean"))
    return rows.select("*", *[(F.col(c) * F.col("weekday_mean")).alias(f"{c}_mean") for c in ("holiday", "vacation")])


def hourly_demand_forecast(hourly: DataFrame, holdout_fraction: float = 0.2, coming_days: int = 7) -> DataFrame:
    """Forecast entries per type and hour for held-out past days and for the coming days.

    A linear model weighs the means of past weeks and months and the calendar flags.
    Returns one row per (date, hour, type) with the observed entries, NULL for coming days,
    and the forecast.
    """
    data = demand_features(hourly, coming_days)
    train, test = _split_by_date(data, "event_date", holdout_fraction)
    features = ["month_mean", "year_mean", "weekday_mean", "holiday", "vacation", "holiday_mean", "vacation_mean"]
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), LinearRegression(regParam=1e-4)]).fit(train)
    return model.transform(test).select(
        "event_date", "event_hour", "vehicle_type",
        F.col("label").cast("long").alias("observed_accesses"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_accesses"),
    )


def forecast_error(forecast: DataFrame) -> dict:
    """Root mean squared error of held-out forecasts, and of forecasting the held-out mean."""
    r = forecast.filter(F.col("observed_accesses").isNotNull()).agg(
        F.sqrt(F.avg((F.col("observed_accesses") - F.col("forecast_accesses")) ** 2)).alias("rmse"),
        F.stddev_pop(F.col("observed_accesses")).alias("baseline"),
    ).first()
    return {"rmse": r["rmse"], "baseline": r["baseline"]}
