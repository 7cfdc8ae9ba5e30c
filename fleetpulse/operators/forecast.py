"""Chance that a planned trip arrives late, learned from earlier trips."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators import detectors as D

PLANNED = ["org_id", "office", "product_type", "vendor", "trip_direction", "shift_type", "weekday", "hour", "km_band"]
HASHED_FEATURES = 1 << 12


def planned_features(trips: DataFrame) -> DataFrame:
    """What is known before departure, as text categories, with each one also taken per tenant."""
    known = trips.withColumns({
        "vendor": F.lower(F.trim("vendor_name")), "weekday": F.dayofweek("trip_date").cast("string"),
        "hour": F.hour("scheduled_arrival").cast("string"),
        "km_band": F.least(F.floor(F.col("planned_km") / 5), F.lit(20)).cast("string")})
    return known.withColumns({f"own_{c}": F.concat_ws("|", "org_id", c) for c in PLANNED[1:]})


def delay_forecast(trips: DataFrame, window: DataFrame, threshold: DataFrame, model_path: str) -> DataFrame:
    """Per timed trip of each tenant's latest week: ``trip_id, org_id, was_late, late_chance``.

    A logistic regression learns from the timed trips before that week and is
    saved at ``model_path`` for later forecasts (``PipelineModel.load``).
    Without any earlier trip every chance is one half.
    """
    timed = D.timed_trips(trips).join(threshold, "org_id").join(window.select("org_id", "anchor", "start_date"), "org_id")
    timed = planned_features(timed.withColumn("was_late", F.col("delay") > F.col("threshold")))
    earlier = timed.where("trip_date <= start_date").withColumn("label", F.col("was_late").cast("double"))
    week = timed.where("trip_date > start_date and trip_date <= anchor")
    if earlier.isEmpty():
        return week.select("trip_id", "org_id", "was_late", F.lit(0.5).alias("late_chance"))
    names = PLANNED + [f"own_{c}" for c in PLANNED[1:]]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(maxIter=30, regParam=0.01, standardization=False)]).fit(earlier.select("label", *names))
    model.save(model_path)
    return model.transform(week).select("trip_id", "org_id", "was_late",
                                        vector_to_array("probability")[1].alias("late_chance"))
