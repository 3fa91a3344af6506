"""Scoring open leads by their chance of converting, with a logistic regression on their attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.reports import CONVERTED, NOT_FOUND
from touchline.schema import MERGE_KEYS

ATTRIBUTES: tuple[str, ...] = ("Final_Source", "Source_Medium", "Operating_System", "Shifting_Type", "CUSTOMER_TYPE", "PACKAGE_NAME")


def score_open_leads(leads: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """``Mobile, Year, Month, Status, score`` of every lead with a CRM match that hasn't converted.

    Each value of each attribute is a feature, null and rare values included. The
    weights minimise the log loss summed over all leads plus half the sum of
    their squares; the intercept is free. Leads with equal attributes are trained on as
    one weighted row, so training depends on the number of combinations and not of leads.
    Where nothing has converted yet, every score is 0.
    """
    known = leads.where(~F.col("Status").eqNullSafe(NOT_FOUND)).select(
        *MERGE_KEYS, "Status", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null")).alias(f"_{c}") for c in attributes],
        F.coalesce(F.col("Status") == CONVERTED, F.lit(False)).cast("double").alias("_target"))
    names = [f"_{c}" for c in attributes]
    open_leads = known.where("_target = 0")
    kinds = known.groupBy("_target", *names).agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    total, converted = kinds.agg(F.sum("_weight"), F.sum(F.col("_weight") * F.col("_target"))).first()
    if not converted:
        return open_leads.select("Mobile", "Year", "Month", "Status", F.lit(0.0).alias("score"))
    places, flags = [f"{n}_place" for n in names], [f"{n}_flags" for n in names]
    model = Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=places, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=places, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="_features"),
        # The loss is a mean here, so the penalty is divided by the number of leads as well.
        LogisticRegression(featuresCol="_features", labelCol="_target", weightCol="_weight", probabilityCol="_chance",
                           regParam=1 / total, standardization=False, tol=1e-13, maxIter=1000),
    ]).fit(kinds)
    return model.transform(open_leads).select("Mobile", "Year", "Month", "Status", vector_to_array("_chance")[1].alias("score"))
