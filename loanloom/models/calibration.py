"""Calibrate an external credit score to a default probability."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.plans.risk import count_outcomes
from loanloom.sources.workspace import materialize


def calibrate_score(clients: DataFrame, score_col: str = "ext_source_2") -> DataFrame:
    """Estimate a default probability per distinct score by isotonic regression, non-increasing as the score improves.

    Clients are aggregated by score first. Spark then pools adjacent scores within range partitions, so only
    the few remaining steps from each partition are merged on a single node.
    """
    counts = count_outcomes(clients.filter(F.col(score_col).isNotNull()), score_col)
    counts = materialize(counts.toDF(score_col, "n_clients", "n_defaults"), "scores")
    rates = counts.withColumn("rate", F.col("n_defaults") / F.col("n_clients"))
    if rates.isEmpty():
        return rates.withColumnRenamed("rate", "p_default")
    regression = IsotonicRegression(
        featuresCol=score_col,
        labelCol="rate",
        weightCol="n_clients",
        predictionCol="p_default",
        isotonic=False,
    )
    return regression.fit(rates).transform(counts)
