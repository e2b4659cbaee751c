"""Group fairness metrics for default risk scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.frames import explode_rows
from loanloom.schemas import CLIENT_ID

_GENDERS = ("F", "M")
_UNKNOWN = "unknown"


def compute_fairness_metrics(
    scores: DataFrame, clients: DataFrame, rejection_threshold: float = 0.1
) -> DataFrame:
    """Compute holdout metrics by gender and age band, assuming scores above ``rejection_threshold`` are rejected.

    A model can disadvantage a group through proxy features, even without using the protected attribute. Compare
    ``mean_p_default`` with ``default_rate`` for bias, and ``good_refused_rate`` for false positive rate disparity.
    ``impact_ratio`` is the group's approval rate divided by the overall rate; values below 0.8 warrant review.
    """
    gender = F.upper(F.trim("code_gender"))
    age = F.col("days_birth") / -365.25
    groups = {
        "gender": F.when(gender.isin(*_GENDERS), gender),
        "age": F.when(age < 30, "under 30")
        .when(age < 45, "30-44")
        .when(age < 60, "45-59")
        .when(age >= 60, "60+"),
    }
    is_approved = F.col("p_default") <= rejection_threshold
    group_metrics = (
        scores.filter("is_holdout")
        .join(clients.select(CLIENT_ID, "code_gender", "days_birth"), CLIENT_ID)
        .select(
            "*",
            explode_rows(
                {"attribute": name, "band": band.otherwise(_UNKNOWN)}
                for name, band in groups.items()
            ),
        )
        .groupBy("attribute", "band")
        .agg(
            F.count("*").alias("n_clients"),
            F.avg("target").alias("default_rate"),
            F.avg("p_default").alias("mean_p_default"),
            F.avg(is_approved.cast("int")).alias("approval_rate"),
            F.avg(F.when(F.col("target") == 0, (~is_approved).cast("int"))).alias(
                "good_refused_rate"
            ),
        )
    )
    attribute_window = Window.partitionBy("attribute")
    overall_approval_rate = F.sum(F.col("approval_rate") * F.col("n_clients")).over(
        attribute_window
    ) / F.sum("n_clients").over(attribute_window)
    return group_metrics.withColumn(
        "impact_ratio", F.try_divide("approval_rate", overall_approval_rate)
    )
