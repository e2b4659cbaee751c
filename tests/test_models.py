"""Test the models against brute-force reference solutions and check their accuracy on the holdout set."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanloom.models import default_risk, mart_model, propensity
from loanloom.models.fairness import compute_fairness_metrics
from loanloom.models.scorecard import Scorecard
from loanloom.models.segments import segment_prospects
from loanloom.operators.frames import create_literal_df
from loanloom.queries import inputs, models
from loanloom.queries.quality import valid_applications
from loanloom.queries.specifications import build_specification
from loanloom.sources.tables import read_sources
from tests.helpers import (
    make_application,
    assert_same_rows,
    run_sql,
    table,
    write_tables,
)


def _expected_result(data_dir, query_name: str) -> pd.DataFrame:
    return run_sql(data_dir, build_specification(query_name)).df()


def _compute_auc(scores, positives, negatives) -> float | None:
    """Compute AUC by pairwise comparison; ``positives`` and ``negatives`` are per-row class counts."""
    scores, positives, negatives = (
        np.asarray(values, dtype=float) for values in (scores, positives, negatives)
    )
    concordance = (np.sign(scores[:, None] - scores[None, :]) + 1) / 2
    n_pairs = positives.sum() * negatives.sum()
    return positives @ concordance @ negatives / n_pairs if n_pairs else None


def _build_mart_features(risk_pdf: pd.DataFrame) -> pd.DataFrame:
    features_pdf = risk_pdf.drop(columns=["sk_id_curr", "target"]).astype(float)
    return features_pdf.assign(
        no_history=risk_pdf.nb_credits_externes.isna() * 1.0
    ).fillna(0)


def _fit_gradient_descent(
    train_pdf: pd.DataFrame, target: pd.Series, l2_penalty: float
):
    """Fit logistic regression by gradient descent; return the weights and a function that predicts log odds."""

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        scaled = (pdf - train_pdf.mean()) / train_pdf.std().where(
            train_pdf.nunique() > 1, np.inf
        )
        return np.column_stack([np.ones(len(pdf)), scaled])

    x, y, weights = (
        build_design_matrix(train_pdf),
        target.to_numpy(dtype=float),
        np.zeros(train_pdf.shape[1] + 1),
    )
    for _ in range(200_000):
        gradient = (
            x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y)
            + l2_penalty * np.r_[0, weights[1:]]
        )
        weights -= gradient
        if np.abs(gradient).max() < 1e-11:
            return weights, lambda pdf: (build_design_matrix(pdf) * weights).sum(axis=1)
    raise AssertionError("gradient descent did not converge")


def test_coefficients_match_spark_ml(spark, sample_dir, tmp_path):
    risk_df = inputs.load_risk_mart(spark, sample_dir)
    mart_model.fit_odds_ratios(risk_df, str(tmp_path))
    features = array_to_vector(
        F.array(*[term.value() for term in mart_model.TERMS])
    ).alias("features")
    reference = LogisticRegression(labelCol="target", regParam=0.01, tol=1e-12).fit(
        risk_df.select("target", features)
    )
    coefficients = [
        term.weight / term.deviation
        for term in Scorecard.load(spark, str(tmp_path)).terms
    ]
    assert coefficients == pytest.approx(list(reference.coefficients), rel=1e-3)


def test_single_class_input_produces_scores_but_no_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, application_train=[make_application(key) for key in range(12)]
    )
    assert models.default_logistic_model(spark, data_dir).isEmpty()
    assert models.default_model_cross_validation(spark, data_dir).isEmpty()
    scores = models.default_risk_scores(spark, data_dir).collect()
    assert len(scores) == 12 and all(0 < row.p_default < 0.1 for row in scores)


def test_cross_validation_skips_fold_with_single_class_training_set(spark, tmp_path):
    clients = [
        make_application(key, target=int(key == -3), amt_credit=100.0 + key)
        for key in range(-8, 2)
    ]
    result_df = models.default_model_cross_validation(
        spark, write_tables(tmp_path, application_train=clients)
    )
    assert_same_rows(
        result_df.select("fold", "auc").distinct(),
        [(fold, None) for fold in (0, 1, 3, 4)],
    )


class TestDefaultRisk:
    def test_every_valid_client_gets_a_probability(self, result_of, data_dir):
        scores = result_of(models.default_risk_scores, data_dir).collect()
        sql = f"SELECT sk_id_curr, target, sk_id_curr % 5 = 0 FROM ({build_specification('valid_applications')})"
        assert_same_rows([row[:3] for row in scores], run_sql(data_dir, sql).fetchall())
        assert all(0 <= row.p_default <= 1 for row in scores)

    def test_holdout_scores_are_calibrated_and_outperform_best_external_score(
        self, spark, data_root, tmp_path
    ):
        data_dir = str(data_root / "sf0.1")
        scores_pdf = (
            models.default_risk_scores(spark, data_dir, str(tmp_path))
            .where("is_holdout")
            .toPandas()
        )
        holdout_pdf = scores_pdf.merge(
            _expected_result(data_dir, "valid_applications")[
                ["sk_id_curr", "ext_source_2"]
            ]
        )
        auc = _compute_auc(
            holdout_pdf.p_default, holdout_pdf.target, 1 - holdout_pdf.target
        )
        assert (
            auc
            > _compute_auc(
                -holdout_pdf.ext_source_2.fillna(0.5),
                holdout_pdf.target,
                1 - holdout_pdf.target,
            )
            + 0.02
        )
        assert holdout_pdf.p_default.mean() == pytest.approx(
            holdout_pdf.target.mean(), abs=0.02
        )
        saved_metrics = spark.read.parquet(
            f"{tmp_path}/default_model/holdout_quality"
        ).first()
        assert (saved_metrics.auc, saved_metrics.mean_p_default) == pytest.approx(
            (auc, holdout_pdf.p_default.mean())
        )

    def test_holdout_labels_do_not_leak_into_scores(self, spark, sample_dir, tmp_path):
        features_df = default_risk.build_client_features(
            read_sources(spark, sample_dir)
        )
        flipped_df = features_df.withColumn(
            "target", F.expr("if(is_holdout, 1 - target, target)")
        )
        score_dfs = []
        for name, df in {"true": features_df, "flipped": flipped_df}.items():
            default_risk.train(df, f"{tmp_path}/{name}")
            score_dfs.append(
                default_risk.score(df, f"{tmp_path}/{name}").drop("target")
            )
        assert_same_rows(*score_dfs)

    def test_every_client_gets_reason_codes_in_descending_order(
        self, result_of, data_dir
    ):
        reasons_pdf = result_of(models.default_score_reasons, data_dir).toPandas()
        assert set(reasons_pdf.sk_id_curr) == set(
            _expected_result(data_dir, "valid_applications").sk_id_curr
        )
        for _, client_pdf in (
            reasons_pdf.dropna().sort_values("reason_no").groupby("sk_id_curr")
        ):
            assert (
                list(client_pdf.reason_no) == [1, 2, 3][: len(client_pdf)]
                and client_pdf.indicator.is_unique
            )
            assert (
                client_pdf.odds_factor.is_monotonic_decreasing
                and (client_pdf.odds_factor >= 1).all()
            )

    def test_reason_code_reports_odds_ratio_against_mean_imputed_feature(
        self, spark, sample_dir, tmp_path
    ):
        features_df = default_risk.build_client_features(
            read_sources(spark, sample_dir)
        )
        model_dir = str(tmp_path)
        default_risk.train(features_df, model_dir)
        reasons_pdf = (
            default_risk.get_reason_codes(features_df, model_dir)
            .where("indicator = 'ext_source_2'")
            .toPandas()
        )
        imputed_scores_df = default_risk.score(
            features_df.withColumn("ext_source_2", F.lit(None).cast("double")),
            model_dir,
        )
        joined_pdf = reasons_pdf.merge(
            imputed_scores_df.toPandas(), on="sk_id_curr", suffixes=("", "_averaged")
        )
        odds, imputed_odds = (
            p / (1 - p) for p in (joined_pdf.p_default, joined_pdf.p_default_averaged)
        )
        assert len(joined_pdf) > 100
        np.testing.assert_allclose(odds / imputed_odds, joined_pdf.odds_factor)

    def test_fairness_report_counts_each_holdout_client_once_per_attribute(
        self, result_of, data_dir
    ):
        report = result_of(models.default_score_fairness, data_dir).collect()
        n_holdout = (
            _expected_result(data_dir, "valid_applications").sk_id_curr % 5 == 0
        ).sum()
        for attribute in ("gender", "age"):
            assert (
                sum(row.n_clients for row in report if row.attribute == attribute)
                == n_holdout
            )


def test_fairness_metrics_match_hand_computed_values(spark):
    demographics = [
        ("F", -9000),
        ("f ", -9000),
        ("M", -21915),
        ("X", None),
        ("M", -9000),
    ]
    clients = [
        make_application(key, code_gender=gender, days_birth=day)
        for key, (gender, day) in enumerate(demographics)
    ]
    scores = [
        (0, 0, True, 0.3),
        (1, 1, True, 0.1),
        (2, 0, True, 0.05),
        (3, 1, True, 0.9),
        (4, 0, False, 0.9),
    ]
    report_df = compute_fairness_metrics(
        create_literal_df(
            spark,
            scores,
            "sk_id_curr bigint, target int, is_holdout boolean, p_default double",
        ),
        table(spark, "application_train", clients),
    )
    metrics = [
        (2, 0.5, 0.2, 0.5, 1.0, 1.0),
        (1, 0.0, 0.05, 1.0, 0.0, 2.0),
        (1, 1.0, 0.9, 0.0, None, 0.0),
    ]
    groups = {"gender": ["F", "M", "unknown"], "age": ["under 30", "60+", "unknown"]}
    assert_same_rows(
        report_df,
        [
            (name, group, *row)
            for name in groups
            for group, row in zip(groups[name], metrics)
        ],
    )


class TestPropensity:

    def test_prospect_offers_do_not_leak_into_scores(self, spark, sample_dir, tmp_path):
        sources = read_sources(spark, sample_dir)
        clients_df = valid_applications(spark, sample_dir)
        bureau_df = sources["bureau"]
        previous_df = sources["previous_application"]
        variants = {
            "all": previous_df,
            "others": previous_df.join(bureau_df, "sk_id_curr", "left_semi"),
        }
        score_dfs = [
            propensity.score_prospects(
                clients_df, bureau_df, offers_df, f"{tmp_path}/{name}"
            ).drop("n_offers", "n_taken")
            for name, offers_df in variants.items()
        ]
        assert_same_rows(*score_dfs)


class TestSegments:
    @staticmethod
    def _checked_spread(segments_pdf: pd.DataFrame, clients_pdf: pd.DataFrame) -> float:
        """Assert that k-means has converged and return the inertia (within-cluster sum of squares)."""
        joined_pdf = segments_pdf.merge(clients_pdf, validate="one_to_one")
        assert len(joined_pdf) == len(segments_pdf) == len(clients_pdf)
        points = np.log(joined_pdf[["amt_credit", "amt_income_total"]])
        centroids = points.groupby(joined_pdf.segment).mean()
        assert list(centroids.index) == list(
            range(1, min(5, len(points.drop_duplicates())) + 1)
        )
        assigned_centroids = joined_pdf[["centre_log_credit", "centre_log_income"]]
        reported_centroids = (
            assigned_centroids.groupby(joined_pdf.segment).first().to_numpy().tolist()
        )
        assert reported_centroids == sorted(reported_centroids)
        np.testing.assert_allclose(
            assigned_centroids, centroids.loc[joined_pdf.segment], atol=1e-9
        )
        distances = np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assigned_distances = np.linalg.norm(
            points.to_numpy() - assigned_centroids.to_numpy(), axis=1
        )
        assert (
            assigned_distances <= distances.min(axis=1, initial=np.inf) + 0.02
        ).all()
        return (assigned_distances**2).sum()

    def _spread_of(self, spark, amounts) -> float:
        clients = [
            make_application(key, amt_credit=x, amt_income_total=y)
            for key, (x, y) in enumerate(amounts)
        ]
        segments_pdf = segment_prospects(
            table(spark, "application_train", clients)
        ).toPandas()
        return self._checked_spread(segments_pdf, pd.DataFrame(clients))

    @pytest.mark.parametrize("seed", range(3))
    def test_inertia_is_close_to_brute_force_optimum(self, spark, seed):
        points = np.random.default_rng(seed).normal(10, 1, (8, 2))
        assignments = np.eye(5)[np.array(list(product([0], *[range(5)] * 7)))]
        sums = np.einsum("dpk,px->dkx", assignments, points)
        sizes = assignments.sum(axis=1).clip(1)
        min_inertia = (points**2).sum() - ((sums**2).sum(axis=2) / sizes).sum(
            axis=1
        ).max()
        assert self._spread_of(spark, np.exp(points).tolist()) <= 1.1 * min_inertia

    def test_extreme_credit_outlier_does_not_merge_true_clusters(self, spark):
        noise = np.random.default_rng(0).normal(0, 0.05, (4, 50, 2))
        points = np.array([(8, 8), (8, 10), (10, 8), (13.33, 13.33)])[:, None] + noise
        min_inertia = 50 * noise.var(axis=1).sum()
        assert (
            self._spread_of(
                spark, [*np.exp(points).reshape(-1, 2).tolist(), (1e300, 1e4)]
            )
            <= 1.001 * min_inertia
        )

    @pytest.mark.parametrize(
        "amounts",
        [
            pytest.param([(5.0, 5.0)] * 3, id="one point"),
            pytest.param(
                [(5.0, 5.0), (5.0, 5.0), (5.0, 5.0001), (9.0, 1.0)], id="three points"
            ),
            pytest.param(
                [(1e300, 1.0)] + [(100.0, 50.0 + step) for step in range(4)],
                id="one far outlier",
            ),
        ],
    )
    def test_up_to_five_distinct_points_each_get_a_segment(self, spark, amounts):
        assert self._spread_of(spark, amounts) == pytest.approx(0)


def test_isotonic_calibration_matches_min_max_formula(result_of, data_dir):
    clients_pdf = _expected_result(data_dir, "valid_applications")
    counts_pdf = clients_pdf.groupby("ext_source_2").target.agg(["count", "sum"])
    cum_clients, cum_defaults = (
        np.r_[0, counts_pdf[name].cumsum()] for name in ("count", "sum")
    )
    # The isotonic fit at index i is the min over start <= i of the max over end >= i of the interval's default rate.
    means = (cum_defaults[None, 1:] - cum_defaults[:-1, None]) / (
        cum_clients[None, 1:] - cum_clients[:-1, None]
    ).clip(1)
    max_means = np.maximum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    fitted = [
        float(max_means[: index + 1, index].min(initial=math.inf))
        for index in range(len(counts_pdf))
    ]
    expected = [(*row, p) for row, p in zip(counts_pdf.itertuples(), fitted)]
    assert_same_rows(result_of(models.external_score_calibration, data_dir), expected)
