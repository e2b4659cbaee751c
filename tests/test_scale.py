"""Scalability tests: efficient query plans, and balanced tasks when one key holds a third of the rows."""

import re

import pytest
from pyspark.sql import DataFrame

from loanloom.jobs.silver import SILVER_SOURCES
from loanloom.operators import skew
from loanloom.plans import (
    arrears,
    details,
    history,
    origination,
    repayment,
    risk,
    silver,
    validation,
)
from loanloom.plans.changes import get_latest_changes, merge_changes
from loanloom.queries import inputs
from loanloom.queries.index import discover_queries
from loanloom.schemas import CLIENT_ID, EXTERNAL_CREDIT_ID, LOAN_ID, REGION, TABLES
from loanloom.sources.tables import read_sources
from loanloom.sources.workspace import materialize
from tests.helpers import (
    assert_matches_query,
    get_physical_plan,
    settings,
    measure_shuffle_sizes,
)

NUM_ROWS = 45_000
NUM_PARTITIONS = 16
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize(
    "name",
    [
        "rejected_applications",
        "duplicate_key_conflicts",
        "client_previous_detail",
        "bureau_balance_detail",
        "bureau_arrears_history",
        "card_usage",
        "instalment_settlement",
        "client_monthly_panel",
        "connected_client_groups",
    ],
)
@pytest.mark.usefixtures("no_key_is_harmless")
def test_skew_handling_preserves_results(spark, awkward_dir, name):
    assert_matches_query(
        name, discover_queries()[name](spark, awkward_dir), awkward_dir
    )


class TestBalance:
    @pytest.fixture
    def skewed(self, spark):
        """Yield a factory for synthetic tables whose ``skewed_columns`` hold one value in a third of the rows."""

        def make_skewed_df(table_name: str, *skewed_columns: str) -> DataFrame:
            def build_column_expr(field) -> str:
                data_type = field.dataType.simpleString()
                exprs = {
                    "bigint": "id",
                    "int": "pmod(hash(id), 90) + 1",
                    "double": "id + 1",
                    "string": "'Refused'",
                }
                base_expr = "id % 2" if field.name == "target" else exprs[data_type]
                value_expr = (
                    f"if(id % 3 = 0, 1, {base_expr})"
                    if field.name in skewed_columns
                    else base_expr
                )
                return f"CAST({value_expr} AS {data_type}) AS {field.name}"

            return spark.range(0, NUM_ROWS, numPartitions=NUM_PARTITIONS).selectExpr(
                *map(build_column_expr, TABLES[table_name])
            )

        with settings(spark, LARGE_DATA_CONF):
            yield make_skewed_df

    @staticmethod
    def assert_even_tasks(df: DataFrame) -> None:
        """Assert that each task gets under a fifth of the largest shuffle; a hot key would send a third to one task."""
        shuffle_sizes = measure_shuffle_sizes(df)
        assert max(map(max, shuffle_sizes)) < max(map(sum, shuffle_sizes)) / 5

    def test_unsalted_join_fails_balance_check(self, skewed):
        with pytest.raises(AssertionError):
            self.assert_even_tasks(
                skewed("bureau_balance").join(
                    skewed("bureau", EXTERNAL_CREDIT_ID), EXTERNAL_CREDIT_ID
                )
            )

    def test_heavily_duplicated_application_key(self, skewed):
        applications = skewed("application_train", CLIENT_ID)
        self.assert_even_tasks(validation.valid_applications(applications))
        self.assert_even_tasks(validation.rejected_applications(applications))
        self.assert_even_tasks(validation.duplicate_key_conflicts(applications))

    def test_skewed_region(self, skewed):
        clients = skewed("application_train", REGION).select(REGION, "amt_credit")
        self.assert_even_tasks(silver.with_credit_rank(clients))

    def test_aqe_splits_joins_on_skewed_amount_or_day(self, spark, skewed):
        clients = validation.valid_applications(
            skewed("application_train", REGION, "amt_credit")
        )
        requests = skewed("previous_application", CLIENT_ID, "days_decision")
        with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
            for joined_df in (
                silver.with_credit_rank(clients),
                silver.top_credits_per_region(clients),
                origination.compute_external_credits_at_decision(
                    requests, skewed("bureau")
                ),
                origination.refusals_funded_elsewhere(requests, skewed("bureau")),
            ):
                measure_shuffle_sizes(joined_df)
                assert "skew=true" in get_physical_plan(joined_df)

    def test_skewed_debt_burden(self, skewed):
        clients = skewed("application_train", "amt_credit", "amt_income_total")
        self.assert_even_tasks(risk.compute_default_rate_by_burden_decile(clients))

    def test_skewed_client_id(self, skewed):
        requests = skewed("previous_application", CLIENT_ID)
        bureau = skewed("bureau", CLIENT_ID)
        self.assert_even_tasks(
            details.join_client_history(
                skewed("application_train").select(CLIENT_ID), bureau
            )
        )
        self.assert_even_tasks(
            origination.compute_external_credits_at_decision(requests, bureau)
        )
        self.assert_even_tasks(origination.refusals_funded_elsewhere(requests, bureau))
        self.assert_even_tasks(origination.request_bursts(requests))

    def test_history_join_shuffles_clients_once_and_never_shuffles_hot_key_payments(
        self, skewed
    ):
        clients = validation.valid_applications(skewed("application_train", CLIENT_ID))
        payments = skewed("installments_payments", CLIENT_ID)
        skewed_sizes, baseline_sizes = (
            measure_shuffle_sizes(details.join_client_history(clients, df))
            for df in (payments, payments.filter(f"{CLIENT_ID} != 1"))
        )
        assert sum(map(sum, skewed_sizes)) < 1.05 * sum(map(sum, baseline_sizes))

    def test_skewed_loan_id(self, skewed):
        pos, cards = (
            skewed(name, CLIENT_ID, LOAN_ID)
            for name in ("pos_cash_balance", "credit_card_balance")
        )
        self.assert_even_tasks(
            repayment.instalment_settlement(
                skewed("installments_payments", *repayment.INSTALMENT_KEY)
            )
        )
        self.assert_even_tasks(history.card_usage(cards))
        self.assert_even_tasks(
            arrears.find_arrears_spells(arrears.union_loan_statements(pos, cards))
        )

    def test_skewed_credit_id_on_either_join_side(self, skewed):
        for bureau_skew_cols, balance_skew_cols in [
            ([EXTERNAL_CREDIT_ID], []),
            ([], [EXTERNAL_CREDIT_ID]),
        ]:
            bureau = skewed("bureau", *bureau_skew_cols)
            balance = skewed("bureau_balance", *balance_skew_cols)
            self.assert_even_tasks(
                details.bureau_balance_detail(
                    bureau.select(EXTERNAL_CREDIT_ID, CLIENT_ID), balance
                )
            )


class TestTaskSizes:
    @pytest.fixture(autouse=True)
    def small_tasks(self, spark, monkeypatch):
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 500, raising=False)
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            yield

    @staticmethod
    def assert_tasks_stay_small(spark, transform, *table_names: str) -> None:
        """Assert that the largest task's shuffle bytes less than double when the input grows fivefold."""

        def make_df(table_name: str, num_rows: int) -> DataFrame:
            exprs = {
                "bigint": "id div 3",
                "int": "id % 7",
                "double": "id + 1",
                "string": "'Active'",
            }
            column_types = {
                field.name: field.dataType.simpleString()
                for field in TABLES[table_name]
            }
            return spark.range(num_rows).selectExpr(
                *(
                    f"{data_type}({exprs[data_type]}) {column}"
                    for column, data_type in column_types.items()
                )
            )

        num_rows = 500 * spark.sparkContext.defaultParallelism
        baseline_sizes, scaled_sizes = (
            measure_shuffle_sizes(
                transform(*(make_df(name, size) for name in table_names))
            )
            for size in (num_rows, 5 * num_rows)
        )
        assert max(map(max, scaled_sizes)) < 2 * max(map(max, baseline_sizes))

    def test_settlement(self, spark):
        self.assert_tasks_stay_small(
            spark, repayment.instalment_settlement, "installments_payments"
        )

    def test_collections(self, spark):
        def compute_collections(payments: DataFrame) -> DataFrame:
            return repayment.collections_by_month(
                repayment.instalment_settlement(payments)
            )

        self.assert_tasks_stay_small(
            spark, compute_collections, "installments_payments"
        )

    def test_client_months(self, spark):
        self.assert_tasks_stay_small(
            spark, arrears.client_months, "pos_cash_balance", "credit_card_balance"
        )


class TestPlans:
    def test_report_prunes_columns_and_pushes_down_filters(self, spark, sample_dir):
        plan = get_physical_plan(
            discover_queries()["dashboard_kpis"](spark, sample_dir)
        )
        assert (
            "struct<sk_id_curr:bigint,target:int,amt_income_total:double,amt_credit:double>"
            in plan
        )
        assert "PushedFilters: [IsNotNull(sk_id_curr)]" in plan

    def test_history_measures_join_without_extra_shuffle(self, spark, sample_dir):
        with settings(spark, LARGE_DATA_CONF):
            plan = get_physical_plan(inputs.load_unranked_risk_mart(spark, sample_dir))
        assert plan.count("Exchange") == plan.count("FileScan") == 3

    def test_history_is_semi_joined_before_aggregation_for_few_clients(
        self, spark, sample_dir
    ):
        feed, bureau, payments = read_sources(
            spark, sample_dir, ["application_feed", *SILVER_SOURCES[1:]]
        ).values()
        plan = get_physical_plan(
            silver.with_history_measures(
                get_latest_changes(feed), bureau, payments, may_be_few=True
            )
        )
        assert re.search(r"partial_avg.*\n.*BroadcastHashJoin.*LeftSemi", plan)

    @pytest.mark.parametrize("name", ["page_risque", "page_risque_after_key"])
    def test_pagination_aggregates_and_ranks_only_clients_on_page(
        self, spark, sample_dir, name
    ):
        plan = get_physical_plan(discover_queries()[name](spark, sample_dir))
        assert (
            len(
                re.findall(
                    r"partial_count\(sk_id.*\n.*BroadcastHashJoin.*LeftSemi", plan
                )
            )
            == 2
        )
        assert "Window" not in plan

    def test_wide_rows_are_shuffled_once(self, spark, sample_dir):
        applications, *histories = read_sources(
            spark, sample_dir, SILVER_SOURCES
        ).values()
        feed = read_sources(spark, sample_dir, ["application_feed"])["application_feed"]
        with settings(
            spark, LARGE_DATA_CONF | {"spark.sql.debug.maxToStringFields": "99"}
        ):
            silver_df = silver.silver_credits(
                validation.valid_applications(applications), *histories
            )
            for df, expected_shuffles in [
                (silver_df, 0),
                (merge_changes(materialize(silver_df, "silver"), feed, *histories), 1),
            ]:
                plan = spark._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
                # Validation shuffles each row as a single struct, so column names appear only in later shuffles.
                assert (
                    len(re.findall(r"\) Exchange\nInput.*organization_type", plan))
                    == expected_shuffles
                )

    def test_marketing_mart_uses_key_only_anti_join(self, spark, sample_dir):
        plan = get_physical_plan(inputs.load_marketing_mart(spark, sample_dir))
        assert "LeftAnti" in plan and "ReadSchema: struct<sk_id_curr:bigint>" in plan

    def test_top_credits_applies_group_limit_before_shuffle(self, spark, sample_dir):
        plan = get_physical_plan(
            discover_queries()["top_credits_per_region"](spark, sample_dir)
        )
        assert re.search("WindowGroupLimit.*Partial", plan)

    def test_payments_are_shuffled_once_without_hot_keys(self, spark, sample_dir):
        assert (
            get_physical_plan(
                discover_queries()["instalment_settlement"](spark, sample_dir)
            ).count("Exchange")
            == 1
        )

    def test_date_filter_is_pushed_down_through_snapshot_validation(
        self, spark, sample_dir
    ):
        snapshots = spark.read.parquet(f"{sample_dir}/application_snapshots.parquet")
        filtered_df = validation.valid_applications(
            snapshots, per=["ingest_date"]
        ).filter("ingest_date = '2026-01-02'")
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            assert re.search(
                r"PushedFilters: \[[^]]*EqualTo\(ingest_date",
                get_physical_plan(filtered_df),
            )

    def test_hot_keys_returns_only_frequent_keys_including_null(self, spark):
        keys = spark.range(20 * skew.HARMLESS_ROWS).selectExpr(
            "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
        )
        assert set(skew.hot_keys(keys, "key")) == {7, None}
