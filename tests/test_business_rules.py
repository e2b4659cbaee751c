"""Test the most error-prone business rules against hand-computed results."""

import math

import pytest

from loanloom.plans import (
    arrears,
    dashboard,
    marts,
    origination,
    pricing,
    repayment,
    silver,
    validation,
)
from tests.helpers import make_application, assert_same_rows, table


def _make_applications_df(spark, *rows):
    return table(spark, "application_train", list(rows))


def test_rejected_rows_report_first_failed_rule(spark):
    applications_df = _make_applications_df(
        spark,
        make_application(None, amt_credit=-1.0),
        make_application(1),
        make_application(1),
        *[
            make_application(key, amt_credit=amount, target=7)
            for key, amount in [(2, 0.0), (3, math.nan), (4, None)]
        ],
        make_application(5, target=None, amt_income_total=0.0),
        make_application(6, amt_income_total=math.inf),
    )
    rejected_df = validation.rejected_applications(applications_df).select(
        "sk_id_curr", "rule_no"
    )
    assert_same_rows(
        rejected_df, [(None, 1), (1, 2), (2, 3), (3, 3), (4, 3), (5, 4), (6, 5)]
    )
    assert_same_rows(validation.valid_applications(applications_df, []), [(1,)])
    expected_funnel = [
        (1, 8, 1, 7),
        (2, 7, 1, 6),
        (3, 6, 3, 3),
        (4, 3, 1, 2),
        (5, 2, 1, 1),
    ]
    assert_same_rows(
        validation.build_validation_funnel(applications_df), expected_funnel
    )


def test_client_is_dropped_when_deduplication_keeps_invalid_row(spark):
    applications_df = _make_applications_df(
        spark,
        make_application(1),
        make_application(1, amt_credit=None, code_gender="F"),
    )
    assert validation.valid_applications(applications_df).isEmpty()
    conflicts_df = validation.duplicate_key_conflicts(applications_df)
    assert_same_rows(conflicts_df, [(1, 2, 2, "code_gender,amt_credit", True)])


def test_deduplication_keeps_same_row_for_column_subset(spark):
    applications_df = _make_applications_df(
        spark,
        make_application(1, cnt_children=2, region_population_relative=0.1),
        make_application(
            1, cnt_children=1, region_population_relative=0.9, days_birth=-1
        ),
        make_application(
            1, cnt_children=1, region_population_relative=0.9, days_birth=-2
        ),
    )
    assert_same_rows(
        validation.valid_applications(applications_df, ["region_population_relative"]),
        [(1, 0.9)],
    )


def test_counts_are_null_without_history_and_zero_for_null_ids(spark):
    clients_df = _make_applications_df(
        spark,
        make_application(1),
        make_application(2),
        make_application(3, amt_credit=10.0),
    )
    bureau_rows = [{"sk_id_curr": 1, "sk_id_bureau": 9, "days_credit": -5}] * 4 + [
        {"sk_id_curr": 2},
        {},
    ]
    payment_rows = [
        {"sk_id_curr": 1, "amt_payment": amount} for amount in (10.0, None, 20.0)
    ]
    silver_df = silver.silver_credits(
        clients_df,
        table(spark, "bureau", bureau_rows),
        table(spark, "installments_payments", payment_rows),
    )
    assert_same_rows(
        silver_df.select("sk_id_curr", silver.RANK, *silver.HISTORY_MEASURES),
        [
            (1, 1, 4, -20, 15.0, 0),
            (2, 1, 0, None, None, None),
            (3, 3, None, None, None, None),
        ],
    )
    assert_same_rows(marts.build_marketing_mart(silver_df).select("sk_id_curr"), [(3,)])
    assert dashboard.average_by_default_status(silver_df).first().nb_credits_ext == 2.0


def test_mean_of_regional_rates_differs_from_weighted_rate(spark):
    large_region_rows = [
        make_application(key, region_population_relative=0.2) for key in range(9)
    ]
    portfolio_df = marts.build_portfolio_mart(
        _make_applications_df(spark, make_application(99, target=1), *large_region_rows)
    )
    assert_same_rows(
        dashboard.compute_contract_default_rates(portfolio_df),
        [(None, 0.5, 1, 10, 0.1)],
    )


def test_kpi_means_are_truncated(spark):
    clients_df = _make_applications_df(
        spark, make_application(1, amt_credit=123.9, amt_income_total=0.5)
    )
    assert_same_rows(dashboard.compute_kpis(clients_df), [(1, 0, 123, 0)])


@pytest.mark.parametrize(
    ("due", "payments", "expected"),
    [
        pytest.param(0.8, [(-9, 0.1), (-7, 0.7)], (0.8, -7, 3), id="cents add exactly"),
        pytest.param(
            100.0,
            [(-9, 50.0), (-9, 50.0)],
            (50.0, None, None),
            id="a repeated row counts once",
        ),
        pytest.param(
            100.0,
            [(-9, 100.0), (-9, -100.0)],
            (0.0, None, None),
            id="reversed the same day",
        ),
        pytest.param(
            100.0, [(-12, 100.0), (-8, -100.0)], (0.0, -12, 0), id="reversed later"
        ),
        pytest.param(
            1.01, [(-10, 1.005), (None, 5.0)], (1.01, -10, 0), id="half a cent goes up"
        ),
        pytest.param(
            0.0, [(-10, None)], (0.0, None, None), id="nothing due and nothing paid"
        ),
        pytest.param(
            1e20,
            [(-9, 1e20), (-9, -0.01), (-8, 0.01)],
            (1e20, -8, 2),
            id="a cent beside a huge sum",
        ),
        pytest.param(
            1e40,
            [(-9, 1e40), (-9, -0.01), (-8, 0.01)],
            (1e40, -8, 2),
            id="beyond any decimal",
        ),
        pytest.param(
            5.0,
            [(-9, 1e300), (-9, -1e300), (-9, 4.99)],
            (4.99, None, None),
            id="a huge sum reversed",
        ),
    ],
)
def test_single_instalment_settlement(spark, due, payments, expected):
    instalment = dict.fromkeys(repayment.INSTALMENT_KEY, 1) | {
        "days_instalment": -10,
        "amt_instalment": due,
    }
    rows = [
        instalment | {"days_entry_payment": day, "amt_payment": amount}
        for day, amount in payments
    ]
    settlement_df = repayment.instalment_settlement(
        table(spark, "installments_payments", rows)
    )
    assert_same_rows(
        settlement_df.select("amt_paid", "settled_day", "days_late"), [expected]
    )


def test_credits_are_open_strictly_between_start_and_end_dates(spark):
    credits = [(-10, -5, 0.1), (-10, -20, 7.0), (-9, -6, 1e300), (-8, None, 0.2)]
    bureau_rows = [
        {
            "sk_id_curr": 1,
            "days_credit": start_day,
            "days_enddate_fact": end_day,
            "amt_credit_sum": amount,
        }
        for start_day, end_day, amount in credits
    ]
    previous_rows = [
        {"sk_id_prev": 1, "sk_id_curr": 1, "days_decision": day}
        for day in (-10, -9, -7, -6, -5)
    ]
    result_df = origination.compute_external_credits_at_decision(
        table(spark, "previous_application", previous_rows),
        table(spark, "bureau", bureau_rows),
    )
    expected = [
        (-10, 0, 0, 0.0),
        (-9, 2, 1, 0.1),
        (-7, 4, 3, 1e300),
        (-6, 4, 2, 0.3),
        (-5, 4, 1, 0.2),
    ]
    assert_same_rows(result_df.drop("sk_id_prev", "sk_id_curr"), expected)


def test_large_closed_credit_causes_no_precision_loss_in_open_credit(spark):
    base_row = {"sk_id_curr": 1, "days_credit": -10}
    bureau_rows = [
        base_row | {"amt_credit_sum": 1e300, "days_enddate_fact": -5},
        base_row | {"amt_credit_sum": 1e18},
    ]
    previous_df = table(
        spark,
        "previous_application",
        [{"sk_id_prev": 1, "sk_id_curr": 1, "days_decision": -1}],
    )
    result_df = origination.compute_external_credits_at_decision(
        previous_df, table(spark, "bureau", bureau_rows)
    )
    assert_same_rows(result_df.select("n_open", "open_credit"), [(1, 1e18)])


def test_implied_rates_match_original_interest_rates(spark):
    loan_terms = [
        (rate, months)
        for rate in (0.0001, 0.00011, 0.01, 0.3, 1.0)
        for months in (1, 2, 48, 100_000)
    ]
    loan = {"name_contract_status": "Approved", "amt_credit": 5000.0}
    rows = [
        loan
        | {
            "sk_id_prev": key,
            "cnt_payment": n,
            "amt_annuity": -5000 * r / math.expm1(-n * math.log1p(r)),
        }
        for key, (r, n) in enumerate(loan_terms)
    ]
    result_df = pricing.solve_implied_interest_rate(
        table(spark, "previous_application", rows)
    ).orderBy("sk_id_prev")
    assert [row.monthly_rate for row in result_df.collect()] == pytest.approx(
        [r for r, _ in loan_terms], rel=1e-9
    )


def test_missing_month_ends_arrears_spell_as_uncured(spark):
    dpd_by_month = [(-70, 5), (-69, 35), (-69, 0), (-68, 0)] + [
        (month, 9) for month in range(-66, -60)
    ]
    rows = [
        {"sk_id_prev": 1, "months_balance": month, "sk_dpd": dpd}
        for month, dpd in dpd_by_month + [(-59, 0)]
    ]
    statements_df = arrears.union_loan_statements(
        table(spark, "pos_cash_balance", rows), table(spark, "credit_card_balance", [])
    )
    expected = [("pos", 1, -70, -69, 2, 35, True), ("pos", 1, -66, -61, 6, 9, False)]
    assert_same_rows(arrears.find_arrears_spells(statements_df), expected)
