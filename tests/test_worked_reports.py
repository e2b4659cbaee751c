"""Test reports against hand-computed results on small datasets covering duplicates, nulls and boundary values."""

from datetime import date

import pytest

from loanloom.queries.index import discover_queries
from tests.helpers import make_application, assert_same_rows, write_tables


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def make_statements(*values: tuple) -> list[dict]:
    return rows(
        "sk_id_prev months_balance sk_dpd cnt_instalment_future name_contract_status",
        *values,
        sk_id_curr=1,
    )


def make_previous_applications(*values: tuple, **common_fields) -> list[dict]:
    return rows(
        "sk_id_prev sk_id_curr days_decision name_contract_status",
        *values,
        **common_fields,
    )


def make_payments(*values: tuple) -> list[dict]:
    columns = "sk_id_prev days_instalment amt_instalment days_entry_payment amt_payment"
    return rows(columns, *values, num_instalment_version=1, num_instalment_number=1)


LOAN_BOOK = {
    "pos_cash_balance": make_statements(
        # Closed while in arrears.
        (1, -5, 100, 3, "Active"),
        (1, -3, None, 0, "Ended"),
        # Exactly 30 days past due, with a duplicate statement and none for the latest month.
        *[(2, -2, 30, 10, "Active")] * 2,
        # Past maturity with four instalments overdue.
        (3, -1, 91, 0, "Active"),
        # Remaining term of ten years.
        (4, -1, 31, 120, "Active"),
        # No previous application provides its instalment amount.
        (5, -1, None, 6, None),
        # Default history: one of 100 months at 31 days past due was followed by a default.
        *[(6, month, 31, 1, "Active") for month in range(-110, -10)],
        (6, -10, 91, 0, "Ended"),
    ),
    "previous_application": rows(
        "sk_id_prev amt_annuity", (1, 10.0), (2, 10.0), (2, 10.0), (3, 10.0), (4, 10.0)
    ),
}


def test_provisions_cover_lifetime_of_every_open_loan(report):
    lifetime_loss_rate = (1 - 0.99**120) * 0.45
    expected = [
        ("pos", 1, 2, 1, 100.0, 0.0, 0.0),
        ("pos", 2, 1, 0, 1200.0, 1200 * lifetime_loss_rate, lifetime_loss_rate),
    ]
    assert_same_rows(
        report("loan_loss_provisions", **LOAN_BOOK),
        [*expected, ("pos", 3, 1, 0, 40.0, 18.0, 0.45)],
    )


def test_watchlist_contains_only_open_loans(report):
    expected = [("pos", 3, -1, 91, 91), ("pos", 4, -1, 31, 31)]
    assert_same_rows(report("stream_arrears_watchlist", **LOAN_BOOK), expected)


def test_debt_service_counts_each_credit_once(report):
    credits = [
        (7, 60.0, 60),
        (7, 60.0, 60),
        (7, 40.0, 60),
        (8, 100.0, 0),
        (None, 20.0, None),
        (9, None, 30),
    ]
    columns = "sk_id_bureau amt_credit_sum_debt days_credit_enddate"
    bureau = rows(columns, *credits, sk_id_curr=1, credit_active="Active")
    clients = [make_application(1, amt_annuity=34.0), make_application(2)]
    result_df = report(
        "debt_service_ratio", application_train=clients, bureau=bureau, **LOAN_BOOK
    )
    assert_same_rows(
        result_df, [(1, 34.0, 30.0, 36.0, 0.2, 1), (2, None, 0.0, 0.0, None, 0)]
    )


def test_channel_quality_uses_latest_decision_per_request(report):
    decisions = [
        (1, -99, "Refused"),
        (1, -98, "Approved"),
        (2, -98, "Approved"),
        (2, -98, "Approved"),
    ]
    decisions += [(3, -98, "Refused"), (4, -98, "Lapsed"), (5, None, None)]
    result_df = report(
        "channel_quality",
        previous_application=rows(
            "sk_id_prev days_decision name_contract_status", *decisions
        ),
        installments_payments=make_payments(
            (1, -90, 5.0, -60, 5.0), (2, -90, 5.0, -59, 5.0)
        ),
        pos_cash_balance=make_statements(
            (1, -1, 30, 1, "Active"), (2, -1, 31, 1, "Active")
        ),
    )
    assert_same_rows(result_df, [(None, None, 5, 2, 0.2, 2 / 3, 0.5, 0.5)])


def test_request_bursts_use_thirty_day_window(report):
    requests = [
        (1, 1, -40, "Refused"),
        (1, 1, -40, "Refused"),
        (2, 1, -11, "Approved"),
        (3, 1, None, "Approved"),
    ]
    outside_window = [(4, 2, -40, "Refused"), (5, 2, -10, "Approved")]
    result_df = report(
        "request_bursts",
        previous_application=make_previous_applications(*requests, *outside_window),
    )
    assert_same_rows(result_df, [(1, 2, 2, -11, 1)])


def test_refusals_funded_elsewhere_use_ninety_day_window(report):
    credits = [(1, 7, -10, 50.0, 1)] * 2 + [
        (1, 8, -10, None, 0),
        (1, 9, -100, 1.0, 0),
        (2, 6, -9, 1.0, 0),
    ]
    result_df = report(
        "refusals_funded_elsewhere",
        previous_application=make_previous_applications(
            (1, 1, -100, "Refused"), (1, 1, -100, "Refused"), (2, 2, -100, "Refused")
        ),
        bureau=rows(
            "sk_id_curr sk_id_bureau days_credit amt_credit_sum credit_day_overdue",
            *credits,
        ),
    )
    assert_same_rows(result_df, [(1, 1, -100, -10, 50.0, True)])


def test_collections_are_grouped_by_instalment_due_month(report):
    on_time = (1, -60, 10.0, -60, 99.0)
    thirty_days_late = (2, -31, 30.0, -1, 30.0)
    half_paid = (3, -45, 60.0, -45, 30.0)
    unpaid = (4, -30, 5.0, None, None)
    payments = make_payments(on_time, thirty_days_late, half_paid, half_paid, unpaid)
    expected = [(-2, 3, 100.0, 30.0, 0.1, 0.4, 0.4), (-1, 1, 5.0, 5.0, 0.0, 0.0, 0.0)]
    assert_same_rows(
        report("collections_by_month", installments_payments=payments), expected
    )


def test_closing_on_schedule_is_not_early_repayment(report):
    repaid_early = [
        (1, -9, 0, 6, "Active"),
        (1, -7, 0, 0, "Ended"),
        (1, -7, 0, 0, "Ended"),
    ]
    on_schedule = [(2, -9, 0, 6, "Active"), (2, -3, 0, 0, "Ended")]
    active = [(3, -1, 0, None, "Active")]
    statements = [
        row | {"cnt_instalment": 6}
        for row in make_statements(*repaid_early, *on_schedule, *active)
    ]
    assert_same_rows(
        report("early_repayment_by_term", pos_cash_balance=statements),
        [(6, 3, 2, 1, 0.5, 4.0)],
    )


def test_null_days_past_due_counts_as_statement_gap(report):
    months = [
        (1, -7, 0),
        (1, -7, 0),
        (1, -6, None),
        (1, -5, 0),
        (1, -2, 0),
        (2, -1, 0),
        (2, 0, 0),
    ]
    result_df = report(
        "statement_gaps",
        pos_cash_balance=rows("sk_id_prev months_balance sk_dpd", *months),
    )
    assert_same_rows(result_df, [("pos", 1, -7, -2, 3, 2)])


def test_wilson_intervals_per_category(report):
    cash_applications = [
        make_application(key, name_contract_type="Cash", target=key % 2)
        for key in (1, 1, 2)
    ]
    result_df = report(
        "default_rate_by_category",
        application_train=[*cash_applications, make_application(3)],
    )
    margin = 0.98 / 5.8416**0.5
    expected = [
        ("Cash", 2, 1, 0.5, 0.5 - margin, 0.5 + margin),
        (None, 1, 0, 0.0, 0.0, 3.8416 / 4.8416),
    ]
    assert_same_rows(
        result_df.filter("category = 'name_contract_type'").drop("category"), expected
    )


def test_tied_scores_are_approved_together(report):
    scored_rows = [
        (1, 0.9, 0),
        (1, 0.9, 0),
        (2, 0.5, 0),
        (3, 0.5, 1),
        (4, 0.1, 1),
        (5, None, 1),
    ]
    clients = [
        make_application(key, ext_source_2=score, target=target)
        for key, score, target in scored_rows
    ]
    result_df = report("approval_cutoffs", application_train=clients).filter(
        "approval_percent IN (25, 30, 75, 80)"
    )
    tied_cutoffs = [(percent, 0.5, 3, 1, 1 / 3, 0.5) for percent in (30, 75)]
    assert_same_rows(
        result_df, [(25, 0.9, 1, 0, 0.0, 1.0), *tied_cutoffs, (80, 0.1, 4, 2, 0.5, 0.0)]
    )


def test_portfolio_bridge_reconciles_opening_and_closing_credit(report):
    credits = {
        date(2026, 1, 1): [
            (1, 100.0),
            (1, 100.0),
            (2, 50.0),
            (3, 20.0),
            (4, 7.0),
            (None, 9.0),
        ],
        date(2026, 1, 3): [(1, 130.0), (2, 45.0), (3, 0.0), (4, 7.0), (5, 11.0)],
    }
    snapshots = [
        make_application(key, amt_credit=amount, ingest_date=day)
        for day in credits
        for key, amount in credits[day]
    ]
    result_df = report("portfolio_bridge", application_snapshots=snapshots)
    assert_same_rows(
        result_df, [(date(2026, 1, 3), 177.0, 11.0, 30.0, 5.0, 20.0, 193.0)]
    )


def test_shared_guarantor_links_borrowers_into_one_group(report):
    result_df = report(
        "connected_client_groups",
        application_train=[make_application(1), make_application(3, target=1)],
        bureau=rows("sk_id_curr sk_id_bureau", (1, 7), (3, 8), (4, 9)),
        bureau_parties=rows(
            "sk_id_curr sk_id_bureau", (2, 7), (2, 7), (2, 8), (4, 9), (None, 9)
        ),
    )
    assert_same_rows(
        result_df, [(client_id, 1, 3, 2000.0, 1) for client_id in (1, 2, 3)]
    )


def test_monthly_panel_looks_eleven_months_back_and_twelve_ahead(report):
    months = [
        (1, -13, 40),
        (1, -13, 40),
        (1, -12, 0),
        (2, -1, 0),
        (1, -1, 0),
        (1, 0, None),
    ]
    statements = rows("sk_id_prev months_balance sk_dpd", *months, sk_id_curr=1)
    result_df = report("client_monthly_panel", pos_cash_balance=statements)
    expected = [
        (-13, 1, 40, 1, 1, 40, 0, 0),
        (-12, 1, 0, 2, 1, 40, 1, 0),
        (-1, 2, 0, 2, 0, 0, 12, None),
    ]
    assert_same_rows(result_df.drop("sk_id_curr"), expected)


@pytest.mark.parametrize(
    "name", ["risk_feature_correlations", "default_logistic_model"]
)
def test_results_are_stable_when_squared_credit_would_overflow(report, name):
    def run_with_outlier(amount: float) -> list:
        clients = [
            make_application(key, amt_credit=100.0 + key, target=int(key % 4 == 0))
            for key in range(1, 12)
        ]
        return report(
            name,
            application_train=[
                *clients,
                make_application(99, amt_credit=amount, target=1),
            ],
        ).collect()

    assert_same_rows(run_with_outlier(1e200), run_with_outlier(1e100))
