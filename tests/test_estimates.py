"""Test that sketch-based queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from loanloom.plans.audit import PARENT_TABLE_BY_KEY
from loanloom.queries.analysis import approx_amount_quantiles
from loanloom.queries.quality import approx_distinct_keys, approx_heavy_clients
from loanloom.queries.specifications import build_specification
from loanloom.schemas import CLIENT_ID, HISTORY_SOURCES, SOURCES
from tests.helpers import run_sql


def test_distinct_key_counts_are_within_five_percent(result_of, data_dir):
    rows = result_of(approx_distinct_keys, data_dir).collect()
    table_keys = [
        (name, key)
        for name, schema in SOURCES.items()
        for key in PARENT_TABLE_BY_KEY
        if key in schema.names
    ]
    assert sorted(row[:2] for row in rows) == sorted(table_keys)
    for name, key, n_non_null, estimate in rows:
        sql = f"SELECT count({key}), count(DISTINCT {key}) FROM {name}"
        [(exact_non_null, exact_distinct)] = run_sql(data_dir, sql).fetchall()
        assert n_non_null == exact_non_null
        assert abs(estimate - exact_distinct) <= (
            max(0.05 * exact_distinct, 2) if exact_non_null else 0
        )


def test_heavy_hitters_are_reported_and_infrequent_clients_are_excluded(
    result_of, data_dir
):
    rows = result_of(approx_heavy_clients, data_dir).collect()
    for name in (name for name in HISTORY_SOURCES if CLIENT_ID in SOURCES[name].names):
        sql = f"SELECT sk_id_curr, count(*) FROM {name} WHERE sk_id_curr IS NOT NULL GROUP BY ALL"
        exact_counts = dict(run_sql(data_dir, sql).fetchall())
        total = sum(exact_counts.values())
        reported = {row.sk_id_curr: row for row in rows if row.table_name == name}
        assert reported.keys() >= {
            client_id
            for client_id, count in exact_counts.items()
            if count >= 0.01 * total
        }
        for client_id, row in reported.items():
            assert row.n_table_rows == total
            assert exact_counts[client_id] >= 0.005 * total
            assert abs(row.approx_rows - exact_counts[client_id]) <= 0.005 * total


def test_percentile_rank_error_is_within_half_a_percent(result_of, data_dir):
    sql = f"""
        WITH clients AS ({build_specification("valid_applications")})
        SELECT measure, name_contract_type, list(value ORDER BY value) FROM (
            SELECT 'amt_credit' AS measure, name_contract_type, amt_credit AS value FROM clients
            UNION ALL SELECT 'amt_income_total', name_contract_type, amt_income_total FROM clients
            UNION ALL SELECT 'amt_payment', name_contract_type, amt_payment
                FROM clients JOIN installments_payments USING (sk_id_curr)
        ) WHERE value IS NOT NULL GROUP BY ALL
    """
    groups = {
        (measure, contract_type): values
        for measure, contract_type, values in run_sql(data_dir, sql).fetchall()
    }
    rows = result_of(approx_amount_quantiles, data_dir).collect()
    assert len(rows) == len({row[:3] for row in rows}) == 5 * len(groups)
    for measure, contract_type, percentile, n_values, estimate in rows:
        values = groups[measure, contract_type]
        assert n_values == len(values) and estimate in values
        assert bisect_left(values, estimate) <= n_values * (percentile + 0.5) / 100 + 1
        assert bisect_right(values, estimate) >= n_values * (percentile - 0.5) / 100 - 1
