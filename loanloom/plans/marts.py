"""The three data marts: marketing prospects, risk indicators and portfolio health."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import count_non_null, sum_or_zero
from loanloom.operators.frames import union_all_by_name
from loanloom.plans.silver import HISTORY_MEASURES, RANK
from loanloom.schemas import CLIENT_ID, CONTRACT_TYPE, REGION

MARKETING = "dm_marketing"
RISK = "dm_risque"
PORTFOLIO = "dm_bi"

CLIENT_VALUES = ("target", "amt_credit", "amt_income_total")
MARKETING_COLUMNS = (CLIENT_ID, *CLIENT_VALUES, CONTRACT_TYPE, "code_gender", RANK)
RISK_COLUMNS = (CLIENT_ID, *CLIENT_VALUES, *HISTORY_MEASURES, RANK)

# Primary key of each mart, also used as the sort order for pagination.
MART_KEYS = {
    MARKETING: (CLIENT_ID,),
    RISK: (CLIENT_ID,),
    PORTFOLIO: (REGION, CONTRACT_TYPE),
}
_ALL_KEYS = (CLIENT_ID, REGION, CONTRACT_TYPE)


def build_marketing_mart(silver: DataFrame) -> DataFrame:
    """Select clients with no credit bureau record. A count of 0 still implies a record, so only null qualifies."""
    return silver.filter(F.col("nb_credits_externes").isNull()).select(
        *MARKETING_COLUMNS
    )


def filter_without_credit_history(clients: DataFrame, bureau: DataFrame) -> DataFrame:
    """Return the marketing mart's clients using only an anti join on the client IDs in ``bureau``."""
    return clients.join(bureau.select(CLIENT_ID).distinct(), CLIENT_ID, "left_anti")


def build_risk_mart(silver: DataFrame) -> DataFrame:
    """Select the default label and risk indicators for every client."""
    return silver.select(*RISK_COLUMNS)


def build_portfolio_mart(clients: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate clients, credit and defaults by region, contract type and any additional ``per`` columns."""
    totals = clients.groupBy(*per, REGION, CONTRACT_TYPE).agg(
        F.count("*").alias("nb_clients"),
        F.sum("amt_credit").alias("total_credit"),
        F.sum("target").alias("nb_defauts"),
    )
    return finalise_portfolio_measures(totals, [*per, REGION, CONTRACT_TYPE])


def finalise_portfolio_measures(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add average credit and default rate, derived from the portfolio mart's three additive measures."""
    return totals.select(
        *keys,
        "nb_clients",
        "total_credit",
        (F.col("total_credit") / F.col("nb_clients")).alias("avg_credit"),
        "nb_defauts",
        (F.col("nb_defauts") / F.col("nb_clients")).alias("taux_defaut"),
    )


def build_all_marts(silver: DataFrame) -> dict[str, DataFrame]:
    """Build all marts, keyed by name. Silver has one row per client, so none of them needs deduplication."""
    return {
        MARKETING: build_marketing_mart(silver),
        RISK: build_risk_mart(silver),
        PORTFOLIO: build_portfolio_mart(silver),
    }


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, client, default and credit totals of each mart or client table for reconciliation."""

    def compute_table_totals(name: str, table: DataFrame) -> DataFrame:
        client_count, default_count, credit = (
            ("nb_clients", "nb_defauts", "total_credit")
            if name == PORTFOLIO
            else (F.lit(1), "target", "amt_credit")
        )
        return table.agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("n_rows"),
            F.lit(len(table.columns)).alias("n_columns"),
            sum_or_zero(count_non_null(table.columns)).alias("n_values"),
            sum_or_zero(client_count).alias("n_clients"),
            sum_or_zero(default_count).alias("n_defaults"),
            sum_or_zero(credit).alias("total_credit"),
        )

    return union_all_by_name(
        compute_table_totals(name, table) for name, table in tables.items()
    )


def summarise_served_rows(pages: Mapping[tuple[str, int], DataFrame]) -> DataFrame:
    """Return each row's keys, credit and non-null value count. ``pages`` is keyed by mart name and page number."""

    def summarise_page(
        mart_name: str, page_number: int, page_df: DataFrame
    ) -> DataFrame:
        keys = [
            (F.col(key) if key in page_df.columns else F.lit(None)).alias(key)
            for key in _ALL_KEYS
        ]
        return page_df.select(
            F.lit(mart_name).alias("mart"),
            F.lit(page_number).alias("page"),
            "row_no",
            *keys,
            F.col("total_credit" if mart_name == PORTFOLIO else "amt_credit").alias(
                "credit"
            ),
            count_non_null(page_df.drop("row_no").columns).alias("n_values"),
        )

    return union_all_by_name(
        summarise_page(*page_key, page_df) for page_key, page_df in pages.items()
    )
