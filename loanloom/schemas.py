"""Declared schemas for all data ingested into the lake.

``days_*`` and ``months_balance`` are relative to the client's current application; negative values are in the past.
``amt_*`` columns are monetary amounts in a single currency.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CLIENT_ID = "sk_id_curr"
EXTERNAL_CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
REGION = "region_population_relative"
CONTRACT_TYPE = "name_contract_type"

DAYS_PER_MONTH = 30

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


APPLICATIONS = _build_schema(
    sk_id_curr=_BIGINT,
    target=_INT,
    name_contract_type=_TEXT,
    code_gender=_TEXT,
    flag_own_realty=_TEXT,
    cnt_children=_INT,
    amt_income_total=_DOUBLE,
    amt_credit=_DOUBLE,
    amt_annuity=_DOUBLE,
    amt_goods_price=_DOUBLE,
    name_income_type=_TEXT,
    name_education_type=_TEXT,
    region_population_relative=_DOUBLE,
    days_birth=_INT,
    days_employed=_INT,
    organization_type=_TEXT,
    ext_source_1=_DOUBLE,
    ext_source_2=_DOUBLE,
    ext_source_3=_DOUBLE,
)

BUREAU = _build_schema(
    sk_id_curr=_BIGINT,
    sk_id_bureau=_BIGINT,
    credit_active=_TEXT,
    credit_type=_TEXT,
    days_credit=_INT,
    credit_day_overdue=_INT,
    days_credit_enddate=_INT,
    days_enddate_fact=_INT,
    amt_credit_sum=_DOUBLE,
    amt_credit_sum_debt=_DOUBLE,
    amt_credit_sum_overdue=_DOUBLE,
)

BUREAU_BALANCE = _build_schema(sk_id_bureau=_BIGINT, months_balance=_INT, status=_TEXT)

PREVIOUS_APPLICATIONS = _build_schema(
    sk_id_prev=_BIGINT,
    sk_id_curr=_BIGINT,
    name_contract_type=_TEXT,
    amt_annuity=_DOUBLE,
    amt_application=_DOUBLE,
    amt_credit=_DOUBLE,
    name_cash_loan_purpose=_TEXT,
    name_contract_status=_TEXT,
    days_decision=_INT,
    channel_type=_TEXT,
    cnt_payment=_INT,
)

PAYMENTS = _build_schema(
    sk_id_prev=_BIGINT,
    sk_id_curr=_BIGINT,
    num_instalment_version=_INT,
    num_instalment_number=_INT,
    days_instalment=_INT,
    days_entry_payment=_INT,
    amt_instalment=_DOUBLE,
    amt_payment=_DOUBLE,
)

CARD_STATEMENTS = _build_schema(
    sk_id_prev=_BIGINT,
    sk_id_curr=_BIGINT,
    months_balance=_INT,
    amt_balance=_DOUBLE,
    amt_credit_limit_actual=_DOUBLE,
    amt_drawings_current=_DOUBLE,
    amt_payment_current=_DOUBLE,
    name_contract_status=_TEXT,
    sk_dpd=_INT,
)

POS_STATEMENTS = _build_schema(
    sk_id_prev=_BIGINT,
    sk_id_curr=_BIGINT,
    months_balance=_INT,
    cnt_instalment=_INT,
    cnt_instalment_future=_INT,
    name_contract_status=_TEXT,
    sk_dpd=_INT,
)

# Application columns that are also carried by the full extracts and the change feed.
MAIN_VALUES = (
    "target",
    CONTRACT_TYPE,
    "code_gender",
    "amt_income_total",
    "amt_credit",
    REGION,
)
_MAIN_TYPES = {name: APPLICATIONS[name].dataType for name in MAIN_VALUES}

SNAPSHOTS = _build_schema(sk_id_curr=_BIGINT, **_MAIN_TYPES, ingest_date=DateType())

CHANGE_FEED = _build_schema(
    change_id=_BIGINT,
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    is_deleted=BooleanType(),
    sk_id_curr=_BIGINT,
    **_MAIN_TYPES,
)

# Co-signers of an external credit, in addition to the holder listed in the bureau reports.
BUREAU_PARTIES = _build_schema(
    sk_id_bureau=_BIGINT, sk_id_curr=_BIGINT, party_role=_TEXT
)

CSV_LINES = _build_schema(
    line_id=_BIGINT,
    source_name=_TEXT,
    file_name=_TEXT,
    line_no=_BIGINT,
    line_text=_TEXT,
)

APPLICATION_SOURCE = "application_train"

# The seven source tables in a delivery. The first column of each is its leading key column.
SOURCES = {
    APPLICATION_SOURCE: APPLICATIONS,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATIONS,
    "installments_payments": PAYMENTS,
    "credit_card_balance": CARD_STATEMENTS,
    "pos_cash_balance": POS_STATEMENTS,
}

HISTORY_SOURCES = tuple(name for name in SOURCES if name != APPLICATION_SOURCE)

TABLES = {
    **SOURCES,
    "application_snapshots": SNAPSHOTS,
    "application_feed": CHANGE_FEED,
    "bureau_parties": BUREAU_PARTIES,
    "csv_lines": CSV_LINES,
}
