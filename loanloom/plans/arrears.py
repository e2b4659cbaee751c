"""Loan arrears and cure analysis from monthly statements. Restated months use the maximum days past due (DPD)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions import month_sets
from loanloom.functions.month_sets import (
    MONTHS_PER_BITMAP,
    month_bitmap_index,
    month_bit_position,
)
from loanloom.functions.numeric import array_sum
from loanloom.operators.frames import union_all_by_name, filter_not_null
from loanloom.operators.skew import apply_with_single_shuffle
from loanloom.schemas import CLIENT_ID, LOAN_ID

# Inclusive DPD upper bounds for buckets 0 to 3. A loan above the last bound is in default.
BUCKET_LIMITS = (0, 30, 60, 90)
DEFAULT_BUCKET = len(BUCKET_LIMITS)
BAD_DPD_THRESHOLD = 30
CURRENT_MONTH = -1

LOAN_KEY = ("product", LOAN_ID)
_BUCKETS = range(DEFAULT_BUCKET + 1)


def union_loan_statements(
    pos_statements: DataFrame, card_statements: DataFrame
) -> DataFrame:
    """Union POS and card statements as ``product``, loan ID, ``month`` and ``dpd``, dropping rows with nulls."""
    return union_all_by_name(
        filter_not_null(statements, LOAN_ID, "months_balance", "sk_dpd")
        .select(F.lit(product), LOAN_ID, "months_balance", "sk_dpd")
        .toDF(*LOAN_KEY, "month", "dpd")
        for product, statements in {
            "pos": pos_statements,
            "card": card_statements,
        }.items()
    )


def dpd_bucket(dpd_col: str) -> Column:
    """Map a days-past-due column to its arrears bucket."""
    return sum((F.col(dpd_col) > limit).cast("int") for limit in BUCKET_LIMITS)


def get_latest_loan_status(
    pos_statements: DataFrame, card_statements: DataFrame
) -> DataFrame:
    """Return the latest status of each loan from batch or streaming statements.

    Months and values can be missing, so each field takes its latest non-null value, or the maximum if that
    month was restated. ``is_open`` is true unless the latest status is ``Ended``. ``left_to_pay`` is the balance
    for cards and the number of remaining instalments otherwise. ``worst_dpd`` is the all-time maximum DPD.
    """
    products = {
        "pos": (pos_statements, "cnt_instalment_future"),
        "card": (card_statements, "amt_balance"),
    }
    statements = union_all_by_name(
        filter_not_null(df, LOAN_ID, "months_balance")
        .select(
            F.lit(product),
            LOAN_ID,
            "months_balance",
            CLIENT_ID,
            "sk_dpd",
            "name_contract_status",
            remaining_col,
        )
        .toDF(*LOAN_KEY, "month", CLIENT_ID, "dpd", "status", "left_to_pay")
        for product, (df, remaining_col) in products.items()
    )

    def latest_non_null(value: Column) -> Column:
        return F.max(
            F.when(value.isNotNull(), F.struct("month", value.alias("figure")))
        )["figure"]

    return statements.groupBy(*LOAN_KEY).agg(
        F.max("month").alias("month"),
        F.coalesce(~latest_non_null(F.col("status") == "Ended"), F.lit(True)).alias(
            "is_open"
        ),
        *[
            latest_non_null(F.col(name)).alias(name)
            for name in (CLIENT_ID, "dpd", "left_to_pay")
        ],
        F.max("dpd").alias("worst_dpd"),
    )


def _build_month_bitmaps(statements: DataFrame) -> DataFrame:
    """Build the ``reported`` and ``bucket_<number>`` month bitmaps per loan and bitmap index (``page``).

    The first month of each bitmap is also appended to the previous one, so consecutive months always share a bitmap.
    """
    bit_position = F.col("place")
    index_offset = F.col("pages_back")
    index_offsets = F.when(month_bit_position("month") == 0, F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    reported = month_sets.collect(bit_position)
    at_or_above = [
        reported,
        *[
            month_sets.collect(bit_position, F.col("dpd") > limit)
            for limit in BUCKET_LIMITS
        ],
    ]
    bucket_bitmaps = [
        *map(month_sets.without, at_or_above, at_or_above[1:]),
        at_or_above[-1],
    ]
    return (
        statements.withColumn("pages_back", F.explode(index_offsets))
        .withColumns(
            {
                "page": month_bitmap_index("month") - index_offset,
                "place": month_bit_position("month") + index_offset * MONTHS_PER_BITMAP,
            }
        )
        .groupBy(*LOAN_KEY, "page")
        .agg(
            F.min("month").alias("least_month"),
            F.max("month").alias("greatest_month"),
            reported.alias("reported"),
            *[bucket_bitmaps[bucket].alias(f"bucket_{bucket}") for bucket in _BUCKETS],
        )
    )


def statement_gaps(statements: DataFrame) -> DataFrame:
    """Find loans with missing statement months. Gaps truncate arrears spells and hide bucket transitions."""
    reported = F.col("reported")
    first_month = F.min("least_month")
    last_month = F.max("greatest_month")
    n_reported = F.sum(month_sets.size(reported))
    n_consecutive_pairs = F.sum(
        month_sets.size(month_sets.months_followed_by(reported, reported))
    )
    return (
        _build_month_bitmaps(statements)
        .groupBy(*LOAN_KEY)
        .agg(
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            (last_month.cast("bigint") - first_month + 1 - n_reported).alias(
                "n_missing"
            ),
            (n_reported - n_consecutive_pairs - 1).alias("n_gaps"),
        )
        .filter(F.col("n_gaps") > 0)
    )


def find_arrears_spells(statements: DataFrame) -> DataFrame:
    """Find each loan's runs of consecutive months in arrears. A spell is cured if the next month is on time.

    The window sorts only months in arrears, one row each, so partition size is bounded by the number of months.
    """
    # Gaps and islands: month minus row number is constant within a run, so it identifies the spell.
    spell_id = F.col("month").cast("bigint") - F.row_number().over(
        Window.partitionBy(*LOAN_KEY).orderBy("month")
    )
    spells = (
        statements.filter(F.col("dpd") > 0)
        .groupBy(*LOAN_KEY, "month")
        .agg(F.max("dpd").alias("dpd"))
        .withColumn("spell", spell_id)
        .groupBy(*LOAN_KEY, "spell")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("n_months"),
            F.max("dpd").alias("peak_dpd"),
        )
        .drop("spell")
    )
    is_cured = F.bit_get("reported", month_bit_position("last_month") + 1) == 1
    return (
        spells.withColumn("page", month_bitmap_index("last_month"))
        .join(_build_month_bitmaps(statements), [*LOAN_KEY, "page"])
        .select(*spells.columns, is_cured.alias("is_cured"))
    )


def _count_transitions(statements: DataFrame) -> DataFrame:
    """Count month-to-month transitions (``moves[from][to]``) and the loans currently in each bucket, per product."""
    bitmaps = [F.col(f"bucket_{bucket}") for bucket in _BUCKETS]
    transition_counts = [
        F.array(
            *[
                F.sum(F.bit_count(month_sets.months_followed_by(src, dst)))
                for dst in bitmaps
            ]
        )
        for src in bitmaps
    ]
    bitmap_index, bit_position = divmod(CURRENT_MONTH, MONTHS_PER_BITMAP)
    current_counts = [
        F.count_if(
            (F.col("page") == bitmap_index)
            & (F.bit_get(bitmap, F.lit(bit_position)) == 1)
        )
        for bitmap in bitmaps
    ]
    by_product = _build_month_bitmaps(statements).groupBy("product")
    return by_product.agg(
        F.array(*transition_counts).alias("moves"),
        F.array(*current_counts).alias("current_loans"),
    )


def compute_roll_rates(statements: DataFrame) -> DataFrame:
    """Compute month-to-month transition rates between arrears buckets for each product."""
    roll_rate = (F.col("n_moves") / array_sum("moves_out")).alias("roll_rate")
    return (
        _count_transitions(statements)
        .select("product", F.posexplode("moves").alias("from_bucket", "moves_out"))
        .select("*", F.posexplode("moves_out").alias("to_bucket", "n_moves"))
        .filter(F.col("n_moves") > 0)
        .select("product", "from_bucket", "to_bucket", "n_moves", roll_rate)
    )


def compute_arrears_by_loan_age(statements: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative share of loans that have exceeded 30 DPD, by months on book."""
    first_bad_month = F.min(F.when(F.col("dpd") > BAD_DPD_THRESHOLD, F.col("month")))
    exits = (
        statements.groupBy(*LOAN_KEY)
        .agg(
            (
                F.coalesce(first_bad_month, F.max("month")).cast("bigint")
                - F.min("month")
            ).alias("age_months"),
            first_bad_month.isNotNull().alias("went_bad"),
        )
        .groupBy("product", "age_months")
        .agg(F.count("*").alias("n_exits"), F.count_if("went_bad").alias("n_bad"))
    )
    product_window = Window.partitionBy("product")
    at_risk = exits.withColumn(
        "n_at_risk", F.sum("n_exits").over(product_window.orderBy(F.desc("age_months")))
    )
    survival = F.product(1 - F.col("n_bad") / F.col("n_at_risk")).over(
        product_window.orderBy("age_months")
    )
    bad_rate = (1 - survival).alias("cumulative_bad_rate")
    return at_risk.select("product", "age_months", "n_at_risk", "n_bad", bad_rate)


def _normalise_counts(counts: Column) -> Column:
    return F.transform(counts, lambda count: count / array_sum(counts))


def _apply_transition_matrix(probabilities: Column, matrix: Column) -> Column:
    """Return the bucket probabilities after one step of the transition ``matrix``."""
    return F.array(
        *[
            sum(probabilities[src] * matrix[src][dst] for src in _BUCKETS)
            for dst in _BUCKETS
        ]
    )


def _default_probability(
    transition_counts: Column, start_bucket: Column, horizon: Column
) -> Column:
    """Return the probability of default within ``horizon`` months from ``start_bucket``, given ``transition_counts``.

    Uses matrix exponentiation by squaring, one step per bit of ``horizon``, so even extreme horizons are cheap.
    """

    def one_hot(bucket: Column) -> Column:
        return F.array(*[(bucket == index).cast("double") for index in _BUCKETS])

    def build_transition_row(outgoing_counts: Column, bucket: Column) -> Column:
        is_absorbing = (bucket == DEFAULT_BUCKET) | (array_sum(outgoing_counts) == 0)
        return F.when(is_absorbing, one_hot(bucket)).otherwise(
            _normalise_counts(outgoing_counts)
        )

    def square_and_multiply(acc: Column, bit_position: Column) -> Column:
        probabilities = acc["chances"]
        matrix = acc["chain"]
        next_probabilities = F.when(
            F.bit_get(horizon, bit_position) == 1,
            _apply_transition_matrix(probabilities, matrix),
        ).otherwise(probabilities)
        squared = F.transform(
            F.transform(matrix, lambda row: _apply_transition_matrix(row, matrix)),
            _normalise_counts,
        )
        return F.struct(next_probabilities.alias("chances"), squared.alias("chain"))

    initial_state = F.struct(
        one_hot(start_bucket).alias("chances"),
        F.transform(transition_counts, build_transition_row).alias("chain"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(horizon)) - 1),
        initial_state,
        square_and_multiply,
    )["chances"][DEFAULT_BUCKET]


def with_default_probability(groups: DataFrame, statements: DataFrame) -> DataFrame:
    """Add ``p_default`` for a ``product``, ``start_bucket`` and ``horizon``; null if the product has no roll rates."""
    product_transitions = _count_transitions(statements).filter(
        array_sum(F.flatten("moves")) > 0
    )
    p_default = F.when(
        F.isnotnull("moves"),
        _default_probability(F.col("moves"), F.col("start_bucket"), F.col("horizon")),
    )
    joined = groups.join(F.broadcast(product_transitions), "product", "left")
    return joined.select(*groups.columns, p_default.alias("p_default"))


def project_arrears(statements: DataFrame, months_ahead: int = 24) -> DataFrame:
    """Project expected defaults for the current month's loans, modelling observed roll rates as a Markov chain.

    Default is an absorbing state, as is any bucket with no observed outgoing transitions.
    """
    start_bucket = F.col("start_bucket")
    return (
        _count_transitions(statements)
        .filter(array_sum(F.flatten("moves")) > 0)
        .withColumn(
            "start_bucket", F.explode(F.sequence(F.lit(0), F.lit(DEFAULT_BUCKET - 1)))
        )
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(months_ahead))))
        .select(
            "product",
            "start_bucket",
            "horizon",
            F.col("current_loans")[start_bucket].alias("n_loans"),
            _default_probability(F.col("moves"), start_bucket, F.col("horizon")).alias(
                "p_default"
            ),
        )
        .withColumn("expected_defaults", F.col("n_loans") * F.col("p_default"))
    )


def _aggregate_client_months(statements: DataFrame) -> DataFrame:
    monthly = statements.groupBy(CLIENT_ID, "months_balance").agg(
        F.count_distinct(*LOAN_KEY).alias("n_loans"), F.max("sk_dpd").alias("dpd")
    )
    month, is_late = F.col("month"), F.col("dpd") > 0
    client_window = Window.partitionBy(CLIENT_ID).orderBy(month)
    trailing_12m_window = client_window.rangeBetween(-11, 0)
    return monthly.withColumn("month", F.col("months_balance").cast("bigint")).select(
        *monthly.columns,
        F.count("*").over(trailing_12m_window).alias("n_months_12m"),
        F.count_if(is_late).over(trailing_12m_window).alias("n_late_months_12m"),
        F.max("dpd").over(trailing_12m_window).alias("worst_dpd_12m"),
        (month - F.max(F.when(is_late, month)).over(client_window)).alias(
            "months_since_late"
        ),
        F.max("dpd")
        .over(client_window.rangeBetween(1, 12))
        .alias("worst_dpd_next_12m"),
    )


def client_months(pos_statements: DataFrame, card_statements: DataFrame) -> DataFrame:
    """Compute current, trailing 12-month and next 12-month arrears metrics per client and month, across all loans.

    Only ``worst_dpd_next_12m`` looks ahead, so it can serve as the label for the other columns. Windows span
    calendar months, and missing months are not filled. Each client's window partition has one row per month.
    """
    statements = union_all_by_name(
        filter_not_null(df, CLIENT_ID, LOAN_ID, "months_balance", "sk_dpd").select(
            CLIENT_ID,
            "months_balance",
            F.lit(product).alias("product"),
            LOAN_ID,
            "sk_dpd",
        )
        for product, df in enumerate([pos_statements, card_statements])
    )
    return apply_with_single_shuffle(statements, CLIENT_ID, _aggregate_client_months)
