"""Present value of an annuity with equal monthly instalments, as a function of the interest rate.

``log_rate`` is ln(1 + monthly rate). The log present value is convex and decreasing in ``log_rate``, so
Newton's method converges to a root from below without overshooting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_present_value(log_rate: Column, months: Column) -> Column:
    """Return the log present value of ``months`` instalments of 1, valued one month before the first."""
    return F.log(-F.expm1(-months * log_rate) / F.expm1(log_rate))


def macaulay_duration(log_rate: Column, months: Column) -> Column:
    """Return the Macaulay duration in months, which is the negative derivative of ``log_present_value``."""
    return -1 / F.expm1(-log_rate) - months / F.expm1(months * log_rate)
