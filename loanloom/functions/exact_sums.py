"""Exact sums of finite amounts of any size, for totals that also subtract or are compared.

A double total keeps a residue when an amount is added and taken out again, and one absurd amount wipes out
all small ones for good. No decimal type spans all doubles. So an amount is written as a decimal number of
*units* of its *band*, a power of 10**8, and units are added up per band. A band has room for 10**11 amounts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BAND_DIGITS = 8
_UNITS_TYPE = "decimal(27, 18)"
_SUM_TYPE = "decimal(37, 18)"


def _shift_decimal_point(number: Column, bands: Column) -> Column:
    """The text of ``number`` with its decimal point moved right by so many bands."""
    parts = F.split(number.cast("string"), "E")
    return F.concat_ws(
        "E", parts[0], F.zeroifnull(F.get(parts, 1).cast("int")) + bands * _BAND_DIGITS
    )


def band_of(amount: Column) -> Column:
    """The band in which the amount has from 1 to 10**8 units; 0 for zero and null."""
    return F.zeroifnull(F.floor(F.log10(F.abs(amount)) / _BAND_DIGITS)).cast("int")


def to_band_units(amount: Column, band: Column) -> Column:
    """The amount, as its shortest decimal form reads, in units of its ``band``."""
    return F.when(band == 0, amount.cast(_UNITS_TYPE)).otherwise(
        _shift_decimal_point(amount, -band).cast(_UNITS_TYPE)
    )


def collect_bands(df: DataFrame, *amounts: Column) -> list[int]:
    """Band 0 and those that the amounts fall in: one or two as a rule, and 80 at the very most. Runs a job."""
    found = (
        df.select(F.explode(F.array(*map(band_of, amounts))).alias("band"))
        .filter("band != 0")
        .distinct()
    )
    return sorted([0, *(band for (band,) in found.collect())])


def split_by_band(amount: Column, bands: Sequence[int]) -> dict[int, Column]:
    """The units of the amount under its own band, and null under the others."""
    return {
        band: F.when(band_of(amount) == band, to_band_units(amount, F.lit(band)))
        for band in bands
    }


def _band_units_to_double(band: Column, units: Column) -> Column:
    return F.when(band == 0, units.cast("double")).otherwise(
        _shift_decimal_point(units, band).cast("double")
    )


def _carry_struct(band: Column, units: Column, rest: Column) -> Column:
    return F.struct(band.alias("band"), units.alias("units"), rest.alias("rest"))


def _sum_bands_with_carry(sums: Column | Mapping[int, Column]) -> Column:
    """Add the bands exactly from the highest down. Once a decimal is full, the ``rest`` cannot change the sign."""
    if isinstance(sums, Mapping):
        parts = [
            _carry_struct(F.lit(band), F.zeroifnull(units).cast(_SUM_TYPE), F.lit(0.0))
            for band, units in sums.items()
        ]
        if len(parts) == 1:
            return parts[0]
        sums = F.array(*parts)

    def add(higher: Column, lower: Column) -> Column:
        lowered = _shift_decimal_point(
            higher["units"],
            F.when(higher["units"] != 0, higher["band"] - lower["band"]).otherwise(0),
        )
        units = (lowered.try_cast(_SUM_TYPE) + lower["units"].cast(_SUM_TYPE)).try_cast(
            _SUM_TYPE
        )
        full = higher.withField(
            "rest",
            higher["rest"] + _band_units_to_double(lower["band"], lower["units"]),
        )
        return F.when(units.isNull(), full).otherwise(
            _carry_struct(lower["band"], units, higher["rest"])
        )

    return F.aggregate(
        F.sort_array(sums, asc=False),
        _carry_struct(F.lit(0), F.lit(0).cast(_SUM_TYPE), F.lit(0.0)),
        add,
    )


def band_sums_to_double(sums: Column | Mapping[int, Column]) -> Column:
    """What the summed units per band stand for, as a double. An array holds structs of ``band`` and ``units``."""
    carried = _sum_bands_with_carry(sums)
    return _band_units_to_double(carried["band"], carried["units"]) + carried["rest"]


def is_total_at_least(
    sums: Mapping[int, Column], others: Mapping[int, Column]
) -> Column:
    """Whether the first total is at least the second, exactly."""
    gaps = {
        band: F.zeroifnull(sums[band]).cast(_SUM_TYPE)
        - F.zeroifnull(others[band]).cast(_SUM_TYPE)
        for band in sums
    }
    return _sum_bands_with_carry(gaps)["units"] >= 0
