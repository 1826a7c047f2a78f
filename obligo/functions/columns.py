"""Column builders used by the cleaning and feature steps.

All are native Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card-product spellings that each table maps to the canonical name, applied
# after upper-casing and matched against the whole value.
LABELLED_PRODUCT_ALIASES = {"TARJETAS DE CREDITO": "TARJETA DE CREDITO"}
PAYMENT_PRODUCT_ALIASES = {"TARJETA DE CRÉDITO": "TARJETA DE CREDITO"}

# Band labels for the upstream model probabilities: closed on the right.
PROBABILITY_BANDS = [(0.0, 0.4, "Baja"), (0.4, 0.7, "Media"), (0.7, 1.0, "Alta")]

# Labels of the payment class (percentage paid) and of the age band.  The
# older-adult label is spelt as the downstream consumers expect it.
PAID_IN_FULL, PAID_LESS, PAID_MORE = "IGUAL", "PAGO_MENOS", "PAGO_MAS"
MINOR, YOUNG_ADULT, OLDER_ADULT = "MENOR", "ADULTO_JOVEN", "AULTO_MAYOR"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def upper_text(c: str | Column) -> Column:
    """Unicode upper case; accents, blanks and nulls are kept."""
    return F.upper(_col(c))


def replace_whole(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace values equal to a mapping key; other values pass unchanged."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def canonical_product(c: str | Column, aliases: dict[str, str]) -> Column:
    """Upper-case a product name, then map the table's alias spellings."""
    return replace_whole(upper_text(c), aliases)


def month_number(yyyymmdd: str | Column) -> Column:
    """``YYYYMMDD`` integer to a month count (year * 12 + month); the day is ignored."""
    d = _col(yyyymmdd)
    return (F.floor(d / 10000) * 12 + F.pmod(F.floor(d / 100), F.lit(100))).cast("int")


def plain_integer_text(c: str | Column) -> Column:
    """An integer column as plain decimal text (no exponent or decimal point)."""
    return _col(c).cast("bigint").cast("string")


def composite_id(nit: str | Column, original: str | Column, obligation: str | Column) -> Column:
    """Submission ID ``<customer>#<original obligation>#<obligation>``.

    ``concat`` (not ``concat_ws``) so that a missing part gives a null ID
    instead of a malformed one.
    """
    return F.concat(plain_integer_text(nit), F.lit("#"), plain_integer_text(original),
                    F.lit("#"), plain_integer_text(obligation))


def probability_band(p: str | Column) -> Column:
    """Baja for [0, 0.4], Media for (0.4, 0.7], Alta for (0.7, 1]; otherwise null.

    Both bounds are explicit so 0.4 and 0.7 fall in the lower band and NaN,
    negative sentinels and values above 1 give null.
    """
    p = nan_to_null(p)
    (lo0, hi0, b0), (lo1, hi1, b1), (lo2, hi2, b2) = PROBABILITY_BANDS
    return (F.when((p >= lo0) & (p <= hi0), F.lit(b0))
            .when((p > lo1) & (p <= hi1), F.lit(b1))
            .when((p > lo2) & (p <= hi2), F.lit(b2)))


def payment_class(pct: str | Column) -> Column:
    """IGUAL at exactly 100 percent, PAGO_MENOS below, PAGO_MAS otherwise (null included)."""
    x = nan_to_null(pct)
    return (F.when(x == 100, F.lit(PAID_IN_FULL))
            .when(x < 100, F.lit(PAID_LESS))
            .otherwise(F.lit(PAID_MORE)))


def age_band(age: str | Column) -> Column:
    """MENOR below 18, AULTO_MAYOR above 40, ADULTO_JOVEN otherwise (null included)."""
    x = nan_to_null(age)
    return (F.when(x < 18, F.lit(MINOR))
            .when(x > 40, F.lit(OLDER_ADULT))
            .otherwise(F.lit(YOUNG_ADULT)))


def run_date_stamp(year: int, month: int, day: int) -> str:
    """File stem of a prediction run: no zero padding, 2024-01-05 gives 2024_1_5."""
    return f"respuesta_corrida_{year}_{month}_{day}"
