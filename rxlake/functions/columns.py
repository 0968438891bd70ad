"""Column expressions: keys, lenient dates, presence counts and JSON records.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed into scans where Catalyst allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The one nested schema the landing jobs declare: a list of {name, url} records.
RECORD = StructType([StructField("name", StringType()), StructField("url", StringType())])
RECORD_LIST = ArrayType(RECORD)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def physician_key(reg_no: str | Column = "reg_no", reg_state: str | Column = "reg_state") -> Column:
    """Licence number immediately followed by its state; NULL if either is NULL."""
    return F.concat(_col(reg_no), _col(reg_state))


def full_address(street_type: str | Column = "street_type", street: str | Column = "street",
                 trim: bool = False) -> Column:
    """Street type (a space when missing), a space, then the street; NULL without a street.

    A missing street type therefore yields two leading spaces, as the curated
    registry has always stored it. ``trim=True`` drops the padding instead.
    """
    address = F.concat(F.coalesce(_col(street_type), F.lit(" ")), F.lit(" "), _col(street))
    return F.ltrim(address) if trim else address


def lenient_date(c: str | Column) -> Column:
    """Text to a date by standard SQL cast rules, NULL when it does not parse.

    Accepts ``yyyy``, ``yyyy-M`` and ``yyyy-M-d`` optionally followed by a space
    or ``T`` and anything; impossible dates give NULL instead of an error.
    """
    return _col(c).try_cast("date")


def year_text_filter(c: str | Column, first_year: int, last_year: int) -> Column:
    """A predicate on raw date text that keeps every row whose :func:`lenient_date` year
    (of the whole text or of its first ten characters) lies in ``first_year..last_year``.

    It only compares the text as a string, so it is pushed into Parquet scans
    and can skip row groups by their min/max statistics. Besides texts that
    start with one of those years, it keeps anything a date cast could still
    read as one: text starting below '1' (spaces, signs, leading zeros) or at
    or above DEL (control and non-ASCII characters the cast trims).
    """
    text = _col(c)
    return (
        (text < F.lit("1"))
        | ((text >= F.lit(str(first_year))) & (text < F.lit(str(last_year + 1))))
        | (text >= F.lit("\x7f"))
    )


def strict_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a date with an exact pattern; anything else, time parts included, is NULL."""
    return F.try_to_date(_col(c), fmt)


def presence_count(*cols: str | Column) -> Column:
    """Number of non-NULL values among ``cols``; empty text counts as present."""
    return reduce(lambda a, b: a + b, [_col(c).isNotNull().cast("int") for c in cols])


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is zero or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def normalised_key(c: str | Column) -> Column:
    """Key without white space, upper-cased, with leading zeros of the number removed."""
    squeezed = F.upper(F.regexp_replace(_col(c), r"\s+", ""))
    return F.regexp_replace(squeezed, r"^0+", "")


def parse_records(c: str | Column) -> Column:
    """JSON text to ``array<struct<name, url>>``.

    Arrays keep their order, a lone object becomes a one-element array, missing
    fields are NULL, extra fields are ignored and scalars become their text;
    NULL, empty or malformed text gives NULL, and so does text after the value.
    """
    # The parser stops after the first value; inside brackets it has to read on.
    values = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<string>")
    return F.when(F.size(values) == 1, F.from_json(_col(c), RECORD_LIST))


def weight_class(weight: str | Column = "weight", threshold: int = 1000) -> Column:
    """'leve' below the threshold, otherwise 'pesado' (a NULL weight is 'pesado')."""
    return F.when(_col(weight) < threshold, F.lit("leve")).otherwise(F.lit("pesado"))
