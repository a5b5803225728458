"""Number rule for the text fields a phone sends (latitude, longitude, accuracy, altitude).

A field is a number when, after trimming leading and trailing spaces, it is a
plain decimal: optional sign, digits with a dot as decimal mark, and an optional
exponent.  Everything else (null, empty text, decimal commas, letters, ``NaN``,
``Infinity``) becomes null.  The check is a JVM regular expression followed by a
cast, so it stays inside whole-stage code generation and never throws under
ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional dot (or a leading dot), optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(col) -> Column:
    """Parse a text column into a double by the number rule; invalid text gives null.

    The text is matched once wherever the number is used: Spark repeats the whole
    expression for each use in a filter.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    value = F.regexp_extract(c, PLAIN_DECIMAL, 0).try_cast("double")
    # An exponent can overflow to infinity, which is not a usable number: its remainder is NaN, any other number's is itself.
    return F.nanvl(value % F.lit(float("inf")), F.lit(None).cast("double"))


def valid_latitude(col) -> Column:
    return F.coalesce(F.abs(F.col(col) if isinstance(col, str) else col) <= 90.0, F.lit(False))


def valid_longitude(col) -> Column:
    return F.coalesce(F.abs(F.col(col) if isinstance(col, str) else col) <= 180.0, F.lit(False))
