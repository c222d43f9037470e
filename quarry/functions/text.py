"""Column expressions for text, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a Java regex class.
# Spark's trim() only removes the space character.
WHITE_SPACE = r"\p{IsWhite_Space}"

# A decimal number with optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def words(col: Column | str) -> Column:
    """Maximal runs of characters that are not Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(rf"([^{WHITE_SPACE}]+)"), 1)


def text_to_double(col: Column) -> Column:
    """Read text as a double after stripping white space; NULL when it is not a number.

    A plain decimal pattern guards the cast, so Java-only spellings such as
    ``1d`` or hexadecimal floats are not taken as numbers.
    """
    stripped = strip_unicode(col)
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast("double"))


def well_formed(value):
    """``value`` with unpaired surrogates in its texts replaced by U+FFFD; JSON
    escapes can produce them, and they cannot be stored as UTF-8. Goes through
    lists, tuples and dictionaries."""
    if isinstance(value, str):
        try:
            value.encode()
            return value
        except UnicodeEncodeError:
            return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    if isinstance(value, dict):
        return {well_formed(k): well_formed(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return type(value)(well_formed(v) for v in value)
    return value
