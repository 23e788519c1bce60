"""Parse text columns of raw feeds into typed columns, all inside the JVM.

Every parser returns null for text it does not recognise; callers decide the
default (for example, the loader treats an unknown flag as true).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag words, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WHOLE = r"^[+-]?[0-9]+$"
# 'YYYY-MM-DD' alone (midnight) or followed by a time of day.
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flag(c, default: bool | None = True) -> Column:
    """Boolean from flag words; empty, unknown or null text gives ``default``."""
    word = F.lower(F.trim(_col(c).cast("string")))
    return (
        F.when(word.isin(TRUE_WORDS), F.lit(True))
        .when(word.isin(FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(default).cast("boolean"))
    )


def parse_decimal(c) -> Column:
    """Double from plain decimal text (surrounding blanks allowed), else null.

    Words such as 'NA', 'n/a', 'NaN' or 'Infinity' are not decimal text and give null.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_whole_number(c, kind: str = "int") -> Column:
    """Whole number of type ``kind`` ('int' or 'bigint') from text, else null (also when it overflows)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_WHOLE), text.try_cast(kind))


def parse_timestamp(c, time_separator: str = " ", fraction: bool = False) -> Column:
    """TIMESTAMP_NTZ from 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD<sep>HH:MM:SS'.

    With ``fraction`` the seconds may have up to six decimals.  Any other shape, and impossible dates such as February 30th, give null.
    """
    text = _col(c)
    sep = "T" if time_separator == "T" else " "
    with_time = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + sep + r"[0-9]{2}:[0-9]{2}:[0-9]{2}" + (r"(\.[0-9]{1,6})?$" if fraction else "$")
    return F.when(text.rlike(_DATE_ONLY) | text.rlike(with_time), text.try_cast("timestamp_ntz"))
