"""Load the raw text export of the second dealer system as flat lines.

Every export column is text.  Names are mapped to the flat line columns in
one projection, dates, flags and numbers are parsed inside the JVM, and then
the flat loader's defaults apply.  Text columns pass unchanged: no trimming,
leading zeros kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiplens.functions.parsing import parse_decimal, parse_flag, parse_timestamp, parse_whole_number
from skiplens.operators.normalize import normalize_lines
from skiplens.schema import AMOUNT_COLUMNS, EXPORT_COLUMN_MAP

EXPORT_LINE_COLUMNS = [
    "line_seq", "claim_id", "vehicle_id", "claim_date", "dealer_id", "vehicle_make", "vehicle_model",
    "vehicle_year", "mileage", "job_id", "campaign_code", "labor_code", "labor_description",
    "performed", "is_optional", "labor_hours", "labor_cost", "parts_cost",
]
# Flat line column -> export column.
_EXPORT_NAME = {line: export for export, line in EXPORT_COLUMN_MAP.items()}
# What loading puts in place of text that it can't read; 0.0 in all other columns.
_LOADED_AS = {"claim_date": "null", "vehicle_year": "null", "performed": "true", "is_optional": "true"}


def export_parsers(null_words: Sequence[str] = (), date_format: str | None = None) -> dict[str, Column]:
    """How the typed flat line columns read the export's text; null stands for text that can't be read.

    Flags parse true/t/yes/y/1 and false/f/no/n/0 (trimmed, any case).  Dates are
    'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS', or follow ``date_format``.  Text equal
    to one of ``null_words`` (trimmed, any case) is never read.
    """
    words = [w.strip().lower() for w in null_words]

    def text(name: str) -> Column:
        stored = F.col(_EXPORT_NAME[name])
        return F.when(~F.lower(F.trim(stored)).isin(words), stored) if words else stored

    date = text("claim_date")
    return {
        "claim_date": F.try_to_timestamp(date, F.lit(date_format)).cast("timestamp_ntz") if date_format else parse_timestamp(date, " "),
        "vehicle_year": parse_whole_number(text("vehicle_year")),
        "mileage": parse_decimal(text("mileage")),
        "performed": parse_flag(text("performed"), default=None),
        "is_optional": parse_flag(text("is_optional"), default=None),
        **{c: parse_decimal(text(c)) for c in AMOUNT_COLUMNS},
    }


def typed_export_lines(raw: DataFrame, null_words: Sequence[str] = (), date_format: str | None = None) -> DataFrame:
    """Export rows under flat line names with parsed types, before any defaults; see :func:`export_parsers`."""
    parsed = export_parsers(null_words, date_format)
    return raw.select(F.col(_EXPORT_NAME["line_seq"]).cast("bigint").alias("line_seq"),
                      *[parsed.get(c, F.col(_EXPORT_NAME[c])).alias(c) for c in EXPORT_LINE_COLUMNS[1:]])


def load_repair_export(raw: DataFrame, null_words: Sequence[str] = (), date_format: str | None = None) -> DataFrame:
    """Normalized flat lines of the export (unknown flags true, missing amounts and mileage 0.0)."""
    return normalize_lines(typed_export_lines(raw, null_words, date_format))


def audit_export_values(raw: DataFrame) -> DataFrame:
    """Every distinct text that loading can't read, per column, with its rows and what is loaded instead.

    Loading hides such text behind null or a default, so a wrong flag word, for
    one, turns into true.  Null is one value of its own.
    """
    unread = [
        F.when(parsed.isNull(), F.struct(F.lit(_EXPORT_NAME[c]).alias("column_name"), F.col(_EXPORT_NAME[c]).alias("value"),
                                         F.lit(_LOADED_AS.get(c, "0.0")).alias("loaded_as")))
        for c, parsed in export_parsers().items()]
    found = raw.select(F.explode(F.array_compact(F.array(*unread))).alias("v")).select("v.*")
    return found.groupBy("column_name", "value", "loaded_as").agg(F.count(F.lit(1)).alias("row_count")).select(
        "column_name", "value", "row_count", "loaded_as")
