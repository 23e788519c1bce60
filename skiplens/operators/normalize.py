"""Bring any flat line table to the typed, defaulted form every flat-route job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.schema import AMOUNT_COLUMNS, LINE_FIELDS, REQUIRED_COLUMNS

# Source column names the CSV loader accepts in place of the canonical ones.
CANONICAL_COLUMNS = [
    "claim_id", "vehicle_id", "claim_date", "dealer_id", "job_id",
    "campaign_code", "labor_code", "performed", "is_optional",
]


def map_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to canonical names in one projection.

    ``mapping`` is source name -> canonical name; names missing from ``df`` are
    ignored, so swapped names (a -> b, b -> a) work.
    """
    present = {src: dst for src, dst in mapping.items() if src in df.columns and src != dst}
    targets = set(present.values())
    cols = []
    for name in df.columns:
        if name in present:
            cols.append(F.col(f"`{name}`").alias(present[name]))
        elif name not in targets:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_seq``: rows in order of their file's path, then of their place in the file.

    Call this right after reading, before any join or shuffle.  The numbers have
    gaps.  Rows that come from no file are numbered in partition order.
    """
    files = sorted(set(df.inputFiles()))
    row = F.monotonically_increasing_id()
    if not files:
        return df.withColumn("line_seq", row)
    # A task reads the blocks of a file in order, and text has fewer rows than bytes: the block's
    # first byte plus the row's place in the task rises through the whole file.
    place = F.input_file_block_start() + row.bitwiseAND(F.lit((1 << 33) - 1))
    if "row_index" in df.select("_metadata.*").columns:
        place = F.col("_metadata.row_index")
    firsts = df.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "_file string, _first bigint")
    placed = df.select("*", F.input_file_name().alias("_file"), place.alias("_place"))
    return placed.join(firsts, "_file", "left").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_first") + F.col("_place")).alias("line_seq"))


def conform_lines(df: DataFrame) -> DataFrame:
    """Cast known columns to their declared types and add absent optional ones as nulls.

    Extra columns are kept after the known ones.  Missing required columns are
    left missing; ``validate_lines`` reports them.  Without a ``line_seq``
    column, rows are numbered by ``number_lines``.
    """
    if "line_seq" not in df.columns:
        df = number_lines(df)
    known = dict(LINE_FIELDS)
    cols = []
    for name, dtype in LINE_FIELDS:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name not in REQUIRED_COLUMNS:
            cols.append(F.lit(None).cast(dtype).alias(name))
    extras = [F.col(f"`{c}`") for c in df.columns if c not in known]
    return df.select(*cols, *extras)


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Apply the flat loader's defaults.

    A null ``performed`` or ``is_optional`` becomes true; null hours, costs and
    mileage become 0.0.  Every other value passes unchanged, so the row count,
    column names and types are those of the input.
    """
    defaults = {
        "performed": F.lit(True),
        "is_optional": F.lit(True),
        **{c: F.lit(0.0) for c in [*AMOUNT_COLUMNS, "mileage"]},
    }
    return lines.select(*[
        F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(f"`{c}`")
        for c in lines.columns
    ])
