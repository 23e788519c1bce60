"""Runnable jobs of the other input routes: text export, nested documents, appends and CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens.operators import hierarchy as H
from skiplens.operators import nested as N
from skiplens.operators import quality
from skiplens.plans.flat import flat_lines, flat_tables, write_and_read
from skiplens.schema import CLAIM_COLUMNS, EXPORT_COLUMN_MAP
from skiplens.session import new_run_folder
from skiplens.sources.csv_lines import write_lines_csv
from skiplens.sources.export import load_repair_export, typed_export_lines
from skiplens.sources.tables import read_claim_docs, read_repair_export, table_path


def claim_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_claim_docs(spark, table_path(data_dir, "claim_docs"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized lines of the stored text export."""
    return load_repair_export(read_repair_export(spark, table_path(data_dir, "repair_export")))


def load_checked_export(spark: SparkSession, path: str, out_dir: str, null_words: Sequence[str] = (), date_format: str | None = None) -> DataFrame:
    """Write the validation report of the export at ``path`` (columns, and nulls before defaults) and its normalized lines; return the lines.

    Stops with an error naming the missing columns when required ones are not stored; the report is written before.
    """
    raw = read_repair_export(spark, path)
    # The declared schema reads an absent column as nulls, so the stored names decide what is there.
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    typed = typed_export_lines(raw, null_words, date_format).drop(*[line for export, line in EXPORT_COLUMN_MAP.items() if export not in stored])
    quality.validate_lines(typed).write.parquet(f"{out_dir}/validation_report")
    if missing := quality.missing_required(typed):
        named = [f"{export} ({line})" for export, line in EXPORT_COLUMN_MAP.items() if line in missing]
        raise ValueError(f"the export lacks required columns: {', '.join(named)}")
    return write_and_read(load_repair_export(raw, null_words, date_format), f"{out_dir}/lines")


def run_load_repair_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_checked_export(spark, table_path(data_dir, "repair_export"), new_run_folder(spark, "load_repair_export"))


def run_nested_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.nested_lines(claim_docs(spark, data_dir))


def run_nested_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.nested_jobs(claim_docs(spark, data_dir))


def run_nested_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.nested_claims(claim_docs(spark, data_dir))


def run_append_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the claims of the flat feed, the text export and the documents to one claims table.

    Each batch is rolled up on its own and appended to the table as it is;
    repeated claim ids stay separate rows.
    """
    folder = f"{new_run_folder(spark, 'append_claims')}/claims"
    batches = [
        ("lines", flat_tables(spark, data_dir).claim_rollup()),
        ("export", H.build_claim_tables(export_lines(spark, data_dir)).claim_rollup()),
        ("docs", N.nested_claims(claim_docs(spark, data_dir))),
    ]
    for source, claims in batches:
        claims.select(F.lit(source).alias("source"), *CLAIM_COLUMNS).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def run_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the normalized lines as a CSV folder and report the rows written."""
    path = f"{new_run_folder(spark, 'export_lines')}/lines_csv"
    written = write_lines_csv(flat_lines(spark, data_dir), path)
    return spark.range(1).select(F.lit(written).cast("bigint").alias("rows_written"))


def run_quick_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis-only run over the stored flat lines, written to a fresh run folder."""
    from skiplens.plans.analysis import quick_analysis

    return quick_analysis(spark, table_path(data_dir, "claim_lines"), new_run_folder(spark, "quick_analysis"))


def run_docs_quick_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis-only run over the stored claim documents, written to a fresh run folder."""
    from skiplens.plans.analysis import docs_quick_analysis

    return docs_quick_analysis(spark, table_path(data_dir, "claim_docs"), new_run_folder(spark, "docs_quick_analysis"))


def run_nest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the stored flat lines into claim documents (claims with jobs with lines)."""
    return N.nest_claims(flat_lines(spark, data_dir))
