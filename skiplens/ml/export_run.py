"""The complete run on a text export of another dealer system: load, validate, report, train and chart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skiplens.ml.datasets import LEVELS
from skiplens.ml.models import feature_importance
from skiplens.ml.runs import Settings, count_rows, train_forests, write_charts, written_tables
from skiplens.plans.analysis import write_line_reports
from skiplens.plans.routes import load_checked_export
from skiplens.session import new_run_folder
from skiplens.sources.tables import table_path

#: Tables of every run and the folders that hold them.
REPORTS = {
    "load_repair_export": "lines", "derived_features": "derived_lines", "job_rollup": "jobs", "claim_rollup": "claims", "claim_features": "claim_features",
    "skip_patterns": "skip_patterns", "dealer_patterns": "dealer_patterns", "campaign_combinations": "campaign_combinations",
    "summary_statistics": "summary_statistics", "key_findings": "key_findings",
}
CHARTS = ["claim_histograms", "skip_rate_box", "job_skip_vs_cost", "campaign_stats", "monthly_trends", "top_skipped_codes", "top_dealers", "executive_summary"]


def analyze_export(spark: SparkSession, source: str, out_dir: str, null_words: Sequence[str] = (), date_format: str | None = None,
                   train_models: bool = True, create_charts: bool = True, settings: Settings | None = None) -> DataFrame:
    """Analyse the export stored at ``source`` and write every table below ``out_dir``; one row per table with its row count.

    ``null_words`` are texts that stand for a missing value, ``date_format`` is
    a Spark date pattern for exports that don't write dates as 'YYYY-MM-DD'.
    Without ``train_models`` or ``create_charts`` only their tables are missing.
    Models are saved with their dictionaries below ``models``.  An export
    without a required column stops the run with an error that names it.
    """
    write_line_reports(load_checked_export(spark, source, out_dir, null_words, date_format), out_dir)
    tables = {name: f"{out_dir}/{folder}" for name, folder in REPORTS.items()}
    if train_models:
        forests = train_forests(written_tables(spark, out_dir), f"{out_dir}/models", settings)
        feature_importance(forests).write.parquet(f"{out_dir}/feature_importance")
        tables |= {f"train_{level}_model": f"{out_dir}/models/{level}_random_forest_result" for level in LEVELS}
        tables["feature_importance"] = f"{out_dir}/feature_importance"
    if create_charts:
        tables |= {name: f"{out_dir}/charts/{name}" for name in write_charts(spark, out_dir, top=20, names=CHARTS)}
    return count_rows(spark, tables, "table_name")


def run_analyze_export(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return analyze_export(spark, table_path(data_dir, "repair_export"), new_run_folder(spark, "analyze_export"), settings=settings)
