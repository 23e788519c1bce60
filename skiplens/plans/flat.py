"""Runnable flat-route jobs: each reads the claim tables in ``data_dir`` and returns its result.

``data_dir`` is a folder holding one ``<table>.parquet`` per stored table.
Jobs whose result is a table other jobs build on (jobs, claims, reports)
write it below a fresh run folder in the shared checkpoint folder and return
the written table read back, so the result is materialised exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens.operators import analyses, prepare, quality, reports
from skiplens.operators import hierarchy as H
from skiplens.operators import patterns as P
from skiplens.operators.normalize import normalize_lines
from skiplens.session import new_run_folder
from skiplens.sources.tables import read_claim_docs, read_lines, read_repair_export, read_requests, table_path


def flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized lines of the stored flat line table."""
    return normalize_lines(read_lines(spark, table_path(data_dir, "claim_lines")))


def flat_tables(spark: SparkSession, data_dir: str) -> H.ClaimTables:
    """Lazy jobs and claims of the stored flat line table."""
    return H.build_claim_tables(flat_lines(spark, data_dir))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lines(spark, data_dir)


def run_job_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the jobs table and return it."""
    jobs = H.job_rollup(flat_lines(spark, data_dir))
    return write_and_read(jobs, f"{new_run_folder(spark, 'job_rollup')}/jobs")


def run_claim_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims table and return it."""
    claims = flat_tables(spark, data_dir).claim_rollup()
    return write_and_read(claims, f"{new_run_folder(spark, 'claim_rollup')}/claims")


def run_claim_campaign_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.claim_campaign_set(flat_tables(spark, data_dir).claims)


def run_claim_job_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.claim_job_spread(flat_tables(spark, data_dir).claims)


def run_claim_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.claim_rates(flat_tables(spark, data_dir).claims)


def run_complexity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.complexity_flags(flat_tables(spark, data_dir).claims)


def run_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claim feature table and return it."""
    features = flat_tables(spark, data_dir).claim_features()
    return write_and_read(features, f"{new_run_folder(spark, 'claim_features')}/claim_features")


def run_line_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.line_context(flat_tables(spark, data_dir).checkpointed())


def run_optional_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.optional_lines(flat_tables(spark, data_dir).checkpointed())


def run_skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the skip pattern report and return it in its ranking order."""
    report = P.skip_patterns(flat_tables(spark, data_dir))
    written = write_and_read(report, f"{new_run_folder(spark, 'skip_patterns')}/skip_patterns")
    return written.orderBy(F.desc("skip_rate"), *P.SKIP_PATTERN_KEYS)


def run_dealer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dealer report and return it."""
    report = P.dealer_patterns(flat_tables(spark, data_dir).claims)
    written = write_and_read(report, f"{new_run_folder(spark, 'dealer_patterns')}/dealer_patterns")
    return written.orderBy(F.desc("optional_skip_rate"), "dealer_id")


def run_campaign_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combination report and return it."""
    report = P.campaign_combinations(flat_tables(spark, data_dir).claims)
    written = write_and_read(report, f"{new_run_folder(spark, 'campaign_combinations')}/campaign_combinations")
    return written.orderBy(F.desc("frequency"), "campaign_combination")


def run_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = flat_tables(spark, data_dir)
    return P.summary_statistics(t.claims, t.jobs)


def run_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = flat_tables(spark, data_dir).checkpointed()
    return P.key_findings(P.summary_statistics(t.claims, t.jobs), P.skip_patterns(t), P.dealer_patterns(t.claims))


def run_pattern_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = flat_tables(spark, data_dir).checkpointed()
    return P.pattern_overview(P.skip_patterns(t), P.dealer_patterns(t.claims))


# ---- chart tables and drill-downs -------------------------------------------------------------

def run_claims_with_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claims_with_optional(flat_tables(spark, data_dir).claims)


def run_job_skip_vs_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.job_skip_vs_cost(flat_tables(spark, data_dir).jobs)


def run_campaign_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_stats(flat_tables(spark, data_dir).jobs)


def run_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trends(flat_tables(spark, data_dir).claims)


def run_dealer_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dealer_monthly_trends(flat_tables(spark, data_dir).claims)


def run_vehicle_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vehicle_claim_history(flat_tables(spark, data_dir).claims)


def run_claim_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claim_histograms(flat_tables(spark, data_dir).claims)


def run_skip_rate_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.skip_rate_box(flat_tables(spark, data_dir).claims)


def run_top_skipped_codes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return reports.top_skipped_codes(P.skip_patterns(flat_tables(spark, data_dir)), n)


def run_top_dealers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return reports.top_dealers(P.dealer_patterns(flat_tables(spark, data_dir).claims), n)


def run_top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_combinations(P.campaign_combinations(flat_tables(spark, data_dir).claims), 10)


def run_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_campaigns(flat_tables(spark, data_dir).jobs, 10)


def run_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard feed table and return it."""
    t = flat_tables(spark, data_dir).checkpointed()
    feed = reports.executive_summary(
        P.summary_statistics(t.claims, t.jobs), reports.claim_histograms(t.claims), reports.top_campaigns(t.jobs))
    return write_and_read(feed, f"{new_run_folder(spark, 'executive_summary')}/dashboard_feed")


def run_dealer_campaign_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.dealer_campaign_skip(flat_tables(spark, data_dir).checkpointed())


def run_labor_code_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.labor_code_costs(flat_tables(spark, data_dir).checkpointed())


def run_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every stored look-up request; unknown claims come back with found = false."""
    requests = read_requests(spark, table_path(data_dir, "claim_requests"))
    return analyses.lookup_requests(requests, flat_tables(spark, data_dir).claim_features())


# ---- validation, profiling and preparation ------------------------------------------------------

def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "claim_lines"))


def run_validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded lines and, beside them, their validation report; return the report."""
    folder = new_run_folder(spark, "validate_lines")
    loaded = write_and_read(raw_lines(spark, data_dir), f"{folder}/lines")
    report = write_and_read(quality.validate_lines(loaded), f"{folder}/validation_report")
    return report.orderBy("position")


def run_flag_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flags of the repair export are missing or unreadable, before loading takes them as true."""
    export = read_repair_export(spark, table_path(data_dir, "repair_export"))
    return quality.flag_text_counts(export, ["done", "optional"])


def run_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validation_summary(raw_lines(spark, data_dir))


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        "claim_lines": raw_lines(spark, data_dir),
        "claim_docs": read_claim_docs(spark, table_path(data_dir, "claim_docs")),
        "repair_export": read_repair_export(spark, table_path(data_dir, "repair_export")),
        "claim_requests": read_requests(spark, table_path(data_dir, "claim_requests")),
    }
    return quality.profile_columns(tables)


def run_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_numeric(raw_lines(spark, data_dir))


def run_approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_profile_numeric(raw_lines(spark, data_dir))


def run_profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_categorical(raw_lines(spark, data_dir))


def run_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_counts(raw_lines(spark, data_dir))


def run_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the derived line table and return it."""
    derived = prepare.derived_features(flat_lines(spark, data_dir))
    return write_and_read(derived, f"{new_run_folder(spark, 'derived_features')}/derived_lines")


def run_split_by_date(spark: SparkSession, data_dir: str,
                      train_end: str = prepare.TRAIN_END, val_end: str | None = prepare.VAL_END) -> DataFrame:
    """Write one folder per split and return the labelled lines."""
    folder = f"{new_run_folder(spark, 'split_by_date')}/splits"
    prepare.write_splits(prepare.split_by_date(flat_lines(spark, data_dir), train_end, val_end), folder)
    return prepare.read_splits(spark, folder)


def busiest_campaigns(tables: H.ClaimTables, n: int = 10) -> list[str]:
    """The n non-null campaigns with the most jobs (ties by code): a bounded list for sample filters."""
    rows = (tables.jobs.where(F.col("campaign_code").isNotNull()).groupBy("campaign_code").count()
            .orderBy(F.desc("count"), "campaign_code").limit(n).collect())
    return [r["campaign_code"] for r in rows]


def busiest_dealers(tables: H.ClaimTables, n: int = 10) -> list[str]:
    """The n non-null dealers with the most claims (ties by id)."""
    rows = (tables.claims.where(F.col("dealer_id").isNotNull()).groupBy("dealer_id").count()
            .orderBy(F.desc("count"), "dealer_id").limit(n).collect())
    return [r["dealer_id"] for r in rows]


def run_filter_campaigns(spark: SparkSession, data_dir: str, campaigns: list[str] | None = None) -> DataFrame:
    """Lines of the listed campaigns; by default the ten busiest campaigns of the feed."""
    t = flat_tables(spark, data_dir)
    return prepare.filter_campaigns(t.lines, busiest_campaigns(t) if campaigns is None else campaigns)


def run_filter_dealers(spark: SparkSession, data_dir: str, dealers: list[str] | None = None) -> DataFrame:
    """Lines of the listed dealers; by default the ten dealers with the most claims."""
    t = flat_tables(spark, data_dir)
    return prepare.filter_dealers(t.lines, busiest_dealers(t) if dealers is None else dealers)


# ---- further drill-downs --------------------------------------------------------------------------

def run_campaign_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.campaign_completion(flat_tables(spark, data_dir))


def run_dealer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.dealer_id_variants(flat_tables(spark, data_dir).claims)


def run_late_line_share(spark: SparkSession, data_dir: str, late_after_days: int = 60) -> DataFrame:
    return analyses.late_line_share(flat_lines(spark, data_dir), late_after_days)


def run_repeat_visits(spark: SparkSession, data_dir: str, within_days: int = 90) -> DataFrame:
    return analyses.repeat_visits(flat_tables(spark, data_dir).claims, within_days)
