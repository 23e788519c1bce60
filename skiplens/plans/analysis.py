"""End-to-end analysis runs: load, validate, derive, export, roll up, report.

Each run takes its input and output paths as arguments and writes every
table it produces below the output folder; the written jobs and claims
tables are read back so every report reuses them instead of recomputing
the rollups from the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiplens.operators import nested as N
from skiplens.operators import patterns as P
from skiplens.operators import prepare, quality
from skiplens.operators.hierarchy import ClaimTables, build_claim_tables
from skiplens.operators.normalize import conform_lines, normalize_lines
from skiplens.schema import CLAIM_COLUMNS, CLAIM_FEATURE_COLUMNS
from skiplens.sources.csv_lines import write_lines_csv
from skiplens.sources.tables import read_claim_docs, read_lines


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def quick_analysis(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """The analysis-only run over a flat line table; returns the key findings row.

    Writes below ``out_dir``: validation_report, validation_summary,
    derived_lines, lines_csv, jobs, claims, skip_patterns, dealer_patterns,
    campaign_combinations, claim_features, summary_statistics and key_findings.
    Stops with an error naming the missing columns when required ones are absent.
    """
    return analyze_lines(read_lines(spark, lines_path), out_dir)


def analyze_lines(raw: DataFrame, out_dir: str) -> DataFrame:
    """:func:`quick_analysis` of lines that are read already."""
    if missing := quality.missing_required(raw):
        quality.validate_lines(raw).write.parquet(f"{out_dir}/validation_report")
        raise ValueError(f"claim lines lack required columns: {', '.join(missing)}")
    report, summary = quality.validation_tables(raw)
    report.write.parquet(f"{out_dir}/validation_report")
    summary.write.parquet(f"{out_dir}/validation_summary")

    lines = normalize_lines(conform_lines(raw))
    tables = write_line_reports(lines, out_dir)
    write_lines_csv(tables.lines.select(*lines.columns), f"{out_dir}/lines_csv")
    return tables.lines.sparkSession.read.parquet(f"{out_dir}/key_findings")


def write_line_reports(lines: DataFrame, out_dir: str) -> ClaimTables:
    """Write every table that follows from normalized lines below ``out_dir``; see :func:`quick_analysis` for their names.

    The lines are read twice: for the rollup, and for the derived lines.
    Everything else starts from what these two wrote, as the returned tables do.
    """
    rolled = build_claim_tables(lines).checkpointed()
    derived = _write(prepare.derived_features(lines, rolled.jobs), f"{out_dir}/derived_lines")
    tables = ClaimTables(derived, _write(rolled.job_rollup(), f"{out_dir}/jobs"), rolled.claims)
    tables.claim_rollup().write.parquet(f"{out_dir}/claims")
    skip = _write(P.skip_patterns(tables), f"{out_dir}/skip_patterns")
    dealers = _write(P.dealer_patterns(tables.claims), f"{out_dir}/dealer_patterns")
    P.campaign_combinations(tables.claims).write.parquet(f"{out_dir}/campaign_combinations")
    tables.claim_features().write.parquet(f"{out_dir}/claim_features")
    summary = _write(P.summary_statistics(tables.claims, tables.jobs), f"{out_dir}/summary_statistics")
    P.key_findings(summary, skip, dealers).write.parquet(f"{out_dir}/key_findings")
    return tables


def docs_quick_analysis(spark: SparkSession, docs_path: str, out_dir: str, file_format: str = "parquet") -> DataFrame:
    """The analysis-only run over nested claim documents; returns the key findings row.

    Claims are the documents (repeats kept), jobs carry their supplied totals
    and lines inherit their document's dealer and their job's campaign.
    Writes jobs, claims, skip_patterns, dealer_patterns, claim_features,
    summary_statistics and key_findings below ``out_dir``.
    """
    docs = read_claim_docs(spark, docs_path, file_format)
    jobs = _write(N.nested_jobs(docs), f"{out_dir}/jobs")
    claims = N.nested_claims_wide(docs).checkpoint(eager=True)
    claims.select(*CLAIM_COLUMNS).write.parquet(f"{out_dir}/claims")
    lines = N.nested_lines(docs)
    skip = _write(P.skip_patterns_of(lines.where("is_optional")), f"{out_dir}/skip_patterns")
    dealers = _write(P.dealer_patterns(claims), f"{out_dir}/dealer_patterns")
    claims.select(*CLAIM_FEATURE_COLUMNS).write.parquet(f"{out_dir}/claim_features")
    summary = _write(P.summary_statistics(claims, jobs), f"{out_dir}/summary_statistics")
    return _write(P.key_findings(summary, skip, dealers), f"{out_dir}/key_findings")
