"""Skip-pattern reports: which operations, dealers and campaign sets skip optional work.

All rankings are descending on the measure with ties broken by the key
ascending, so results are deterministic regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.functions.rates import round_half_even, safe_ratio
from skiplens.operators.hierarchy import ClaimTables, attach_context, job_context

SKIP_PATTERN_KEYS = ["campaign_code", "labor_code", "labor_description"]


def with_job_campaign(lines: DataFrame, tables: ClaimTables, claim_cols: dict[str, str] | None = None) -> DataFrame:
    """Lines, each with its job's campaign (not its own) and chosen claim columns."""
    lines = lines.drop("campaign_code", *(claim_cols or {}).values())
    ctx = job_context(tables.jobs, tables.claims, {"campaign_code": "campaign_code"}, claim_cols or {})
    return attach_context(lines, ctx)


def optional_lines_with_job_campaign(tables: ClaimTables, claim_cols: dict[str, str] | None = None) -> DataFrame:
    """Optional lines, each with its job's campaign and chosen claim columns."""
    return with_job_campaign(tables.lines.where(F.coalesce(F.col("is_optional"), F.lit(True))), tables, claim_cols)


def optional_lines(tables: ClaimTables) -> DataFrame:
    """Every optional line with its job's campaign and its claim's dealer, vehicle, cost and size."""
    claim_cols = {
        "dealer_id": "dealer_id", "vehicle_make": "vehicle_make", "vehicle_model": "vehicle_model",
        "mileage": "mileage", "total_cost": "claim_total_cost", "total_labor_codes": "claim_complexity",
    }
    return optional_lines_with_job_campaign(tables, claim_cols).select(
        "claim_id", "campaign_code", "labor_code", "labor_description", "performed",
        "dealer_id", "vehicle_make", "vehicle_model", "mileage", "claim_total_cost", "claim_complexity",
    )


def skip_patterns_of(optional: DataFrame) -> DataFrame:
    """Skip pattern report over optional lines that already carry their job's campaign.

    Lines with a null campaign, code or description are left out (empty text
    stays).  ``performance_rate`` is rounded to 3 decimals with halves to even
    and ``skip_rate`` is 1 minus that rounded rate.
    """
    performed = F.coalesce(F.col("performed"), F.lit(False))
    report = (
        optional.where(F.col("campaign_code").isNotNull() & F.col("labor_code").isNotNull()
                       & F.col("labor_description").isNotNull())
        .groupBy(*SKIP_PATTERN_KEYS)
        .agg(
            F.count_if(performed).alias("performed_count"),
            F.count(F.lit(1)).alias("total_occurrences"),
            F.count_distinct("claim_id").alias("unique_claims"),
        )
        .withColumn("performance_rate",
                    round_half_even(F.col("performed_count") / F.col("total_occurrences"), 3))
        .withColumn("skip_rate", F.lit(1.0) - F.col("performance_rate"))
    )
    return report.select(
        *SKIP_PATTERN_KEYS, "performed_count", "total_occurrences", "performance_rate", "unique_claims", "skip_rate",
    ).orderBy(F.desc("skip_rate"), *[F.asc(k) for k in SKIP_PATTERN_KEYS])


def skip_patterns(tables: ClaimTables) -> DataFrame:
    """Which optional labor operations are skipped most, per campaign, code and description."""
    return skip_patterns_of(optional_lines_with_job_campaign(tables))


def dealer_patterns(claims: DataFrame) -> DataFrame:
    """Per dealer: claim volume, mean cost, hours, jobs and lines, and pooled optional skip rate."""
    report = claims.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.avg("total_cost").alias("avg_cost_per_claim"),
        F.avg("total_labor_hours").alias("avg_labor_hours"),
        F.avg("campaign_count").alias("avg_campaigns_per_claim"),
        safe_ratio(F.sum("optional_skipped"),
                   F.sum(F.col("optional_performed") + F.col("optional_skipped"))).alias("optional_skip_rate"),
        F.avg("total_labor_codes").alias("avg_complexity"),
    )
    return report.orderBy(F.desc("optional_skip_rate"), F.asc("dealer_id"))


def campaign_combinations(claims: DataFrame) -> DataFrame:
    """How often each exact set of campaigns occurs on claims with more than one job."""
    report = (
        claims.where(F.col("campaign_count") > 1)
        .groupBy(F.array_join("_campaigns", " + ").alias("campaign_combination"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return report.orderBy(F.desc("frequency"), F.asc("campaign_combination"))


def _distinct_with_null(col: str):
    """Distinct values of ``col`` with null counted as one value of its own."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int")).cast("bigint")


def summary_statistics(claims: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row of headline figures over all claims.

    ``overall_optional_skip_rate`` averages claim rates over claims that have
    optional lines; the distinct counts treat null as one value.  The campaign
    count is a scalar subquery over the jobs, so the result is one aggregate job
    with no join.
    """
    has_optional = (F.col("optional_performed") + F.col("optional_skipped")) > 0
    unique_campaigns = jobs.agg(F.coalesce(_distinct_with_null("campaign_code"), F.lit(0))).scalar()
    return claims.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.coalesce(F.sum("campaign_count"), F.lit(0)).cast("bigint").alias("total_jobs"),
        F.coalesce(F.sum("total_labor_codes"), F.lit(0)).cast("bigint").alias("total_labor_codes"),
        F.avg("campaign_count").alias("avg_campaigns_per_claim"),
        F.avg("total_labor_codes").alias("avg_labor_codes_per_claim"),
        F.avg("skip_rate").alias("overall_skip_rate"),
        F.avg(F.when(has_optional, F.col("optional_skip_rate"))).alias("overall_optional_skip_rate"),
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.avg("total_cost").alias("avg_cost_per_claim"),
        F.coalesce(_distinct_with_null("vehicle_id"), F.lit(0)).cast("bigint").alias("unique_vehicles"),
        F.coalesce(_distinct_with_null("dealer_id"), F.lit(0)).cast("bigint").alias("unique_dealers"),
        unique_campaigns.cast("bigint").alias("unique_campaigns"),
    )


def key_findings(summary: DataFrame, skip_report: DataFrame, dealer_report: DataFrame) -> DataFrame:
    """One row: headline figures, the most skipped operation and the dealer with the highest rate.

    The first rows of both reports are scalar subqueries over a top-1 of their
    ranking; an empty report gives nulls.
    """
    top_code = skip_report.orderBy(F.desc("skip_rate"), "campaign_code", "labor_code", "labor_description") \
        .limit(1).select(F.struct("labor_code", "campaign_code", "skip_rate", "total_occurrences")).scalar()
    top_dealer = dealer_report.orderBy(F.desc("optional_skip_rate"), "dealer_id") \
        .limit(1).select(F.struct("dealer_id", "optional_skip_rate", "claim_count")).scalar()
    return summary.select(
        "total_claims", "unique_vehicles", "overall_optional_skip_rate", "total_cost", "avg_cost_per_claim",
        top_code.getField("labor_code").alias("top_skipped_labor_code"),
        top_code.getField("campaign_code").alias("top_skipped_campaign"),
        top_code.getField("skip_rate").alias("top_skipped_rate"),
        top_code.getField("total_occurrences").alias("top_skipped_occurrences"),
        top_dealer.getField("dealer_id").alias("top_dealer_id"),
        top_dealer.getField("optional_skip_rate").alias("top_dealer_skip_rate"),
        top_dealer.getField("claim_count").alias("top_dealer_claims"),
    )


def pattern_overview(skip_report: DataFrame, dealer_report: DataFrame) -> DataFrame:
    """Row count, unweighted mean rate and maximum rate of the skip and dealer reports."""
    def overview(report: DataFrame, name: str, rate: str) -> DataFrame:
        return report.agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            F.avg(rate).alias("mean_rate"),
            F.max(rate).alias("max_rate"),
        )
    return overview(skip_report, "skip_patterns", "skip_rate").unionByName(
        overview(dealer_report, "dealer_patterns", "optional_skip_rate"))
