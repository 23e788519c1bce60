"""Roll labor lines up to jobs and jobs up to claims.

The flat line table repeats claim and job attributes on every line.  A job is
one ``(claim_id, job_id)`` pair (``job_id`` is only unique within its claim)
and a claim is one ``claim_id``; a null id is one group of its own.

Both rollups are single ``groupBy`` aggregations whose functions are all
decomposable (sums, counts, ``min_by``), so Spark combines rows map-side
before the shuffle and a hot key -- a dealer with a tenth of the claims, or
the null claim -- reaches the reducer as one partial row per map task.
Claim attributes come from the claim's first line (lowest ``line_seq``); the
job aggregate carries each job's first line forward so the claim aggregate
never rescans the lines.

Every claim-level measure -- rollup, rates, flags, campaign set and job
spread -- comes out of the one claim aggregate, so the 28-column feature table
needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiplens.functions.rates import safe_ratio
from skiplens.schema import CLAIM_ATTRIBUTES, CLAIM_COLUMNS, CLAIM_FEATURE_COLUMNS, JOB_COLUMNS
from skiplens.session import checkpointed

JOB_KEYS = ["claim_id", "job_id"]

# Internal columns the job aggregate carries for the claim aggregate.
_HEAD = "_claim_head"
_FIRST_SEQ = "_first_seq"
#: Lines of a job that have a labor code; kept with the claim head for counts per claim.
CODED_LINES = "_coded_lines"


def _amount(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def job_aggregate(lines: DataFrame, with_claim_head: bool = True) -> DataFrame:
    """One row per job with its stored totals and line counts.

    Totals sum hours, labor and parts cost over performed lines only; a line
    with a null amount adds 0.  ``campaign_code`` is the value on the job's
    first line, null included.  With ``with_claim_head`` the row also carries
    the job's first line's claim attributes and its ``line_seq``.
    """
    performed = F.coalesce(F.col("performed"), F.lit(False))
    optional = F.coalesce(F.col("is_optional"), F.lit(True))
    aggs = [
        F.min_by("campaign_code", "line_seq").alias("campaign_code"),
        F.count(F.lit(1)).alias("labor_code_count"),
        F.sum(F.when(performed, _amount("labor_hours")).otherwise(F.lit(0.0))).alias("total_labor_hours"),
        F.sum(F.when(performed, _amount("labor_cost")).otherwise(F.lit(0.0))).alias("total_labor_cost"),
        F.sum(F.when(performed, _amount("parts_cost")).otherwise(F.lit(0.0))).alias("total_parts_cost"),
        F.count_if(performed).alias("performed_count"),
        F.count_if(~performed).alias("skipped_count"),
        F.count_if(optional & performed).alias("optional_performed_count"),
        F.count_if(optional & ~performed).alias("optional_skipped_count"),
    ]
    if with_claim_head:
        aggs += [
            F.min_by(F.struct(*CLAIM_ATTRIBUTES), "line_seq").alias(_HEAD),
            F.min("line_seq").alias(_FIRST_SEQ),
            F.count("labor_code").alias(CODED_LINES),
        ]
    jobs = lines.groupBy(*JOB_KEYS).agg(*aggs)
    jobs = jobs.withColumn("total_cost", F.col("total_labor_cost") + F.col("total_parts_cost"))
    extra = [_HEAD, _FIRST_SEQ, CODED_LINES] if with_claim_head else []
    return jobs.select(*JOB_COLUMNS, *extra)


def merge_jobs(parts: DataFrame) -> DataFrame:
    """One row per job from rows that :func:`job_aggregate` made of separate batches of its lines."""
    values = {"campaign_code": F.min_by("campaign_code", _FIRST_SEQ), _HEAD: F.min_by(_HEAD, _FIRST_SEQ), _FIRST_SEQ: F.min(_FIRST_SEQ)}
    return parts.groupBy(*JOB_KEYS).agg(*[values.get(c, F.sum(c)).alias(c) for c in parts.columns if c not in JOB_KEYS])


def claim_aggregate(jobs: DataFrame) -> DataFrame:
    """One wide row per claim: attributes, rollup measures, rates, flags and spread.

    ``jobs`` must come from :func:`job_aggregate` with the claim head.
    """
    aggs = [
        F.count(F.lit(1)).alias("campaign_count"),
        F.sum("labor_code_count").alias("total_labor_codes"),
        F.sum("performed_count").alias("total_performed"),
        F.sum("skipped_count").alias("total_skipped"),
        F.sum("optional_performed_count").alias("optional_performed"),
        F.sum("optional_skipped_count").alias("optional_skipped"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_labor_hours").alias("total_labor_hours"),
        # Distinct non-null campaigns of the claim's jobs; bounded by the campaign catalog.
        F.array_sort(F.collect_set("campaign_code")).alias("_campaigns"),
        F.avg("labor_code_count").alias("avg_labor_codes_per_job"),
        F.max("total_cost").alias("max_job_cost"),
        F.min("total_cost").alias("min_job_cost"),
        F.var_pop("total_cost").alias("cost_variance"),
        F.min_by(_HEAD, _FIRST_SEQ).alias(_HEAD),
    ]
    claims = jobs.groupBy("claim_id").agg(*aggs)
    claims = claims.select("*", *[F.col(f"{_HEAD}.{a}").alias(a) for a in CLAIM_ATTRIBUTES]).drop(_HEAD)
    return with_claim_measures(claims)


def with_claim_measures(claims: DataFrame) -> DataFrame:
    """Add rates, complexity flags and the campaign set to rolled-up claims."""
    optional_lines = F.col("optional_performed") + F.col("optional_skipped")
    return claims.select(
        "*",
        safe_ratio("total_skipped", "total_labor_codes").alias("skip_rate"),
        safe_ratio("optional_skipped", optional_lines).alias("optional_skip_rate"),
        safe_ratio("total_cost", "campaign_count").alias("avg_cost_per_job"),
        (F.col("campaign_count") > 1).alias("has_multiple_campaigns"),
        (F.col("total_labor_codes") > 10).alias("high_complexity"),
        ((F.col("total_performed") > 0) & (F.col("total_skipped") > 0)).alias("mixed_performance"),
        F.size("_campaigns").cast("bigint").alias("unique_campaigns"),
        F.array_join("_campaigns", ",").alias("campaign_codes"),
    )


@dataclass(frozen=True)
class ClaimTables:
    """The three levels of one claim batch as lazy DataFrames.

    ``lines`` are normalized lines, ``jobs`` carries the job rollup (plus the
    internal claim head when built from lines) and ``claims`` is the wide
    claim table from which every claim-level report is a projection.
    """

    lines: DataFrame
    jobs: DataFrame
    claims: DataFrame

    def job_rollup(self) -> DataFrame:
        return self.jobs.select(*JOB_COLUMNS)

    def claim_rollup(self) -> DataFrame:
        return self.claims.select(*CLAIM_COLUMNS)

    def claim_features(self) -> DataFrame:
        return self.claims.select(*CLAIM_FEATURE_COLUMNS)

    def checkpointed(self) -> "ClaimTables":
        """The same tables with jobs and claims computed once, for results that read them several times."""
        jobs = checkpointed(self.jobs)
        return ClaimTables(self.lines, jobs, checkpointed(claim_aggregate(jobs) if _HEAD in jobs.columns else self.claims))


def build_claim_tables(lines: DataFrame) -> ClaimTables:
    """Build jobs and claims from normalized lines."""
    jobs = job_aggregate(lines)
    return ClaimTables(lines, jobs, claim_aggregate(jobs))


def job_rollup(lines: DataFrame) -> DataFrame:
    """Jobs of normalized lines: stored totals over performed lines and four line counts."""
    return job_aggregate(lines, with_claim_head=False)


def claim_rollup(lines: DataFrame) -> DataFrame:
    """Claims of normalized lines: first-line attributes and summed job measures."""
    return build_claim_tables(lines).claim_rollup()


def claim_features(lines: DataFrame) -> DataFrame:
    """The 28-column claim feature table of normalized lines."""
    return build_claim_tables(lines).claim_features()


def claim_rates(claims: DataFrame) -> DataFrame:
    """Per claim: overall skip rate, optional skip rate and average cost per job."""
    return claims.select("claim_id", "skip_rate", "optional_skip_rate", "avg_cost_per_job")


def complexity_flags(claims: DataFrame) -> DataFrame:
    """Per claim: several jobs, more than ten lines, and mixed performed/skipped lines."""
    return claims.select("claim_id", "has_multiple_campaigns", "high_complexity", "mixed_performance")


def claim_campaign_set(claims: DataFrame) -> DataFrame:
    """Per claim: distinct campaigns of its jobs and their sorted comma-joined list."""
    return claims.select("claim_id", "unique_campaigns", "campaign_codes")


def claim_job_spread(claims: DataFrame) -> DataFrame:
    """Per claim: mean lines per job, largest and smallest job cost, population cost variance."""
    return claims.select("claim_id", "avg_labor_codes_per_job", "max_job_cost", "min_job_cost", "cost_variance")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches the null key of the other side."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def job_context(jobs: DataFrame, claims: DataFrame, job_cols: dict[str, str], claim_cols: dict[str, str]) -> DataFrame:
    """Jobs with chosen job and claim columns, renamed as given (source -> new name).

    Joined on the jobs-sized tables so that lines need only one join afterwards.
    """
    j = jobs.select(*JOB_KEYS, *[F.col(s).alias(d) for s, d in job_cols.items()])
    if not claim_cols:
        return j
    c = claims.select("claim_id", *[F.col(s).alias(d) for s, d in claim_cols.items()])
    return _null_safe_join(j, c, ["claim_id"])


def attach_context(lines: DataFrame, context: DataFrame) -> DataFrame:
    """Each line with the columns of its job context row (null ids match their own null group)."""
    return _null_safe_join(lines, context, JOB_KEYS)


def line_context(tables: ClaimTables) -> DataFrame:
    """Each normalized line with its job's and its claim's totals."""
    ctx = job_context(
        tables.jobs,
        tables.claims,
        {"campaign_code": "job_campaign_code", "labor_code_count": "job_labor_count", "total_cost": "job_total_cost"},
        {"campaign_count": "claim_campaign_count", "total_labor_codes": "claim_total_labor_codes",
         "total_cost": "claim_total_cost"},
    )
    lines = tables.lines.select("line_seq", "claim_id", "job_id", "labor_code", "performed", "is_optional")
    return attach_context(lines, ctx).select(
        "line_seq", "claim_id", "job_id", "labor_code", "performed", "is_optional",
        "job_campaign_code", "job_labor_count", "job_total_cost",
        "claim_campaign_count", "claim_total_labor_codes", "claim_total_cost",
    )
