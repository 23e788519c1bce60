"""The nested route: claim documents holding jobs holding lines.

A document is one row; its jobs and lines are arrays inside it.  Job and
claim measures are computed with higher-order array functions row by row, so
nothing on this route shuffles: a document is rolled up where it is read.
Every document counts, so a reused claim id or an exact repeat is a separate
claim, and supplied job totals are trusted (a missing total counts as 0.0)
instead of being recomputed from the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiplens.functions.parsing import parse_timestamp
from skiplens.operators.hierarchy import with_claim_measures
from skiplens.schema import AMOUNT_COLUMNS, CLAIM_ATTRIBUTES, CLAIM_COLUMNS, JOB_COLUMNS

_DOC_ATTRIBUTES = ["vehicle_id", "dealer_id", "vehicle_make", "vehicle_model", "vehicle_year", "mileage"]


def _claim_date() -> Column:
    return parse_timestamp(F.col("claim_date"), time_separator="T").alias("claim_date")


def _lines_of(job: Column) -> Column:
    """The job's line array, empty when absent."""
    return F.coalesce(job.getField("labor_codes"), F.array().cast("array<struct<code:string,description:string,"
                                                                  "performed:boolean,is_optional:boolean,"
                                                                  "labor_hours:double,labor_cost:double,"
                                                                  "parts_cost:double>>"))


def _performed(line: Column) -> Column:
    return F.coalesce(line.getField("performed"), F.lit(False))


def _optional(line: Column) -> Column:
    return F.coalesce(line.getField("is_optional"), F.lit(True))


def _count(arr: Column, predicate) -> Column:
    return F.size(F.filter(arr, predicate)).cast("bigint")


def _job_measures(job: Column) -> dict[str, Column]:
    """Measures of one job element: supplied totals and counts over its lines."""
    lines = _lines_of(job)
    hours = F.coalesce(job.getField("total_labor_hours"), F.lit(0.0))
    labor = F.coalesce(job.getField("total_labor_cost"), F.lit(0.0))
    parts = F.coalesce(job.getField("total_parts_cost"), F.lit(0.0))
    return {
        "job_id": job.getField("job_id"),
        "campaign_code": job.getField("campaign_code"),
        "labor_code_count": F.size(lines).cast("bigint"),
        "total_labor_hours": hours,
        "total_labor_cost": labor,
        "total_parts_cost": parts,
        "total_cost": labor + parts,
        "performed_count": _count(lines, _performed),
        "skipped_count": _count(lines, lambda x: ~_performed(x)),
        "optional_performed_count": _count(lines, lambda x: _optional(x) & _performed(x)),
        "optional_skipped_count": _count(lines, lambda x: _optional(x) & ~_performed(x)),
    }


def supplied_and_listed(job: Column) -> Column:
    """Per measure of a job element, its supplied total and the sum over the performed lines that the job lists."""
    done = F.filter(_lines_of(job), _performed)

    def listed(measure: str) -> Column:
        return F.aggregate(done, F.lit(0.0), lambda acc, line: acc + F.coalesce(line.getField(measure), F.lit(0.0)))

    return F.array(*[F.struct(F.lit(m).alias("measure"), job.getField(f"total_{m}").alias("supplied"), listed(m).alias("from_lines"))
                     for m in AMOUNT_COLUMNS])


def nested_lines(docs: DataFrame) -> DataFrame:
    """One row per line element with the nested route's defaults.

    A null description becomes '', a null ``performed`` counts as false, a null
    ``is_optional`` as true and null amounts as 0.0; claim attributes come from
    the document.  Documents without jobs and jobs without lines give no rows.
    """
    jobs = docs.select("claim_id", *_DOC_ATTRIBUTES, _claim_date(), F.explode("claim_jobs").alias("j"))
    lines = jobs.select("*", F.explode(F.col("j.labor_codes")).alias("l"))
    line = F.col("l")
    return lines.select(
        "claim_id", "vehicle_id", "claim_date", "dealer_id", "vehicle_make", "vehicle_model",
        "vehicle_year", "mileage",
        F.col("j.job_id").alias("job_id"),
        F.col("j.campaign_code").alias("campaign_code"),
        line.getField("code").alias("labor_code"),
        F.coalesce(line.getField("description"), F.lit("")).alias("labor_description"),
        _performed(line).alias("performed"),
        _optional(line).alias("is_optional"),
        *[F.coalesce(line.getField(c), F.lit(0.0)).alias(c) for c in ["labor_hours", "labor_cost", "parts_cost"]],
    )


def nested_jobs(docs: DataFrame) -> DataFrame:
    """One row per job element with its supplied totals and line counts (jobs without lines kept)."""
    jobs = docs.select("claim_id", F.explode("claim_jobs").alias("j"))
    measures = _job_measures(F.col("j"))
    return jobs.select("claim_id", *[measures[c].alias(c) for c in JOB_COLUMNS if c != "claim_id"])


def nested_claims_wide(docs: DataFrame) -> DataFrame:
    """One wide claim row per document: attributes, summed job measures, rates, flags and spread.

    Columns match the flat route's wide claims table; a document without jobs
    has zero counts and costs and null job-spread figures.
    """
    jobs = F.coalesce(F.col("claim_jobs"), F.array().cast(docs.schema["claim_jobs"].dataType))
    per_job = F.transform(jobs, lambda j: F.struct(*[v.alias(k) for k, v in _job_measures(j).items()]))
    summed = docs.select(
        "claim_id", *_DOC_ATTRIBUTES, _claim_date(), per_job.alias("_jobs"),
    )

    def total(field: str, zero) -> Column:
        return F.aggregate("_jobs", zero, lambda acc, j: acc + j.getField(field))

    n_jobs = F.size("_jobs").cast("bigint")
    costs = F.transform("_jobs", lambda j: j.getField("total_cost"))
    mean_cost = F.try_divide(total("total_cost", F.lit(0.0)), n_jobs)
    claims = summed.select(
        "claim_id", *CLAIM_ATTRIBUTES,
        n_jobs.alias("campaign_count"),
        total("labor_code_count", F.lit(0).cast("bigint")).alias("total_labor_codes"),
        total("performed_count", F.lit(0).cast("bigint")).alias("total_performed"),
        total("skipped_count", F.lit(0).cast("bigint")).alias("total_skipped"),
        total("optional_performed_count", F.lit(0).cast("bigint")).alias("optional_performed"),
        total("optional_skipped_count", F.lit(0).cast("bigint")).alias("optional_skipped"),
        total("total_cost", F.lit(0.0)).alias("total_cost"),
        total("total_labor_hours", F.lit(0.0)).alias("total_labor_hours"),
        F.array_sort(F.array_distinct(F.filter(F.transform("_jobs", lambda j: j.getField("campaign_code")),
                                               lambda c: c.isNotNull()))).alias("_campaigns"),
        F.try_divide(total("labor_code_count", F.lit(0).cast("bigint")), n_jobs).alias("avg_labor_codes_per_job"),
        F.array_max(costs).alias("max_job_cost"),
        F.array_min(costs).alias("min_job_cost"),
        F.try_divide(F.aggregate(costs, F.lit(0.0), lambda acc, c: acc + (c - mean_cost) * (c - mean_cost)),
                     n_jobs).alias("cost_variance"),
    )
    return with_claim_measures(claims)


def nested_claims(docs: DataFrame) -> DataFrame:
    """One claim row per document with attributes and measures summed over its jobs."""
    return nested_claims_wide(docs).select(*CLAIM_COLUMNS)


# Starts the passing claim id of a line that has none; no text column holds a NUL character.
_LONE_LINE = "\0line "


def nest_claims(lines: DataFrame) -> DataFrame:
    """Group normalized lines into nested claim documents, one per claim id.

    Claim attributes and a job's campaign come from the first line
    (lowest ``line_seq``); each job carries its totals over performed lines and
    its lines in ``line_seq`` order, repeats kept.  Each array holds one
    claim's jobs or one job's lines, so its size is bounded by a claim.  Lines
    without a claim id give one document per ``line_seq``, also without an id,
    so that no line is lost and none of their arrays grows.
    """
    from skiplens.operators.hierarchy import job_aggregate

    lone = F.concat(F.lit(_LONE_LINE), F.coalesce(F.col("line_seq").cast("string"), F.lit("")))
    keyed = lines.withColumn("claim_id", F.coalesce("claim_id", lone))
    line_struct = F.struct(
        F.col("line_seq"),
        F.col("labor_code").alias("code"), F.col("labor_description").alias("description"),
        "performed", "is_optional", "labor_hours", "labor_cost", "parts_cost",
    )
    job_lines = keyed.groupBy("claim_id", "job_id").agg(F.array_sort(F.collect_list(line_struct)).alias("_lines"))
    agg = job_aggregate(keyed)
    jobs = agg.join(job_lines.withColumnRenamed("claim_id", "_c").withColumnRenamed("job_id", "_j"),
                    (F.col("claim_id") == F.col("_c")) & F.col("job_id").eqNullSafe(F.col("_j"))).drop("_c", "_j")
    job_struct = F.struct(
        F.col("_first_seq"),
        "job_id", "campaign_code", "total_labor_hours", "total_labor_cost", "total_parts_cost",
        F.transform("_lines", lambda x: x.dropFields("line_seq")).alias("labor_codes"),
    )
    docs = jobs.groupBy("claim_id").agg(
        F.min_by("_claim_head", "_first_seq").alias("_head"),
        F.array_sort(F.collect_list(job_struct)).alias("_jobs"),
    )
    head = F.col("_head")
    return docs.select(
        F.when(~F.startswith("claim_id", F.lit(_LONE_LINE)), F.col("claim_id")).alias("claim_id"),
        head.getField("vehicle_id").alias("vehicle_id"),
        F.date_format(head.getField("claim_date"), "yyyy-MM-dd'T'HH:mm:ss").alias("claim_date"),
        head.getField("dealer_id").alias("dealer_id"), head.getField("vehicle_make").alias("vehicle_make"),
        head.getField("vehicle_model").alias("vehicle_model"), head.getField("vehicle_year").alias("vehicle_year"),
        head.getField("mileage").alias("mileage"),
        F.transform("_jobs", lambda j: j.dropFields("_first_seq")).alias("claim_jobs"),
    )
