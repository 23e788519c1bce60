"""Training tables of the three model levels and the dictionaries they share.

* claim level: label 1 when the claim's optional skip rate is above 0.3;
* job level: label 1 when the job skipped any optional line;
* line level (optional lines only): label 1 when the line was **performed**.

Categorical columns are encoded through dictionaries -- each value's 0-based
rank among its column's sorted distinct values -- joined onto the rows, so
the vocabulary never has to fit in the driver and a null or unseen value
encodes as -1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.functions.rates import safe_ratio
from skiplens.operators.hierarchy import ClaimTables, attach_context, job_context
from skiplens.operators.ranking import dense_codes, holdout_size, largest_remainder_quotas, positions
from skiplens.session import checkpointed

# Threshold above which a claim counts as a high optional skipper (exactly 0.3 is not).
HIGH_SKIP_THRESHOLD = 0.3


@dataclass(frozen=True)
class LevelSpec:
    """Keys, label meaning and feature columns of one model level."""

    level: str
    keys: tuple[str, ...]
    features: tuple[str, ...]
    positive_class: str


CLAIM_LEVEL = LevelSpec(
    "claim", ("claim_id",),
    ("campaign_count", "total_labor_codes", "mileage", "vehicle_year", "avg_labor_codes_per_job",
     "has_multiple_campaigns", "high_complexity", "dealer_id_encoded", "vehicle_make_encoded",
     "vehicle_model_encoded"),
    "high optional skip rate",
)
JOB_LEVEL = LevelSpec(
    "job", ("claim_id", "job_id"),
    ("labor_code_count", "total_labor_hours", "total_cost", "claim_campaign_count", "claim_total_labor_codes",
     "mileage", "vehicle_year", "campaign_code_encoded", "dealer_id_encoded", "vehicle_make_encoded",
     "vehicle_model_encoded"),
    "skips optional work",
)
LINE_LEVEL = LevelSpec(
    "line", ("line_seq",),
    ("job_labor_count", "job_total_cost", "claim_campaign_count", "claim_total_cost", "mileage", "vehicle_year",
     "campaign_code_encoded", "labor_code_encoded", "dealer_id_encoded", "vehicle_make_encoded",
     "vehicle_model_encoded"),
    "performed",
)
LEVELS = {spec.level: spec for spec in (CLAIM_LEVEL, JOB_LEVEL, LINE_LEVEL)}


def model_tables(tables: ClaimTables) -> ClaimTables:
    """Jobs, claims and optional lines as the training tables read them, computed once for all of them."""
    done = tables.checkpointed()
    optional = tables.lines.where(F.coalesce("is_optional", F.lit(True)))
    return ClaimTables(checkpointed(optional.select("line_seq", "claim_id", "job_id", "labor_code", "performed", "is_optional")), done.jobs, done.claims)


def encode_categories(tables: ClaimTables) -> DataFrame:
    """Dictionaries (column_name, value, code) fitted once for every categorical feature.

    dealer_id, vehicle_make and vehicle_model come from the claims, campaign_code
    from the jobs and labor_code from the optional lines.  Codes are dense ranks
    in code-point order, computed without a single-task window.
    """
    claims = tables.claims
    values = (
        claims.select(F.lit("dealer_id").alias("column_name"), F.col("dealer_id").alias("value"))
        .unionByName(claims.select(F.lit("vehicle_make").alias("column_name"), F.col("vehicle_make").alias("value")))
        .unionByName(claims.select(F.lit("vehicle_model").alias("column_name"),
                                   F.col("vehicle_model").alias("value")))
        .unionByName(tables.jobs.select(F.lit("campaign_code").alias("column_name"),
                                        F.col("campaign_code").alias("value")))
        .unionByName(tables.lines.where(F.coalesce("is_optional", F.lit(True)))
                     .select(F.lit("labor_code").alias("column_name"), F.col("labor_code").alias("value")))
    )
    return dense_codes(values, "column_name", "value").select("column_name", "value", "code")


def encode_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Dictionaries like :func:`encode_categories`, of the values that ``columns`` hold in ``rows``."""
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v"))
    return dense_codes(values.select("v.*"), "column_name", "value").select("column_name", "value", "code")


def apply_codes(df: DataFrame, dictionaries: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each categorical column by its code (source column -> encoded column name).

    A null or unseen value gets -1.  Each dictionary is joined on exact text;
    small dictionaries are broadcast by adaptive execution once their size is
    known, large ones (labor codes) take a shuffle join.
    """
    out = df
    for source, encoded in columns.items():
        d = dictionaries.where(F.col("column_name") == source).select(
            F.col("value").alias(f"_v_{encoded}"), F.col("code").alias(f"_c_{encoded}"))
        out = out.join(d, out[source] == d[f"_v_{encoded}"], "left").withColumn(
            encoded, F.coalesce(F.col(f"_c_{encoded}"), F.lit(-1)).cast("int")
        ).drop(f"_v_{encoded}", f"_c_{encoded}")
    return out


def _zero(c: str, kind: str = "double"):
    return F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)


def claim_training_set(tables: ClaimTables, dictionaries: DataFrame, target: str = "optional_skip_rate",
                       threshold: float = HIGH_SKIP_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per claim: label (1 if the claim measure ``target`` is above ``threshold``) and ten features, nulls as 0.

    ``keep`` names claim columns to carry along unchanged.
    """
    base = tables.claims.select(
        "claim_id",
        F.coalesce((F.col(target) > F.lit(threshold)).cast("int"), F.lit(0)).alias("label"),
        _zero("campaign_count", "bigint"), _zero("total_labor_codes", "bigint"), _zero("mileage"),
        _zero("vehicle_year", "int"), _zero("avg_labor_codes_per_job"),
        F.coalesce(F.col("has_multiple_campaigns").cast("int"), F.lit(0)).alias("has_multiple_campaigns"),
        F.coalesce(F.col("high_complexity").cast("int"), F.lit(0)).alias("high_complexity"),
        "dealer_id", "vehicle_make", "vehicle_model", *[F.col(c).alias(f"_kept_{c}") for c in keep],
    )
    coded = apply_codes(base, dictionaries, {
        "dealer_id": "dealer_id_encoded", "vehicle_make": "vehicle_make_encoded",
        "vehicle_model": "vehicle_model_encoded"})
    return coded.select("claim_id", "label", *CLAIM_LEVEL.features, *[F.col(f"_kept_{c}").alias(c) for c in keep])


_CLAIM_CONTEXT = {
    "campaign_count": "claim_campaign_count", "total_labor_codes": "claim_total_labor_codes",
    "total_cost": "claim_total_cost", "mileage": "mileage", "vehicle_year": "vehicle_year",
    "dealer_id": "dealer_id", "vehicle_make": "vehicle_make", "vehicle_model": "vehicle_model",
}
_CONTEXT_CODES = {"campaign_code": "campaign_code_encoded", "dealer_id": "dealer_id_encoded",
                  "vehicle_make": "vehicle_make_encoded", "vehicle_model": "vehicle_model_encoded"}


def job_training_set(tables: ClaimTables, dictionaries: DataFrame) -> DataFrame:
    """One row per job: label (any optional line skipped) and eleven job and claim features.

    The job costs sum performed lines only, as stored, so they carry
    information about the label; this is the defined feature set.
    """
    ctx = job_context(
        tables.jobs, tables.claims,
        {"campaign_code": "campaign_code", "optional_skipped_count": "optional_skipped_count",
         "labor_code_count": "labor_code_count", "total_labor_hours": "total_labor_hours",
         "total_cost": "total_cost"},
        {k: v for k, v in _CLAIM_CONTEXT.items() if k != "total_cost"},
    )
    base = ctx.select(
        "claim_id", "job_id", (F.col("optional_skipped_count") > 0).cast("int").alias("label"),
        _zero("labor_code_count", "bigint"), _zero("total_labor_hours"), _zero("total_cost"),
        _zero("claim_campaign_count", "bigint"), _zero("claim_total_labor_codes", "bigint"),
        _zero("mileage"), _zero("vehicle_year", "int"),
        "campaign_code", "dealer_id", "vehicle_make", "vehicle_model",
    )
    coded = apply_codes(base, dictionaries, _CONTEXT_CODES)
    return coded.select("claim_id", "job_id", "label", *JOB_LEVEL.features)


def line_rows(tables: ClaimTables) -> DataFrame:
    """One row per optional line (repeats kept): label performed, features with categories as text, and the claim's date.

    Job counts and costs are taken over all of the job's lines, before the
    optional filter; the campaign is the job's.
    """
    ctx = job_context(
        tables.jobs, tables.claims,
        {"campaign_code": "campaign_code", "labor_code_count": "job_labor_count", "total_cost": "job_total_cost"},
        {k: v for k, v in _CLAIM_CONTEXT.items() if k != "total_labor_codes"} | {"claim_date": "claim_date"},
    )
    optional = tables.lines.where(F.coalesce("is_optional", F.lit(True))).select(
        "line_seq", "claim_id", "job_id", "labor_code", "performed")
    return attach_context(optional, ctx).select(
        "line_seq", "claim_id", "job_id", "claim_date",
        F.coalesce(F.col("performed"), F.lit(False)).cast("int").alias("label"),
        _zero("job_labor_count", "bigint"), _zero("job_total_cost"),
        _zero("claim_campaign_count", "bigint"), _zero("claim_total_cost"),
        _zero("mileage"), _zero("vehicle_year", "int"),
        *LINE_CODES,
    )


#: Categorical columns of the line level and the names of their codes.
LINE_CODES = {**_CONTEXT_CODES, "labor_code": "labor_code_encoded"}


def line_training_set(tables: ClaimTables, dictionaries: DataFrame) -> DataFrame:
    """The rows of :func:`line_rows` with their eleven features as numbers."""
    coded = apply_codes(line_rows(tables), dictionaries, LINE_CODES)
    return coded.select("line_seq", "claim_id", "job_id", "label", *LINE_LEVEL.features)


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (a handful of numbers) for split quotas."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, keys: list[str], test_size: float = 0.2, seed: int = 42,
                     label: str = "label") -> DataFrame:
    """Add ``split``: a seeded stratified holdout of exactly ceil(test_size * n) test rows.

    Classes share the test rows in proportion (largest remainders take the
    rows left over).  Inside a class, rows are ordered by a seeded hash of
    their key and the first ones go to test, so the choice is the same on
    every run and independent of partitioning.
    """
    counts = class_counts(df, label)
    quotas = largest_remainder_quotas(counts, holdout_size(sum(counts.values()), test_size))
    ranked = positions(df, [label], [F.xxhash64(F.lit(seed), *keys), *keys], out="_rank")
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])[F.col(label)] \
        if quotas else F.lit(0)
    return ranked.withColumn("split", F.when(F.col("_rank") < quota, "test").otherwise("train")).drop("_rank")


def cv_folds(df: DataFrame, keys: list[str], folds: int = 5, label: str = "label") -> DataFrame:
    """Add ``fold``: each class's rows in key order dealt into consecutive, unshuffled folds.

    Fold sizes differ by at most one, the first (n_c mod folds) folds taking
    the extra rows.
    """
    counts = class_counts(df, label)
    ranked = positions(df, [label], list(keys), out="_rank")
    size = F.create_map(*[x for c, n in counts.items() for x in (F.lit(c), F.lit(n))])[F.col(label)]
    base = F.floor(size / folds)
    extra = size % folds
    big = extra * (base + 1)
    fold = F.when(F.col("_rank") < big, F.floor(F.col("_rank") / (base + 1))) \
        .otherwise(extra + F.floor((F.col("_rank") - big) / base))
    return ranked.withColumn("fold", fold.cast("int")).drop("_rank")


def label_balance(jobs: DataFrame) -> DataFrame:
    """Rows per (level, label) of the three training tables, with each level's sample and feature counts.

    The optional line counts of the jobs hold every label: a line is positive
    if performed, a job if it skipped any, a claim by its share of skipped ones.
    """
    skipped, performed = F.sum("optional_skipped_count"), F.sum("optional_performed_count")
    claims = jobs.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("optional_skipped_count") > 0).alias("skipping_jobs"),
        performed.alias("performed"), (performed + skipped).alias("lines"),
        (safe_ratio(skipped, performed + skipped) > HIGH_SKIP_THRESHOLD).alias("high"))
    totals = claims.agg(
        F.struct(F.count_if("high").alias("positive"), F.count(F.lit(1)).alias("all")).alias("claim"),
        F.struct(F.sum("skipping_jobs").alias("positive"), F.sum("jobs").alias("all")).alias("job"),
        F.struct(F.sum("performed").alias("positive"), F.sum("lines").alias("all")).alias("line"))
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.lit(label).alias("label"),
                 (F.col(f"{level}.positive") if label else F.col(f"{level}.all") - F.col(f"{level}.positive")).alias("row_count"),
                 F.col(f"{level}.all").alias("sample_count"), F.lit(len(spec.features)).alias("feature_count"))
        for level, spec in LEVELS.items() for label in (0, 1)])).alias("r"))
    return rows.select("r.*").where("row_count > 0")


def labels_with_job_size(tables: ClaimTables) -> DataFrame:
    """Label and ``job_labor_count`` of every row of the line training table, without its other features."""
    sizes = job_context(tables.jobs, tables.claims, {"labor_code_count": "job_labor_count"}, {})
    optional = tables.lines.where(F.coalesce("is_optional", F.lit(True))).select(
        "claim_id", "job_id", F.coalesce("performed", F.lit(False)).cast("int").alias("label"))
    return attach_context(optional, sizes).select("label", "job_labor_count")
