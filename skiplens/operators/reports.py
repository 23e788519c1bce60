"""Chart and dashboard tables: the numbers behind the skip-rate, cost and campaign charts.

Each function returns a small table computed by aggregation; the charts
themselves are left to whatever draws them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiplens.functions.calendar import month_start
from skiplens.functions.rates import safe_ratio
from skiplens.operators.ranking import exact_quantiles
from skiplens.session import checkpointed


def _optional_lines():
    """Optional lines of a claim: performed plus skipped."""
    return F.col("optional_performed") + F.col("optional_skipped")


def claims_with_optional(claims: DataFrame) -> DataFrame:
    """Claims with at least one optional line, with their optional counts and rate."""
    return claims.where(_optional_lines() > 0).select(
        "claim_id", "optional_performed", "optional_skipped", "optional_skip_rate")


def job_skip_vs_cost(jobs: DataFrame) -> DataFrame:
    """Per job with optional lines: optional skip rate beside cost and hours."""
    optional = F.col("optional_performed_count") + F.col("optional_skipped_count")
    return jobs.where(optional > 0).select(
        "claim_id", "job_id", "campaign_code",
        (F.col("optional_skipped_count") / optional).alias("skip_rate"),
        "total_cost", F.col("total_labor_hours").alias("labor_hours"),
    )


def campaign_stats(jobs: DataFrame) -> DataFrame:
    """Per campaign over jobs with optional lines: mean job skip rate, job count, mean cost."""
    per_job = job_skip_vs_cost(jobs).where(F.col("campaign_code").isNotNull())
    return per_job.groupBy("campaign_code").agg(
        F.avg("skip_rate").alias("avg_skip_rate"),
        F.count(F.lit(1)).alias("job_count"),
        F.avg("total_cost").alias("avg_total_cost"),
    ).orderBy(F.desc("avg_skip_rate"), F.asc("campaign_code"))


def monthly_trends(claims: DataFrame) -> DataFrame:
    """Per calendar month of the claim date: claims and mean rate, cost, jobs and lines."""
    return claims.where(F.col("claim_date").isNotNull()).groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.avg("optional_skip_rate").alias("avg_optional_skip_rate"),
        F.avg("total_cost").alias("avg_total_cost"),
        F.avg("campaign_count").alias("avg_campaign_count"),
        F.avg("total_labor_codes").alias("avg_complexity"),
    ).orderBy("month")


def dealer_monthly_trends(claims: DataFrame) -> DataFrame:
    """Per dealer and calendar month: claims, mean cost and pooled optional skip rate."""
    return claims.where(F.col("claim_date").isNotNull()).groupBy("dealer_id", month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.avg("total_cost").alias("avg_total_cost"),
        safe_ratio(F.sum("optional_skipped"), F.sum(_optional_lines())).alias("optional_skip_rate"),
    )


def vehicle_claim_history(claims: DataFrame) -> DataFrame:
    """Per vehicle: claims, first and last visit, dealers, cost and pooled optional skip rate."""
    return claims.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.min("claim_date").alias("first_claim_date"),
        F.max("claim_date").alias("last_claim_date"),
        F.count_distinct("dealer_id").alias("dealer_count"),
        F.sum("total_cost").alias("total_cost"),
        safe_ratio(F.sum("optional_skipped"), F.sum(_optional_lines())).alias("optional_skip_rate"),
    )


# Histograms drawn on the dashboard: (chart, measure over claims, bins, only claims with optional lines).
CLAIM_HISTOGRAMS = [
    ("skip_rate_30", "optional_skip_rate", 30, True),
    ("skip_rate_20", "optional_skip_rate", 20, True),
    ("total_cost", "total_cost", 20, False),
    ("labor_codes", "total_labor_codes", 20, False),
]


def _bin_of(x, lo: float, width: float, bins: int):
    """A value's 0-based bin, estimated arithmetically and corrected against the bin edges.

    Edges are lo + i * width; rounding in the estimate never moves a value
    across an edge, and the maximum falls into the last bin.
    """
    def edge(i):
        return F.lit(lo) + i * F.lit(width)

    g = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (F.when((g > 0) & (x < edge(g)), g - 1)
            .when((g < bins - 1) & (x >= edge(g + 1)), g + 1)
            .otherwise(g))


def histograms(long: DataFrame, specs: dict[str, int]) -> DataFrame:
    """Equal-width histograms of (chart, x) rows, every bin present, bins compared against their edges.

    ``specs`` maps chart -> bins.  Bin i covers lo + i*w <= x < lo + (i+1)*w
    with w = (hi - lo) / bins, and the last bin also takes the maximum;
    constant data spans lo - 0.5 .. hi + 0.5.  One aggregate finds every
    chart's range (two numbers per chart reach the driver), one pass bins and
    counts the values, and the empty bins come from the known bin list.  A
    chart without values has no rows.
    """
    values = long.where(F.col("x").isNotNull())
    agg = values.groupBy("chart").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    ranges = {}
    for r in agg:
        lo, hi = (r["lo"] - 0.5, r["hi"] + 0.5) if r["lo"] == r["hi"] else (r["lo"], r["hi"])
        ranges[r["chart"]] = (lo, (hi - lo) / specs[r["chart"]], specs[r["chart"]])
    spark = long.sparkSession
    empty = spark.createDataFrame([], "chart string, bin int, lower double, upper double, count bigint")
    if not ranges:
        return empty
    bin_expr = None
    for chart, (lo, width, bins) in ranges.items():
        b = _bin_of(F.col("x"), lo, width, bins)
        bin_expr = F.when(F.col("chart") == chart, b) if bin_expr is None else bin_expr.when(F.col("chart") == chart, b)
    counts = values.where(F.col("chart").isin(list(ranges))).groupBy("chart", bin_expr.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    # Every bin of every chart: a table of sum(bins) rows built from the ranges.
    all_bins = spark.createDataFrame(
        [(chart, i, lo + i * width, lo + (i + 1) * width)
         for chart, (lo, width, bins) in ranges.items() for i in range(bins)],
        "chart string, bin int, lower double, upper double")
    return all_bins.join(counts, ["chart", "bin"], "left").select(
        "chart", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def histogram(values: DataFrame, chart: str, value_col: str, bins: int) -> DataFrame:
    """One equal-width histogram of a column (see :func:`histograms`)."""
    long = values.select(F.lit(chart).alias("chart"), F.col(value_col).cast("double").alias("x"))
    return histograms(long, {chart: bins})


def claim_histograms(claims: DataFrame) -> DataFrame:
    """The four claim histograms (two skip-rate resolutions, cost, lines per claim) in one pass."""
    has_optional = _optional_lines() > 0
    measures = checkpointed(claims.select("optional_performed", "optional_skipped", *sorted({c for _, c, _, _ in CLAIM_HISTOGRAMS})))
    long = measures.select(F.explode(F.array(*[
        F.struct(F.lit(chart).alias("chart"),
                 (F.when(has_optional, F.col(column)) if optional_only else F.col(column)).cast("double").alias("x"))
        for chart, column, _, optional_only in CLAIM_HISTOGRAMS
    ])).alias("v")).select("v.*")
    return histograms(long, {chart: bins for chart, _, bins, _ in CLAIM_HISTOGRAMS})


def box_figures(values: DataFrame, value_col: str) -> DataFrame:
    """Box-plot figures of a column: n, mean, quartiles, whiskers within 1.5 IQR, outliers.

    Quartiles are exact (linear interpolation at q * (n - 1)).  All figures but
    n are null when there are no values.  The quartiles come back to the
    driver as three numbers; whiskers and outliers then take one more pass.
    """
    spark = values.sparkSession
    v = checkpointed(values.select(F.lit("v").alias("_g"), F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull()))
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean")).first()
    schema = ("n bigint, mean double, q1 double, median double, q3 double, iqr double, "
              "lower_whisker double, upper_whisker double, outlier_count bigint")
    if stats["n"] == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, None, None, None)], schema)
    q = exact_quantiles(v, "_g", "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"]).first()
    iqr = q["q3"] - q["q1"]
    low_fence, high_fence = q["q1"] - 1.5 * iqr, q["q3"] + 1.5 * iqr
    x = F.col("x")
    w = v.agg(F.min(F.when(x >= F.lit(low_fence), x)).alias("lo"),
              F.max(F.when(x <= F.lit(high_fence), x)).alias("hi")).first()
    outliers = v.where((x < F.lit(w["lo"])) | (x > F.lit(w["hi"]))).count()
    return spark.createDataFrame(
        [(stats["n"], stats["mean"], q["q1"], q["median"], q["q3"], iqr, w["lo"], w["hi"], outliers)], schema)


def skip_rate_box(claims: DataFrame) -> DataFrame:
    """Box-plot figures of the optional skip rate over claims with optional lines."""
    return box_figures(claims_with_optional(claims), "optional_skip_rate")


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited top-N table 1..N in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_skipped_codes(skip_report: DataFrame, n: int = 20) -> DataFrame:
    """The first N rows of the skip pattern report with a display label."""
    order = [F.desc("skip_rate"), F.asc("campaign_code"), F.asc("labor_code"), F.asc("labor_description")]
    top = skip_report.orderBy(*order).limit(n)
    return _ranked(top, order).select(
        "rank", "campaign_code", "labor_code", "labor_description",
        F.format_string("%s (%s)", "labor_code", "campaign_code").alias("label"),
        "skip_rate", "total_occurrences",
    )


def top_dealers(dealer_report: DataFrame, n: int = 20) -> DataFrame:
    """The first N rows of the dealer report."""
    order = [F.desc("optional_skip_rate"), F.asc("dealer_id")]
    top = dealer_report.orderBy(*order).limit(n)
    return _ranked(top, order).select(
        "rank", "dealer_id", "optional_skip_rate", "claim_count", "avg_cost_per_claim", "avg_complexity")


def top_combinations(combinations: DataFrame, n: int = 10) -> DataFrame:
    """The N most frequent campaign combinations."""
    order = [F.desc("frequency"), F.asc("campaign_combination")]
    top = combinations.orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", "campaign_combination", "frequency")


def top_campaigns(jobs: DataFrame, n: int = 10) -> DataFrame:
    """The N campaigns with the most jobs over all jobs (a null campaign is one value, ranked last on ties)."""
    counts = jobs.groupBy("campaign_code").agg(F.count(F.lit(1)).alias("job_count"))
    order = [F.desc("job_count"), F.asc_nulls_last("campaign_code")]
    top = counts.orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", "campaign_code", "job_count")


# Headline metrics shown on the dashboard, in display order.
DASHBOARD_METRICS = [
    "total_claims", "total_jobs", "total_labor_codes", "avg_campaigns_per_claim",
    "overall_skip_rate", "overall_optional_skip_rate", "total_cost", "avg_cost_per_claim",
]
# Dashboard panel of each 20-bin claim histogram.
DASHBOARD_HISTOGRAMS = {"skip_rate_20": "skip_rate_hist", "total_cost": "cost_hist", "labor_codes": "complexity_hist"}


def executive_summary(summary: DataFrame, histograms: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Dashboard feed in long form: (panel, item, value) rows."""
    metrics = summary.select(F.explode(F.array(*[
        F.struct(F.lit("metrics").alias("panel"), F.lit(m).alias("item"), F.col(m).cast("double").alias("value"))
        for m in DASHBOARD_METRICS
    ])).alias("r")).select("r.*")
    panel = F.create_map(*[x for k, v in DASHBOARD_HISTOGRAMS.items() for x in (F.lit(k), F.lit(v))])
    hist = histograms.where(F.col("chart").isin(list(DASHBOARD_HISTOGRAMS))).select(
        panel[F.col("chart")].alias("panel"),
        F.col("bin").cast("string").alias("item"),
        F.col("count").cast("double").alias("value"),
    )
    top = campaigns.select(F.lit("top_campaigns").alias("panel"), F.col("campaign_code").alias("item"),
                           F.col("job_count").cast("double").alias("value"))
    return metrics.unionByName(hist).unionByName(top)
