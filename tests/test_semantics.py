"""Hand-computed cases and properties of the claim rules, on small made-up tables."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skiplens.ml import datasets as D
from skiplens.ml.models import spread, training_partitions
from skiplens.operators import nested as N
from skiplens.operators import patterns as P
from skiplens.operators import reports as R
from skiplens.operators.hierarchy import build_claim_tables
from skiplens.operators.normalize import normalize_lines
from skiplens.schema import LINE_SCHEMA, CLAIM_DOC_SCHEMA

DAY = dt.datetime(2023, 9, 4)


# Made-up labor lines for the tests: one helper builds a full flat row from the few fields a case varies.
def line(seq, claim="C1", job="J1", campaign="R1200", code="0007300", performed=True, optional=True,
         hours=1.5, labor=64.0, parts=16.0, dealer="D1", date=DAY, description=None, vehicle="V1"):
    def num(x):
        return None if x is None else float(x)

    return (seq, claim, vehicle, date, dealer, "Make", "Model", 2017, 8200.0, job, campaign, code,
            description if description is not None else f"op {code}", performed, optional, num(hours), num(labor),
            num(parts), date)


def tables_of(spark, rows):
    return build_claim_tables(normalize_lines(spark.createDataFrame(rows, LINE_SCHEMA)))


def test_first_line_wins_and_repeats_count(spark):
    rows = [line(5, dealer="D2"), line(2, dealer="D1"), line(2, dealer="D1"),  # exact repeat of seq 2
            line(9, claim="C2", job="J1", dealer="D3")]
    t = tables_of(spark, rows)
    claims = {r.claim_id: r for r in t.claims.collect()}
    assert claims["C1"].dealer_id == "D1" and claims["C1"].total_labor_codes == 3
    jobs = t.job_rollup().collect()
    assert sorted((r.claim_id, r.job_id) for r in jobs) == [("C1", "J1"), ("C2", "J1")]


def test_two_jobs_of_one_campaign(spark):
    t = tables_of(spark, [line(1, job="J1", campaign="X"), line(2, job="J2", campaign="X")])
    c = t.claims.collect()[0]
    assert (c.campaign_count, c.unique_campaigns, c.has_multiple_campaigns) == (2, 1, True)
    assert [r.campaign_combination for r in P.campaign_combinations(t.claims).collect()] == ["X"]


@pytest.mark.parametrize("performed,total,rate", [(1, 16, 0.062), (203, 400, 0.507)])
def test_performance_rate_rounds_half_to_even(spark, performed, total, rate):
    rows = [line(i, claim=f"C{i}", performed=i < performed) for i in range(total)]
    r = P.skip_patterns(tables_of(spark, rows)).collect()[0]
    assert r.performance_rate == rate and r.skip_rate == 1 - rate


def test_three_ways_of_averaging_the_optional_rate(spark):
    # One dealer and month; claims skipping 1 of 1, 0 of 3 and 0 of 0 optional lines.
    rows = [line(1, claim="A", performed=False),
            line(2, claim="B"), line(3, claim="B"), line(4, claim="B"),
            line(5, claim="C", optional=False)]
    t = tables_of(spark, rows)
    assert P.dealer_patterns(t.claims).first().optional_skip_rate == 0.25
    assert P.summary_statistics(t.claims, t.jobs).first().overall_optional_skip_rate == 0.5
    assert R.monthly_trends(t.claims).first().avg_optional_skip_rate == pytest.approx(1 / 3)


def test_skip_rate_bins(spark):
    values = spark.createDataFrame([(0.0,), (0.3,), (1.0,)], "x double")
    bins = {r["count"] and r.bin for r in R.histogram(values, "h", "x", 20).collect() if r["count"]}
    assert bins == {0, 5, 19}
    const = R.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "h", "x", 4).collect()
    assert const[0].lower == 1.5 and sum(r["count"] for r in const) == 2


def test_dictionary_codes_and_unseen_values(spark):
    d = spark.createDataFrame([("dealer_id", "b"), ("dealer_id", "a")], "column_name string, value string")
    from skiplens.operators.ranking import dense_codes

    codes = dense_codes(d, "column_name", "value")
    probe = spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "dealer_id string")
    got = [r.dealer_id_encoded for r in D.apply_codes(probe, codes, {"dealer_id": "dealer_id_encoded"})
           .orderBy(F.col("dealer_id").asc_nulls_last()).collect()]
    assert got == [0, 1, -1, -1]


def test_ten_lines_and_threshold(spark):
    rows = [line(i, performed=i >= 3) for i in range(10)]
    t = tables_of(spark, rows)
    c = t.claims.first()
    assert c.high_complexity is False and c.optional_skip_rate == pytest.approx(0.3)
    codes = D.encode_categories(t)
    assert D.claim_training_set(t, codes).first().label == 0


def test_risk_bands(spark):
    from skiplens.functions.rates import risk_band

    got = [r[0] for r in spark.createDataFrame([(0.3,), (0.7,), (0.71,)], "r double")
           .select(risk_band("r")).collect()]
    assert got == ["Low risk", "Moderate risk", "High risk"]


def test_nested_empty_documents_and_missing_totals(spark):
    # Made-up documents: one without jobs, one with a job without lines, one with costed lines but no totals.
    docs = spark.createDataFrame([
        ("N1", "V1", "2024-01-02", "D1", None, None, None, None, []),
        ("N2", "V2", "2024-01-03T10:00:00", "D1", None, None, None, None,
         [("J1", "X", 1.0, 10.0, 5.0, [])]),
        ("N3", "V3", "bad date", "D1", None, None, None, None,
         [("J1", "X", None, None, None, [("L1", None, None, None, 2.0, 100.0, 50.0)])]),
    ], CLAIM_DOC_SCHEMA)
    claims = {r.claim_id: r for r in N.nested_claims_wide(docs).collect()}
    assert claims["N1"].campaign_count == 0 and claims["N1"].total_cost == 0.0
    assert claims["N1"].max_job_cost is None and claims["N1"].avg_labor_codes_per_job is None
    assert claims["N2"].total_cost == 15.0 and claims["N2"].total_labor_codes == 0
    assert claims["N3"].total_cost == 0.0 and claims["N3"].claim_date is None
    assert claims["N2"].claim_date == dt.datetime(2024, 1, 3, 10)
    lines = N.nested_lines(docs).collect()
    assert len(lines) == 1 and lines[0].labor_description == "" and lines[0].performed is False
    assert lines[0].is_optional is True


line_rows = st.lists(
    st.tuples(
        st.sampled_from(["C1", "C2", "C3", None]), st.sampled_from(["J1", "J2", None]),
        st.sampled_from(["A", "B", None]), st.booleans() | st.none(), st.booleans() | st.none(),
        st.floats(0, 500, allow_nan=False).map(lambda x: round(x, 2)) | st.none(),
        st.sampled_from(["D1", "d1", "D1 ", None]),
    ),
    min_size=1, max_size=25,
)


def _table(spark, rows):
    return spark.createDataFrame([
        line(i, claim=c, job=j, campaign=camp, performed=p, optional=o, labor=x, parts=x, dealer=dl)
        for i, (c, j, camp, p, o, x, dl) in enumerate(rows)], LINE_SCHEMA)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=line_rows)
def test_levels_agree_and_do_not_depend_on_partitioning(spark, rows):
    raw = _table(spark, rows)
    one = build_claim_tables(normalize_lines(raw.repartition(1)))
    many = build_claim_tables(normalize_lines(raw.repartition(5)))
    for j in one.job_rollup().collect():
        assert j.performed_count + j.skipped_count == j.labor_code_count
    totals = one.claims.agg(F.sum("total_labor_codes"), F.sum("total_cost"), F.sum("optional_skipped")).first()
    jtot = one.jobs.agg(F.sum("labor_code_count"), F.sum("total_cost"), F.sum("optional_skipped_count")).first()
    assert totals[0] == jtot[0] == len(rows)
    assert totals[1] == pytest.approx(jtot[1]) and totals[2] == jtot[2]
    key = ["claim_id"]
    assert sorted(map(tuple, one.claim_features().orderBy(*key).collect()), key=repr) == \
        sorted(map(tuple, many.claim_features().orderBy(*key).collect()), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=line_rows)
def test_flat_nested_flat_round_trip(spark, rows):
    lines = normalize_lines(_table(spark, rows))
    docs = N.nest_claims(lines)
    back = N.nested_lines(docs).select("claim_id", "job_id", "labor_code", "performed", "is_optional",
                                       "labor_cost", "parts_cost")
    flat = lines.select(
        "claim_id", "job_id", "labor_code", "performed", "is_optional", "labor_cost", "parts_cost")
    assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0
    flat_claims = build_claim_tables(lines).claim_rollup().where(F.col("claim_id").isNotNull())
    nested_claims = N.nested_claims(docs.where(F.col("claim_id").isNotNull()))
    cols = ["claim_id", "campaign_count", "total_labor_codes", "total_performed", "optional_skipped"]
    assert flat_claims.select(*cols).exceptAll(nested_claims.select(*cols)).count() == 0


def test_empty_input_gives_typed_empty_results(spark):
    t = tables_of(spark, [])
    assert t.claim_features().count() == 0 and t.job_rollup().count() == 0
    summary = P.summary_statistics(t.claims, t.jobs).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (s.total_claims, s.total_jobs, s.total_labor_codes, s.total_cost) == (0, 0, 0, 0.0)
    assert s.avg_cost_per_claim is None and s.overall_optional_skip_rate is None
    assert (s.unique_vehicles, s.unique_dealers, s.unique_campaigns) == (0, 0, 0)
    skip, dealers = P.skip_patterns(t), P.dealer_patterns(t.claims)
    assert skip.count() == 0 and dealers.count() == 0
    findings = P.key_findings(P.summary_statistics(t.claims, t.jobs), skip, dealers).collect()
    assert len(findings) == 1 and findings[0].top_dealer_id is None and findings[0].top_skipped_rate is None
    overview = {r.report: r for r in P.pattern_overview(skip, dealers).collect()}
    assert overview["skip_patterns"].row_count == 0 and overview["dealer_patterns"].mean_rate is None
    assert R.claim_histograms(t.claims).count() == 0
    box = R.skip_rate_box(t.claims).collect()[0]
    assert box.n == 0 and box.mean is None and box.outlier_count is None
    assert R.monthly_trends(t.claims).count() == 0 and R.top_campaigns(t.jobs).count() == 0


def test_training_rows_are_laid_out_alike_from_any_partitions(spark):
    rows = spark.range(300).select(F.concat(F.lit("C"), "id").alias("claim_id"), F.col("id").alias("x"))
    layouts = [spread(rows.repartition(n), D.CLAIM_LEVEL).withColumn("part", F.spark_partition_id()).collect() for n in (2, 9)]
    assert layouts[0] == layouts[1]


def test_more_training_rows_get_more_partitions():
    assert [training_partitions(n) for n in (0, 155_000, 1_550_000, 93_000_000)] == [16, 16, 32, 248]
