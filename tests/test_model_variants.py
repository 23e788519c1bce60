"""Forecasts, other targets, whole runs on an export, and how often models and analysis read the lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skiplens.ml import export_run as E
from skiplens.ml import runs as R
from skiplens.operators.hierarchy import build_claim_tables
from skiplens.operators.normalize import normalize_lines
from skiplens.plans.analysis import analyze_lines
from skiplens.plans.flat import flat_lines, flat_tables
from skiplens.schema import LINE_SCHEMA
from skiplens.session import new_run_folder
from skiplens.sources.tables import read_lines, table_path
from tests.test_model_runs import SMALL


# Made-up claims: vans get the optional work and buses do not.
def claims(spark, days, turned=False):
    rows = []
    for i, day in enumerate(days):
        van = i % 2 == 0
        rows.append((i, f"C{i}", f"v{i}", day, f"d{i % 3}", "Acme", "Van" if van else "Bus", 2019, 5.0, "a", "R7", "0042", "work",
                     van != turned, True, 1.0, 10.0, 1.0, dt.datetime(2025, 1, 1)))
    return build_claim_tables(normalize_lines(spark.createDataFrame(rows, LINE_SCHEMA)))


def test_an_export_is_analysed_with_and_without_models(spark, small_dir):
    full = {r.table_name: r.row_count for r in E.run_analyze_export(spark, small_dir, SMALL).collect()}
    assert len(full) == 22 and full["train_job_model"] == 1 and full["feature_importance"] == 32
    assert full["load_repair_export"] == full["derived_features"] == spark.read.parquet(table_path(small_dir, "repair_export")).count()
    out = new_run_folder(spark, "export")
    reports = E.analyze_export(spark, table_path(small_dir, "repair_export"), out, train_models=False, create_charts=False).collect()
    assert {r.table_name: r.row_count for r in reports} == {name: full[name] for name in E.REPORTS}


def test_null_words_and_date_format_of_an_export(spark, small_dir):
    # Made-up spelling of the dates and of missing flags.
    raw = spark.read.parquet(table_path(small_dir, "repair_export")).limit(50)
    source, out = new_run_folder(spark, "source"), new_run_folder(spark, "export")
    raw.withColumns({"ro_date": F.lit("28/02/2024"), "done": F.lit("No"), "hours": F.lit("1")}).write.parquet(source)
    E.analyze_export(spark, source, out, ["no "], "dd/MM/yyyy", train_models=False, create_charts=False)
    lines = spark.read.parquet(f"{out}/lines").select("claim_date", "performed", "labor_hours").distinct().collect()
    assert [tuple(r) for r in lines] == [(dt.datetime(2024, 2, 28), True, 1.0)]


def counted(lines, reads):
    """The same lines; every row that is read adds one to ``reads``."""
    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return lines.mapInArrow(count, lines.schema)


def test_models_read_the_lines_twice(spark, small_dir):
    lines, reads = flat_lines(spark, small_dir), spark.sparkContext.accumulator(0)
    forests = R.train_forests(build_claim_tables(counted(lines, reads)), new_run_folder(spark, "forests"), SMALL)
    assert len(forests) == 3 and reads.value <= 2 * lines.count()


def test_the_analysis_reads_the_stored_lines_three_times(spark, small_dir):
    lines, reads = read_lines(spark, table_path(small_dir, "claim_lines")), spark.sparkContext.accumulator(0)
    analyze_lines(counted(lines, reads), new_run_folder(spark, "analysis"))
    assert reads.value <= 3 * lines.count()


def test_cross_validation_and_the_ensemble_cover_all_levels(spark, small_dir):
    folds = R.run_cross_validate(spark, small_dir, SMALL).collect()
    assert sorted((r.level, r.fold) for r in folds) == [(level, k) for level in ("claim", "job", "line") for k in range(5)]
    assert all(0 <= r.fold_auc <= 1 for r in folds)
    trained = R.run_train_ensemble(spark, small_dir, SMALL).collect()
    assert [(r.level, r.model) for r in trained] == list(R.ENSEMBLE_KINDS.items())
