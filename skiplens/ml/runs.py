"""Runnable model jobs over the stored flat line table in ``data_dir``.

Every run that fits a model saves it, with the dictionaries it was trained
with, below a fresh run folder; scoring runs load what was saved and fail
clearly when nothing was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens.ml import datasets as D
from skiplens.ml import metrics as M
from skiplens.ml import models as MD
from skiplens.operators.hierarchy import ClaimTables
from skiplens.plans.flat import flat_tables, write_and_read
from skiplens.session import new_run_folder
from skiplens.sources.tables import read_requests, table_path

_SET_BUILDERS = {"claim": D.claim_training_set, "job": D.job_training_set, "line": D.line_training_set}


def training_set(tables: ClaimTables, dictionaries: DataFrame, level: str) -> DataFrame:
    return _SET_BUILDERS[level](tables, dictionaries)


def stored_tables(spark: SparkSession, data_dir: str) -> ClaimTables:
    """What models are trained on, rolled up once from the stored lines."""
    return D.model_tables(flat_tables(spark, data_dir))


def _sets(spark: SparkSession, data_dir: str):
    tables = stored_tables(spark, data_dir)
    return tables, D.encode_categories(tables)


def run_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the shared dictionaries; return them."""
    tables, dictionaries = _sets(spark, data_dir)
    return write_and_read(dictionaries, f"{new_run_folder(spark, 'encode_categories')}/dictionaries")


def run_claim_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(*_sets(spark, data_dir), "claim")


def run_job_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(*_sets(spark, data_dir), "job")


def run_line_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(*_sets(spark, data_dir), "line")


def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = training_set(*_sets(spark, data_dir), "claim")
    return D.stratified_split(claims, ["claim_id"], 0.2, 42).select("claim_id", "label", "split")


def run_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.label_balance(flat_tables(spark, data_dir).jobs)


def _standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.standin_scores(D.labels_with_job_size(flat_tables(spark, data_dir)))


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(_standin(spark, data_dir))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_standin(spark, data_dir))


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(_standin(spark, data_dir))


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_standin(spark, data_dir))


# Learner settings by model kind that replace the defaults, such as {"random_forest": {"numTrees": 20}}.
Settings = dict[str, dict]


def train_on(tables: ClaimTables, level: str, folder: str, kind: str = "random_forest",
             settings: Settings | None = None) -> MD.TrainedLevel:
    """Train one level on claim tables and save model, dictionaries and result below ``folder``."""
    dictionaries = write_and_read(D.encode_categories(tables), f"{folder}/{level}_dictionaries")
    trained = MD.train_level(training_set(tables, dictionaries, level), D.LEVELS[level], kind,
                             overrides=(settings or {}).get(kind), save_to=f"{folder}/{level}_{kind}")
    trained.result = write_and_read(trained.result, f"{folder}/{level}_{kind}_result")
    return trained


def _train_stored(spark: SparkSession, data_dir: str, level: str, settings: Settings | None) -> DataFrame:
    """Train one level on the stored lines, save it in a fresh run folder and return its result."""
    return train_on(stored_tables(spark, data_dir), level, new_run_folder(spark, f"train_{level}_model"), settings=settings).result


def run_train_claim_model(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _train_stored(spark, data_dir, "claim", settings)


def run_train_job_model(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _train_stored(spark, data_dir, "job", settings)


def run_train_line_model(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _train_stored(spark, data_dir, "line", settings)


def run_compare_claim_models(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The three model kinds on the identical claim-level train and test rows."""
    claims = training_set(*_sets(spark, data_dir), "claim")
    split = MD.spread(D.stratified_split(claims, ["claim_id"], 0.2, 42), D.CLAIM_LEVEL).checkpoint(eager=True)
    results = None
    for kind in MD.MODEL_KINDS:
        row = MD.train_level(claims, D.CLAIM_LEVEL, kind, split=split,
                             overrides=(settings or {}).get(kind)).result.checkpoint(eager=True)
        results = row if results is None else results.unionByName(row)
    return results.select("model", *[c for c in MD.RESULT_COLUMNS if c != "model"])


def run_feature_importance(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return MD.feature_importance(train_forests(flat_tables(spark, data_dir), new_run_folder(spark, "forests"), settings))


def run_top_features(spark: SparkSession, data_dir: str, n: int = 15, settings: Settings | None = None) -> DataFrame:
    return run_feature_importance(spark, data_dir, settings).where(F.col("rank") <= n)


def score_level(tables: ClaimTables, level: str, model_path: str, dictionaries_path: str, out: str,
                only_claims: DataFrame | None = None) -> DataFrame:
    """Score rows of a level's training table with a saved model and its saved dictionaries.

    ``only_claims`` (a table of claim ids) restricts scoring to those claims.
    """
    model = MD.load_model(model_path)
    rows = training_set(tables, tables.claims.sparkSession.read.parquet(dictionaries_path), level)
    if only_claims is not None:
        rows = rows.join(only_claims, "claim_id", "left_semi")
    return MD.score(model, rows, D.LEVELS[level], out=out)


def _train_then_score(spark: SparkSession, data_dir: str, level: str, out: str, columns: list[str],
                      settings: Settings | None) -> DataFrame:
    tables, folder = stored_tables(spark, data_dir), new_run_folder(spark, f"score_{level}s")
    train_on(tables, level, folder, settings=settings)
    scores = score_level(tables, level, f"{folder}/{level}_random_forest",
                         f"{folder}/{level}_dictionaries", out).select(*columns)
    return write_and_read(scores, f"{folder}/{level}_scores")


def run_score_claims(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _train_then_score(spark, data_dir, "claim", "skip_risk", ["claim_id", "label", "skip_risk"], settings)


def run_score_jobs(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _train_then_score(spark, data_dir, "job", "skip_risk", ["claim_id", "job_id", "label", "skip_risk"], settings)


def run_score_lines(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _train_then_score(spark, data_dir, "line", "perform_probability",
                             ["line_seq", "claim_id", "job_id", "label", "perform_probability"], settings)


def run_cross_validate(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    tables, dictionaries = _sets(spark, data_dir)
    out = None
    for level in ("claim", "job", "line"):
        rows = MD.cross_validate(training_set(tables, dictionaries, level), D.LEVELS[level],
                                 overrides=(settings or {}).get("random_forest")).checkpoint(eager=True)
        out = rows if out is None else out.unionByName(rows)
    return out


# Model kind of each level in the three-level ensemble.
ENSEMBLE_KINDS = {"claim": "random_forest", "job": "gradient_boosting", "line": "logistic"}


def train_ensemble(tables: ClaimTables, folder: str, levels=("claim", "job", "line"), settings: Settings | None = None):
    """Fit each level's model kind with its own dictionaries and save all of them below ``folder``."""
    return {level: train_on(tables, level, folder, ENSEMBLE_KINDS[level], settings) for level in levels}


def run_train_ensemble(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    trained = train_ensemble(stored_tables(spark, data_dir), new_run_folder(spark, "train_ensemble"), settings=settings)
    out = None
    for level in ("claim", "job", "line"):
        out = trained[level].result if out is None else out.unionByName(trained[level].result)
    return out


def run_score_hierarchy(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Score the stored requests with the ensemble's claim and job models; report unknown claims.

    The models train on every claim and job; only the requested claims and
    their jobs are scored.
    """
    tables, folder = stored_tables(spark, data_dir), new_run_folder(spark, "score_hierarchy")
    train_ensemble(tables, folder, levels=("claim", "job"), settings=settings)
    requests = read_requests(spark, table_path(data_dir, "claim_requests"))
    asked = requests.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    claim_scores = score_level(tables, "claim", f"{folder}/claim_random_forest",
                               f"{folder}/claim_dictionaries", "skip_risk", only_claims=asked)
    job_scores = score_level(tables, "job", f"{folder}/job_gradient_boosting",
                             f"{folder}/job_dictionaries", "skip_risk", only_claims=asked)
    claim_scores = write_and_read(claim_scores, f"{folder}/claim_scores")
    job_scores = write_and_read(job_scores, f"{folder}/job_scores")
    MD.unknown_claim_requests(requests, claim_scores).write.parquet(f"{folder}/unknown_requests")
    return write_and_read(MD.hierarchy_scores(requests, claim_scores, job_scores), f"{folder}/hierarchy_scores")


def run_full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete run over the stored flat lines, written to a fresh run folder."""
    return full_analysis(spark, table_path(data_dir, "claim_lines"), new_run_folder(spark, "full_analysis"))


def full_analysis(spark: SparkSession, lines_path: str, out_dir: str, models: bool = True, charts: bool = True,
                  settings: Settings | None = None) -> DataFrame:
    """Analysis-only outputs and, unless switched off, chart tables and three forests with importances.

    Everything is written below ``out_dir``.  Returns one row per written
    output folder with its row count.
    """
    from skiplens.plans.analysis import quick_analysis

    quick_analysis(spark, lines_path, out_dir)
    outputs = ["validation_report", "validation_summary", "derived_lines", "jobs", "claims", "skip_patterns",
               "dealer_patterns", "campaign_combinations", "claim_features", "summary_statistics", "key_findings"]
    if charts:
        outputs += [f"charts/{name}" for name in write_charts(spark, out_dir)]
    if models:
        outputs += _write_models(written_tables(spark, out_dir), out_dir, settings)
    return count_rows(spark, {name: f"{out_dir}/{name}" for name in outputs}, "output")


def count_rows(spark: SparkSession, tables: dict[str, str], name_column: str) -> DataFrame:
    """One row per written table, given as name and path, with its number of rows."""
    listing = None
    for name, path in tables.items():
        row = spark.read.parquet(path).agg(F.lit(name).alias(name_column), F.count(F.lit(1)).alias("row_count"))
        listing = row if listing is None else listing.unionByName(row)
    return listing


def written_tables(spark: SparkSession, out_dir: str) -> ClaimTables:
    """The lines, jobs and claims that an analysis run wrote below ``out_dir``."""
    return ClaimTables(*[spark.read.parquet(f"{out_dir}/{name}") for name in ("derived_lines", "jobs", "claim_features")])


def write_charts(spark: SparkSession, out_dir: str, top: int = 10, names: Sequence[str] | None = None) -> list[str]:
    """Write chart tables (all, or those in ``names``) from the written analysis tables below ``charts``; return their names."""
    from skiplens.operators import patterns as P
    from skiplens.operators import reports as R

    claims = spark.read.parquet(f"{out_dir}/claim_features")
    jobs = spark.read.parquet(f"{out_dir}/jobs")
    skip = spark.read.parquet(f"{out_dir}/skip_patterns")
    dealers = spark.read.parquet(f"{out_dir}/dealer_patterns")
    charts = {
        "campaign_stats": R.campaign_stats(jobs),
        "monthly_trends": R.monthly_trends(claims),
        "claim_histograms": R.claim_histograms(claims),
        "skip_rate_box": R.skip_rate_box(claims),
        "job_skip_vs_cost": R.job_skip_vs_cost(jobs),
        "top_skipped_codes": R.top_skipped_codes(skip, top),
        "top_dealers": R.top_dealers(dealers, top),
        "top_combinations": R.top_combinations(spark.read.parquet(f"{out_dir}/campaign_combinations"), 10),
        "top_campaigns": R.top_campaigns(jobs, 10),
        "executive_summary": R.executive_summary(
            spark.read.parquet(f"{out_dir}/summary_statistics"), R.claim_histograms(claims), R.top_campaigns(jobs)),
        "pattern_overview": P.pattern_overview(skip, dealers),
    }
    chosen = list(charts if names is None else names)
    for name in chosen:
        charts[name].write.parquet(f"{out_dir}/charts/{name}")
    return chosen


def train_forests(tables: ClaimTables, folder: str, settings: Settings | None = None) -> list[MD.TrainedLevel]:
    """Train and save a forest per level on the same tables."""
    tables = D.model_tables(tables)
    return [train_on(tables, level, folder, settings=settings) for level in D.LEVELS]


def _write_models(tables: ClaimTables, out_dir: str, settings: Settings | None) -> list[str]:
    """Train a forest per level; return the names of the result folders."""
    forests = train_forests(tables, f"{out_dir}/models", settings)
    results = None
    for t in forests:
        results = t.result if results is None else results.unionByName(t.result)
    results.write.parquet(f"{out_dir}/model_results")
    importance = MD.feature_importance(forests)
    importance.write.parquet(f"{out_dir}/feature_importance")
    importance.where(F.col("rank") <= 10).write.parquet(f"{out_dir}/top_features")
    return ["model_results", "feature_importance", "top_features"]
