"""Models of single dealers against their conditions worked out with numpy, on made-up claims."""

import datetime as dt

import numpy as np
import pytest

from skiplens.ml import dealers as DL
from skiplens.operators.hierarchy import build_claim_tables
from skiplens.operators.normalize import normalize_lines
from skiplens.schema import LINE_SCHEMA
from skiplens.session import new_run_folder
from tests.test_model_runs import SMALL


def made_up_claims(spark):
    """Dealer a skips on high mileage, the null dealer on low; b always skips and c has later visits only."""
    rng, rows = np.random.default_rng(3), []
    for i in range(240):
        dealer = ["a", "a", None, "b"][i % 4] if i < 236 else "c"
        later = i % 5 == 0 or dealer == "c"
        miles = float(rng.integers(0, 100))
        skips = True if dealer == "b" else (miles > 50) == (dealer is not None) if rng.random() < 0.9 else i % 3 == 0
        rows.append((i, f"C{i}", f"v{i}", dt.datetime(2024, 8 if later else 2, 1), dealer, "Acme", "Van", 2015 + i % 7, miles, "j", "R7", "0042", "work",
                     not skips, True, 1.0, 10.0, 1.0, dt.datetime(2025, 1, 1)))
    return build_claim_tables(normalize_lines(spark.createDataFrame(rows, LINE_SCHEMA)))


def brute_auc(rows):
    pairs = [(p > n) + (p == n) / 2 for y, p in rows if y for z, n in rows if not z]
    return sum(pairs) / len(pairs) if pairs else None


def test_each_dealer_gets_the_best_weights_for_its_own_claims(spark):
    tables, folder = made_up_claims(spark), new_run_folder(spark, "dealers")
    result = {r.dealer_id: r for r in DL.train_dealer_models(tables, folder).collect()}
    assert {d: (r.n_train, r.n_test) for d, r in result.items()} == {"a": (94, 24), None: (47, 12), "b": (47, 12), "c": (0, 4)}
    assert result["a"].own_auc > 0.8 and result[None].own_auc > 0.7 and result[None].own_auc > result[None].shared_auc
    assert result["b"].own_auc is None and result["b"].shared_auc is None and result["c"].own_auc is None

    codes = spark.read.parquet(f"{folder}/dictionaries")
    claims = DL.D.claim_training_set(tables, codes, keep=("claim_date",)).toPandas()
    models = spark.read.parquet(f"{folder}/dealer_models").collect()
    assert len(models) == 2
    for m in models:
        own = claims[claims[DL.DEALER] == m[DL.DEALER]]
        x = np.c_[own[list(DL.OWN_LEVEL.features)].to_numpy(float) - m.means, np.ones(len(own))]
        score, weights, past = 1 / (1 + np.exp(-x @ m.weights)), np.array(m.weights), (own.claim_date <= DL.TRAIN_END).to_numpy()
        # At the least penalised loss its slope is zero; there is only one such place.
        slope = x[past].T @ (score - own.label)[past] + np.append(weights[:-1], 0)
        assert np.abs(slope).max() < 1e-3
        dealer = None if m[DL.DEALER] == -1 else "a"
        assert result[dealer].own_auc == pytest.approx(brute_auc(list(zip(own.label[~past], score[~past]))))


def test_other_kinds_are_fitted_one_dealer_after_the_other(spark):
    folder = new_run_folder(spark, "dealers")
    result = {r.dealer_id: r.own_auc for r in DL.train_dealer_models(made_up_claims(spark), folder, "random_forest", settings=SMALL).collect()}
    assert result["a"] > 0.7 and result[None] is not None and result["b"] is None
    assert DL.MD.load_model(f"{folder}/dealer_models/-1").stages


def test_past_claims_with_one_label_are_refused(spark):
    with pytest.raises(ValueError, match="single class"):
        DL.train_dealer_models(made_up_claims(spark), new_run_folder(spark, "dealers"), train_end=dt.datetime(2020, 1, 1))
