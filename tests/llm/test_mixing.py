"""Mixing sources: plans against all possible ones on small cases, and quotas met by whole tables."""

import itertools

import pytest
from pyspark.sql import functions as F

from skiplens.llm import mixing


def test_targets_stop_at_three_times_the_size():
    sizes, weights = {"a": 10, "b": 1000, "c": 2000, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5}
    # a stops at 30 and the empty source at 0; b and c share the other 2980 two to one.
    assert mixing.share_targets(sizes, weights, 3010) == pytest.approx({"a": 30, "b": 2980 * 2 / 3, "c": 2980 / 3, None: 0})
    assert mixing.share_targets({}, {}, 0) == {}


def best_plan(supplies, quotas):
    """The most words that can be placed, and the least cost of doing so, over all plans in whole words."""
    arcs = [(i, s) for i, members in enumerate(supplies) for s in members]
    best = (0, 0)
    for amounts in itertools.product(*[range(quotas[s] + 1) for _, s in arcs]):
        used, filled = [0] * len(supplies), dict.fromkeys(quotas, 0)
        for (i, s), n in zip(arcs, amounts):
            used[i] += n
            filled[s] += n
        sizes = list(supplies.values())
        if all(filled[s] <= quotas[s] for s in quotas) and all(u <= 3 * n for u, n in zip(used, sizes)):
            cost = sum(mixing.USE_COSTS[k] * min(max(u - k * n, 0), n) for u, n in zip(used, sizes) for k in range(3))
            best = max(best, (sum(used), -cost))
    return best


@pytest.mark.parametrize("supplies, quotas", [
    ({("a",): 2, ("a", "b"): 2, ("b",): 1}, {"a": 3, "b": 4}),
    ({("a", "b"): 3, ("b", "c"): 1}, {"a": 2, "b": 3, "c": 4}),
    ({("a",): 1, ("a", "b", "c"): 2}, {"a": 4, "b": 1, "c": 3}),
])
def test_plans_are_the_cheapest_of_all(supplies, quotas):
    routed = mixing.route(supplies, quotas)
    used = {members: sum(by_source.values()) for members, by_source in routed.items()}
    cost = sum(mixing.USE_COSTS[k] * min(max(used[m] - k * n, 0), n) for m, n in supplies.items() for k in range(3))
    assert (sum(used.values()), -cost) == best_plan(supplies, quotas)


def test_documents_fill_every_quota(spark):
    rows = [(i, i % 40, ["big"] if i % 3 else ["small"] if i % 2 else ["big", "small"], "mine") for i in range(600)]
    rows += [(None, 5, [None], "mine"), (7, None, [None], "mine"), (8, 5, None, "mine"), (9, 5, [], "mine"), (1, 1, ["big"], "mine"), (1, 1, ["big"], "mine")]
    docs = spark.createDataFrame(rows, "doc_id bigint, size bigint, sources array<string>, target string")
    mixed = mixing.mix_sources(docs).cache()
    assert mixed.count() == len(rows) and mixed.columns == [*docs.columns, "taken", "quotas"]
    assert mixed.where("taken > 3 * coalesce(size, 0) or taken < 0 or (sources is null or size(sources) = 0) and taken > 0").isEmpty()
    quotas = {r["source"]: r["target"] for r in mixed.select(F.explode("quotas").alias("q")).select("q.*").distinct().collect()}
    total = mixed.where("size(sources) > 0").agg(F.sum("size")).first()[0]
    assert sum(quotas.values()) == pytest.approx(total) and quotas[None] == 15
    assert abs(mixed.agg(F.sum("taken")).first()[0] - total) <= 2
    alone = mixed.where(F.size("sources") == 1).groupBy(F.col("sources")[0].alias("s")).agg(F.sum("taken").alias("t")).collect()
    assert all(r["t"] <= round(quotas[r["s"]]) for r in alone)
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "size", "taken")
    assert again.exceptAll(mixed.select("doc_id", "size", "taken")).isEmpty()
    assert mixing.mix_sources(docs.limit(0)).count() == 0
