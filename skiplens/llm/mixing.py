"""Mix sources to target weights, repeating documents as little as possible.

A document may belong to several sources.  Documents with the same memberships
are interchangeable, so the plan is made on their total sizes: a minimum-cost
flow sends words from each set of memberships to the quotas of its sources.
Every further use of the same words costs more than the one before, so nothing
is repeated while fresh text can fill a quota.  The documents of each set then
supply the planned words in a seeded order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiplens.llm.tasks import written
from skiplens.operators.ranking import positions

#: Cost of using a text for the first, second and third time; a text is used no more often than this.
USE_COSTS = (0, 1, 3)


def share_targets(sizes: dict, weights: dict, total: int, most: int = len(USE_COSTS)) -> dict:
    """Share ``total`` among sources by weight, none above ``most`` times its size.

    What a source cannot take is shared among the others by weight, until none
    is above its limit.
    """
    targets, left, open_ = {}, float(total), set(sizes)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] > most * sizes[s] * weight}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


class FlowNetwork:
    """Minimum-cost flow from node "start" to node "end" along cheapest paths."""

    def __init__(self):
        self.ends, self.room, self.cost, self.out = [], [], [], {"start": [], "end": []}

    def add(self, a, b, capacity: int, cost: int = 0) -> int:
        """An arc and its reverse; returns the number of the arc."""
        for node, other, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            self.out.setdefault(node, []).append(len(self.ends))
            self.ends.append(other)
            self.room.append(room)
            self.cost.append(price)
        return len(self.ends) - 2

    def flow(self, arc: int) -> int:
        return self.room[arc + 1]

    def _cheapest_path(self) -> list[int] | None:
        costs, via, queue, queued = {"start": 0}, {}, deque(["start"]), {"start"}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for arc in self.out[node]:
                other, cost = self.ends[arc], costs[node] + self.cost[arc]
                if self.room[arc] and cost < costs.get(other, cost + 1):
                    costs[other], via[other] = cost, arc
                    if other not in queued:
                        queue.append(other)
                        queued.add(other)
        if "end" not in costs:
            return None
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = self.ends[via[node] ^ 1]
        return path

    def solve(self) -> None:
        while path := self._cheapest_path():
            amount = min(self.room[arc] for arc in path)
            for arc in path:
                self.room[arc] -= amount
                self.room[arc ^ 1] += amount


def route(supplies: dict[tuple, int], quotas: dict) -> dict[tuple, dict]:
    """Words that each set of memberships sends to each of its sources.

    ``supplies`` holds the size of all documents of a set, ``quotas`` the words
    that each source should get.
    """
    network, arcs = FlowNetwork(), {}
    for i, (members, size) in enumerate(supplies.items()):
        for cost in USE_COSTS:
            network.add("start", ("set", i), size, cost)
        arcs[members] = {s: network.add(("set", i), ("source", s), len(USE_COSTS) * size) for s in members}
    for source, quota in quotas.items():
        if ("source", source) in network.out:
            network.add(("source", source), "end", quota)
    network.solve()
    return {members: {s: network.flow(arc) for s, arc in by_source.items()} for members, by_source in arcs.items()}


def _set_name(sources: Column) -> Column:
    """A text that names a set of sources, whatever their order and number; null is a source too."""
    return F.to_json(F.sort_array(F.array_distinct(sources)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """How much of each document (doc_id, size, sources) a mix of all sources takes.

    ``weights`` belong to the sources in order of their names, null last, and
    repeat.  The sources share the size of all documents.  Adds to ``docs``:

    * ``taken``: how much of the document the mix takes, repeats counted: whole
      passes, then its beginning.  One document of a set is used in part, so
      quotas are met exactly where memberships allow;
    * ``quotas``: per source of the document, ``source``, its ``size`` and its
      ``target``.

    Documents without a source (null or empty ``sources``), size or words give
    nothing.  The choice depends on the seed, doc_id and size only.  The driver
    holds one number per distinct set of memberships.
    """
    known = docs.withColumn("_set", F.when(F.size("sources") > 0, _set_name(F.col("sources"))))
    known = known.withColumn("_size", F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("bigint"))
    totals = {}
    for row in known.where("_set is not null").groupBy("_set").agg(F.first("sources").alias("sources"), F.sum("_size").alias("size")).orderBy("_set").collect():
        totals[row["_set"]] = tuple(dict.fromkeys(row["sources"])), row["size"]
    sizes: dict = {}
    for members, size in totals.values():
        for source in members:
            sizes[source] = sizes.get(source, 0) + size
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, sum(size for _, size in totals.values()))
    routed = route({members: size for members, size in totals.values()}, {s: round(t) for s, t in targets.items()})

    plan = [(name, *(divmod(sum(routed[members].values()), size) if size else (0, 0)), [(s, sizes[s], targets[s]) for s in members])
            for name, (members, size) in totals.items()]
    planned = docs.sparkSession.createDataFrame(
        plan, "_set string, _passes bigint, _rest bigint, quotas array<struct<source:string,size:bigint,target:double>>")
    # The driver holds the plan already, so every task can.
    placed = written(known.join(F.broadcast(planned), "_set", "left"), "mixed-documents")
    # Only sets of which a part is used once more need an order.
    partly = F.coalesce(F.col("_rest") > 0, F.lit(False))
    order = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("_size")]
    before = positions(placed.where(partly), ["_set"], order, weight="_size", out="_before")
    extra = F.least("_size", F.greatest(F.col("_rest") - F.col("_before"), F.lit(0)))
    mixed = before.withColumn("_extra", extra).drop("_before").unionByName(placed.where(~partly).withColumn("_extra", F.lit(0).cast("bigint")))
    return mixed.withColumn("taken", F.coalesce(F.col("_passes") * F.col("_size") + F.col("_extra"), F.lit(0))).select(
        *docs.columns, "taken", "quotas")


def run_mix_documents(spark, sf_dir: str) -> DataFrame:
    """Mix the stored documents by their sources; a document's size is its number of words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"), F.array("source").alias("sources"))
    own = F.col("quotas")[0]
    return mix_sources(docs).select("doc_id", "size", own["size"].alias("source_size"), own["target"].alias("target"), "taken")
