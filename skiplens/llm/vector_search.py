"""Approximate nearest neighbours by a permutation index.

A few vectors serve as pivots.  Every vector is described by the order in which
the pivots come when sorted by nearness to it, and posted in the lists of its
nearest ones.  A query visits the lists of its own nearest pivots, ranks what
it finds there by how little the two orders differ (Spearman's footrule), and
computes true inner products for the best only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from skiplens.llm.tasks import add_columns, written

#: At most so many pivots, and one for so many vectors at least.
PIVOTS, VECTORS_PER_PIVOT = 128, 16
#: Lists that a vector is posted in, and lists that a query visits.
POSTED, VISITED = 8, 20
#: Share of a list, and at least so many vectors of it, that get their true inner product computed.
RERANKED, RERANKED_LEAST = 0.2, 200
#: Vectors, and queries, of one pivot that meet in one group; longer lists are split into several.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or NaN components that are not all zero."""
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(number, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Distinct vectors picked by the hash of their id, as rows of a matrix; few enough for every task to hold."""
    wanted = min(PIVOTS, -(-vectors.count() // VECTORS_PER_PIVOT))
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * PIVOTS).collect()
    distinct = dict.fromkeys(tuple(row["embedding"]) for row in picked)
    return np.array(list(distinct)[:wanted], dtype=np.float64)


def with_pivot_order(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``places`` (each pivot's place in the vector's order, a byte each) and ``nearest`` (pivots in that order)."""
    def prepare():
        def compute(batch: pa.RecordBatch) -> list:
            rows = batch.column(batch.schema.get_field_index("embedding")).flatten().to_numpy(zero_copy_only=False)
            order = np.argsort(-(rows.reshape(batch.num_rows, -1).astype(np.float64) @ pivots.T), axis=1, kind="stable")
            places = np.argsort(order, axis=1, kind="stable").astype(np.uint8)
            return [pa.array([p.tobytes() for p in places], type=pa.binary()),
                    pa.array(order[:, :VISITED].tolist(), type=pa.list_(pa.int32()))]

        return compute

    return add_columns(vectors, StructType([StructField("places", BinaryType()), StructField("nearest", ArrayType(IntegerType()))]), prepare)


def _search_block(k: int):
    """Search the queries of one group among its vectors: footrule first, then inner products."""
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asked, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        stored, queries = order[~asked[order]], order[asked[order]]
        found: list[tuple] = []
        if len(stored) and len(queries):
            vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
            places = np.frombuffer(b"".join(table["places"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1).astype(np.int16)
            names, points, spots = ids[stored], vectors[stored], places[stored]
            some = min(max(int(RERANKED * len(stored)), RERANKED_LEAST), len(stored))
            for q in queries:
                # Equal distances are ordered by id, which is the order of the stored vectors.
                distance = np.abs(spots - places[q]).sum(axis=1, dtype=np.int64) * len(stored) + np.arange(len(stored))
                near = np.argpartition(distance, some - 1)[:some]
                near = near[names[near] != ids[q]]
                scores = (points[near] * vectors[q]).sum(axis=1)
                best = np.lexsort((names[near], -scores))[:k]
                found += zip([int(ids[q])] * len(best), names[near][best].tolist(), scores[best].tolist())
        query, vector, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vector, pa.int64()), "score": pa.array(score, pa.float64())})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by largest inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the rows to search
    for.  Returns query_id, rank (from 1), vec_id and score, equal scores in
    order of vec_id.  Vectors that are null, zero, of another length than the
    pivots, or that hold null or non-finite components take no part, nor do
    rows without vec_id.  Of rows with the same vec_id the smallest vector
    counts.  The index may miss neighbours; the scores are exact.
    """
    spark = vectors.sparkSession
    usable_rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    distinct = written(usable_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    pivots = choose_pivots(distinct)
    if not len(pivots):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    placed = with_pivot_order(distinct.where(F.size("embedding") == pivots.shape[1]), pivots)
    placed = written(placed.withColumn("asks", F.coalesce(is_query, F.lit(False))), "pivot-orders")

    columns = ["vec_id", "embedding", "places"]
    posted = placed.select(*columns, F.explode(F.slice("nearest", 1, POSTED)).alias("pivot"))
    visits = placed.where("asks").select(*columns, F.explode("nearest").alias("pivot"))

    def blocks(lists: DataFrame) -> Column:
        """Blocks that each pivot's list needs: an array by pivot."""
        sizes = dict(lists.groupBy("pivot").count().collect())  # a row per pivot
        return F.array(*[F.lit(-(-sizes.get(p, 1) // BLOCK)) for p in range(len(pivots))])

    def dealt(lists: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        """Put each row into one block of its own kind and show it to every block of the other kind."""
        at = F.col("pivot") + 1
        return lists.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.element_at(own_blocks, at)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.element_at(other_blocks, at) - 1)))

    of_vectors, of_queries = blocks(posted), blocks(visits)
    met = dealt(posted, "list_block", of_vectors, "query_block", of_queries).withColumn("asks", F.lit(False)).unionByName(
        dealt(visits, "query_block", of_queries, "list_block", of_vectors).withColumn("asks", F.lit(True)))
    found = met.groupBy("pivot", "list_block", "query_block").applyInArrow(
        _search_block(k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth stored vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
