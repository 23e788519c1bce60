"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, decides on them and
returns documents again; the last one returns the place of every piece of text
in the training sequences.  ``run`` writes what each stage returns and reads it
back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens.llm.near_duplicates import keep_first, near_duplicates
from skiplens.llm.packing import default_vocabulary, pack_documents
from skiplens.llm.personal_data import fit_spans, redact_documents
from skiplens.llm.quality import KEPT_FROM, fit_quality, score_quality
from skiplens.llm.tasks import written
from skiplens.llm.toxicity import fit_toxicity, score_toxicity

#: Documents from this toxicity on are rejected.
TOXIC_FROM = 0.5
#: Passing column for the score of a stage; no column of the documents may have this name.
SCORE = "_score_of_the_stage"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read as toxic once disguised spelling is undone."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, SCORE).where(F.col(SCORE) < TOXIC_FROM).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    machine = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, machine, SCORE).where(F.col(SCORE) >= KEPT_FROM).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    return keep_first(docs, near_duplicates(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    return redact_documents(docs, fit_spans(docs)).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 2048 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
