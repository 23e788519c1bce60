"""Read the stored claim tables.

Every reader takes the path of the table; ``table_path`` composes the path of
a table named ``name`` inside a folder that holds ``<name>.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiplens.schema import CLAIM_DOC_SCHEMA, EXPORT_SCHEMA, REQUEST_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The flat line table as stored (no defaults applied)."""
    return spark.read.parquet(path)


def read_claim_docs(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Nested claim documents read with the declared nested schema.

    ``file_format`` is 'parquet' or 'json'.  For JSON both JSON Lines and a file
    holding one array of documents are accepted (the latter cannot be split,
    so prefer JSON Lines for large inputs).
    """
    reader = spark.read.schema(CLAIM_DOC_SCHEMA)
    if file_format == "json":
        return reader.json(path)
    return reader.parquet(path)


def read_claim_docs_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Nested claim documents stored as one JSON array per file."""
    return spark.read.schema(CLAIM_DOC_SCHEMA).option("multiLine", True).json(path)


def read_repair_export(spark: SparkSession, path: str) -> DataFrame:
    """The dealer-system text export with its declared all-text schema."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Claim look-up requests."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)
