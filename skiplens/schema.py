"""Column names and declared schemas of the claim tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The flat line table: one row per labor line, claim and job attributes repeated.
LINE_FIELDS = [
    ("line_seq", T.LongType()),
    ("claim_id", T.StringType()),
    ("vehicle_id", T.StringType()),
    ("claim_date", T.TimestampNTZType()),
    ("dealer_id", T.StringType()),
    ("vehicle_make", T.StringType()),
    ("vehicle_model", T.StringType()),
    ("vehicle_year", T.IntegerType()),
    ("mileage", T.DoubleType()),
    ("job_id", T.StringType()),
    ("campaign_code", T.StringType()),
    ("labor_code", T.StringType()),
    ("labor_description", T.StringType()),
    ("performed", T.BooleanType()),
    ("is_optional", T.BooleanType()),
    ("labor_hours", T.DoubleType()),
    ("labor_cost", T.DoubleType()),
    ("parts_cost", T.DoubleType()),
    ("loaded_at", T.TimestampNTZType()),
]
LINE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LINE_FIELDS])
LINE_COLUMNS = [n for n, _ in LINE_FIELDS]

# Columns the flat loader cannot do without.
REQUIRED_COLUMNS = [
    "claim_id", "vehicle_id", "claim_date", "dealer_id",
    "job_id", "campaign_code", "labor_code", "performed",
]

# Claim-level attributes, taken from a claim's first line.
CLAIM_ATTRIBUTES = [
    "vehicle_id", "claim_date", "dealer_id", "vehicle_make",
    "vehicle_model", "vehicle_year", "mileage",
]

AMOUNT_COLUMNS = ["labor_hours", "labor_cost", "parts_cost"]

JOB_COLUMNS = [
    "claim_id", "job_id", "campaign_code", "labor_code_count",
    "total_labor_hours", "total_labor_cost", "total_parts_cost", "total_cost",
    "performed_count", "skipped_count", "optional_performed_count", "optional_skipped_count",
]

CLAIM_COLUMNS = [
    "claim_id", *CLAIM_ATTRIBUTES,
    "campaign_count", "total_labor_codes", "total_performed", "total_skipped",
    "optional_performed", "optional_skipped", "total_cost", "total_labor_hours",
]

CLAIM_FEATURE_COLUMNS = [
    "claim_id", "vehicle_id", "dealer_id", "claim_date", "vehicle_make", "vehicle_model",
    "vehicle_year", "mileage", "campaign_count", "total_labor_codes", "total_performed",
    "total_skipped", "optional_performed", "optional_skipped", "skip_rate",
    "optional_skip_rate", "total_cost", "total_labor_hours", "avg_cost_per_job",
    "has_multiple_campaigns", "high_complexity", "mixed_performance", "unique_campaigns",
    "campaign_codes", "avg_labor_codes_per_job", "max_job_cost", "min_job_cost", "cost_variance",
]

# Nested claim documents: claims holding jobs holding lines.
NESTED_LINE_TYPE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("performed", T.BooleanType()),
    T.StructField("is_optional", T.BooleanType()),
    T.StructField("labor_hours", T.DoubleType()),
    T.StructField("labor_cost", T.DoubleType()),
    T.StructField("parts_cost", T.DoubleType()),
])
NESTED_JOB_TYPE = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("campaign_code", T.StringType()),
    T.StructField("total_labor_hours", T.DoubleType()),
    T.StructField("total_labor_cost", T.DoubleType()),
    T.StructField("total_parts_cost", T.DoubleType()),
    T.StructField("labor_codes", T.ArrayType(NESTED_LINE_TYPE)),
])
CLAIM_DOC_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("claim_date", T.StringType()),
    T.StructField("dealer_id", T.StringType()),
    T.StructField("vehicle_make", T.StringType()),
    T.StructField("vehicle_model", T.StringType()),
    T.StructField("vehicle_year", T.IntegerType()),
    T.StructField("mileage", T.DoubleType()),
    T.StructField("claim_jobs", T.ArrayType(NESTED_JOB_TYPE)),
])

# The raw text export of the second dealer system: every column is text.
EXPORT_COLUMNS = [
    "row_no", "ro_number", "vin", "ro_date", "dealer_code", "make", "model", "model_year",
    "odometer", "job_ref", "campaign", "op_code", "op_text", "done", "optional", "hours",
    "labor_amt", "parts_amt",
]
EXPORT_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in EXPORT_COLUMNS[1:]]
)
# Export column -> flat line column.
EXPORT_COLUMN_MAP = {
    "row_no": "line_seq", "ro_number": "claim_id", "vin": "vehicle_id", "ro_date": "claim_date",
    "dealer_code": "dealer_id", "make": "vehicle_make", "model": "vehicle_model",
    "model_year": "vehicle_year", "odometer": "mileage", "job_ref": "job_id",
    "campaign": "campaign_code", "op_code": "labor_code", "op_text": "labor_description",
    "done": "performed", "optional": "is_optional", "hours": "labor_hours",
    "labor_amt": "labor_cost", "parts_amt": "parts_cost",
}

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("claim_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
