"""Plain SQL statements of the validation and profiling reports, for checking the Spark jobs (run on DuckDB)."""


# Stored columns of the flat line table with the engine's type names, in table order.
_LINE_COLUMN_TYPES = [
    ("line_seq", "bigint"), ("claim_id", "string"), ("vehicle_id", "string"),
    ("claim_date", "timestamp_ntz"), ("dealer_id", "string"), ("vehicle_make", "string"),
    ("vehicle_model", "string"), ("vehicle_year", "int"), ("mileage", "double"), ("job_id", "string"),
    ("campaign_code", "string"), ("labor_code", "string"), ("labor_description", "string"),
    ("performed", "boolean"), ("is_optional", "boolean"), ("labor_hours", "double"),
    ("labor_cost", "double"), ("parts_cost", "double"), ("loaded_at", "timestamp_ntz"),
]
_REQUIRED = {"claim_id", "vehicle_id", "claim_date", "dealer_id", "job_id", "campaign_code", "labor_code",
             "performed"}

VALIDATE_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {i + 1} AS position, '{dtype}' AS data_type, "
    f"{'true' if name in _REQUIRED else 'false'} AS is_required, "
    f"count(*) FILTER (WHERE {name} IS NULL) AS null_count, true AS is_valid FROM claim_lines"
    for i, (name, dtype) in enumerate(_LINE_COLUMN_TYPES)
)

VALIDATION_SUMMARY_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT claim_id) AS unique_claims,
       count(DISTINCT vehicle_id) AS unique_vehicles, count(DISTINCT dealer_id) AS unique_dealers,
       count(DISTINCT campaign_code) AS unique_campaigns, min(claim_date) AS first_date,
       max(claim_date) AS last_date
FROM claim_lines"""

_NUMERIC_COLUMNS = ["line_seq", "vehicle_year", "mileage", "labor_hours", "labor_cost", "parts_cost"]

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM claim_lines"
    for c in _NUMERIC_COLUMNS
)

_TEXT_COLUMNS = ["claim_id", "vehicle_id", "dealer_id", "vehicle_make", "vehicle_model", "job_id",
                 "campaign_code", "labor_code", "labor_description", "performed", "is_optional"]

PROFILE_CATEGORICAL_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value FROM claim_lines WHERE {c} IS NOT NULL"
    for c in _TEXT_COLUMNS
) + """
),
counts AS (SELECT column_name, value, count(*) AS value_count FROM v GROUP BY column_name, value),
ranked AS (
    SELECT column_name,
           row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value)::INTEGER AS rank,
           value, value_count,
           count(*) OVER (PARTITION BY column_name) AS distinct_count
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10"""

# Stored columns of the other claim tables with the engine's type names, in table order.
_DOC_JOBS_TYPE = (
    "array<struct<job_id:string,campaign_code:string,total_labor_hours:double,total_labor_cost:double,"
    "total_parts_cost:double,labor_codes:array<struct<code:string,description:string,performed:boolean,"
    "is_optional:boolean,labor_hours:double,labor_cost:double,parts_cost:double>>>>"
)
_TABLE_COLUMN_TYPES = {
    "claim_lines": _LINE_COLUMN_TYPES,
    "claim_docs": [
        ("claim_id", "string"), ("vehicle_id", "string"), ("claim_date", "string"), ("dealer_id", "string"),
        ("vehicle_make", "string"), ("vehicle_model", "string"), ("vehicle_year", "int"), ("mileage", "double"),
        ("claim_jobs", _DOC_JOBS_TYPE),
    ],
    "repair_export": [("row_no", "bigint")] + [(c, "string") for c in [
        "ro_number", "vin", "ro_date", "dealer_code", "make", "model", "model_year", "odometer", "job_ref",
        "campaign", "op_code", "op_text", "done", "optional", "hours", "labor_amt", "parts_amt"]],
    "claim_requests": [("request_id", "bigint"), ("claim_id", "string"), ("requested_at", "timestamp_ntz")],
}

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {i + 1} AS position, '{dtype}' AS data_type, "
    f"count(*) AS row_count, {len(columns)} AS column_count, "
    f"count(*) FILTER (WHERE {name} IS NULL) AS null_count FROM {table}"
    for table, columns in _TABLE_COLUMN_TYPES.items()
    for i, (name, dtype) in enumerate(columns)
)

# Flags of the text export by what their text says.
FLAG_TEXT_COUNTS_SQL = """
WITH flags AS (
    SELECT 'done' AS column_name, lower(trim(coalesce(done, ''))) AS word FROM repair_export
    UNION ALL
    SELECT 'optional', lower(trim(coalesce(optional, ''))) FROM repair_export
)
SELECT column_name,
       count(*) FILTER (WHERE word IN ('true', 't', 'yes', 'y', '1')) AS true_count,
       count(*) FILTER (WHERE word IN ('false', 'f', 'no', 'n', '0')) AS false_count,
       count(*) FILTER (WHERE word = '') AS missing_count,
       count(*) FILTER (WHERE word NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0', '')) AS unknown_count
FROM flags GROUP BY column_name"""

# Rows written by the CSV export: one per stored line, repeats included.
EXPORT_LINES_SQL = "SELECT count(*) AS rows_written FROM claim_lines"
