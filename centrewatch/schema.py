"""Column names, report headers and store table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Report headers, in the order the upload check reports them missing.
REPORT_HEADERS = (
    "OperatorID",
    "Date",
    "State",
    "Pincode",
    "Adult_Enrolment",
    "Child_Enrolment",
    "Bio_Update",
    "Demo_Update",
)

# Report header -> canonical column name.
HEADER_TO_COLUMN = {
    "OperatorID": "operator_id",
    "Date": "date",
    "State": "state",
    "Pincode": "pincode",
    "Adult_Enrolment": "enrol_adult",
    "Child_Enrolment": "enrol_child",
    "Bio_Update": "bio_update",
    "Demo_Update": "demo_update",
}

# Headers that must not hold a null cell, checked in this order.
CRITICAL_HEADERS = ("OperatorID", "Date", "State")

# Analysis works without the operator column.
ANALYSIS_HEADERS = REPORT_HEADERS[1:]

COUNT_COLUMNS = ("enrol_adult", "enrol_child", "bio_update", "demo_update")
KEY_COLUMNS = ("operator_id", "pincode", "state")

# Metrics that the state baseline covers when scoring.
BASELINE_METRICS = ("enrol_adult", "enrol_child", "bio_update", "total_activity")
OUTPUT_BASELINE_METRICS = ("enrol_adult", "enrol_child", "bio_update")

RISK_LEVELS = ("Low", "Medium", "High")

STORE_TABLES = ("operations", "batch_metadata", "audit_log", "anomaly_cache")

# Stored facts are partitioned by the ingest run that wrote them: one folder
# per run, however many batches the run stored. A run's key is derived from
# the batches it stores, so rerunning it after a stop rewrites its own folder.
FACT_PARTITION = "ingest_run"
# The partition of facts that a store held before any run was told apart.
INITIAL_PARTITION = "initial"

OPERATIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("operator_id", T.StringType(), False),
        T.StructField("pincode", T.StringType(), False),
        T.StructField("state", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("enrol_adult", T.LongType(), False),
        T.StructField("enrol_child", T.LongType(), False),
        T.StructField("bio_update", T.LongType(), False),
        T.StructField("demo_update", T.LongType(), False),
        T.StructField("upload_batch_id", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

BATCH_METADATA_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("upload_timestamp", T.TimestampType(), True),
        T.StructField("record_count", T.LongType(), False),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

AUDIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("record_id", T.LongType(), True),
        T.StructField("user_info", T.StringType(), True),
        T.StructField("details", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        # Largest fact id given out when the row was written; keeps deleted
        # ids from being reused.
        T.StructField("last_id", T.LongType(), True),
    ]
)

ANOMALY_CACHE_SCHEMA = T.StructType(
    [
        T.StructField("operation_id", T.LongType(), False),
        T.StructField("risk_score", T.DoubleType(), True),
        T.StructField("risk_level", T.StringType(), True),
        T.StructField("deviation_score", T.DoubleType(), True),
        T.StructField("is_ghost_pattern", T.BooleanType(), True),
        T.StructField("calculated_at", T.TimestampType(), True),
    ]
)

REPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [T.StructField(h, T.StringType(), True) for h in REPORT_HEADERS]
    + [T.StructField("Remarks", T.StringType(), True)]
)

UPLOAD_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("uploaded_at", T.TimestampType(), False),
        T.StructField("header", T.StringType(), True),
        T.StructField("byte_size", T.LongType(), True),
    ]
)

TABLE_SCHEMAS = {
    "operations": OPERATIONS_SCHEMA,
    "batch_metadata": BATCH_METADATA_SCHEMA,
    "audit_log": AUDIT_LOG_SCHEMA,
    "anomaly_cache": ANOMALY_CACHE_SCHEMA,
    "report_lines": REPORT_LINE_SCHEMA,
    "upload_files": UPLOAD_FILES_SCHEMA,
}
