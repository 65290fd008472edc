"""The raw subscriber export: schema, column roles and the preset codebooks.

The raw export has 21 columns (id, 19 attributes, label); the stored history
and batches add ``batch_id`` (export day as yyyymmdd) and ``recorded_at``
(landing time).  Jobs take column names and codebooks as arguments; the
values here are the defaults for this export.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID_COLUMN = "customerID"
LABEL_COLUMN = "Churn"
BATCH_COLUMN = "batch_id"
LANDED_COLUMN = "recorded_at"

# Raw export columns in header order.
RAW_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]

_TYPES = {
    "SeniorCitizen": T.IntegerType(),
    "tenure": T.IntegerType(),
    "MonthlyCharges": T.DoubleType(),
    "batch_id": T.LongType(),
    "recorded_at": T.TimestampType(),
}

# Stored history / batch columns: the raw export plus bookkeeping.
STORED_COLUMNS = RAW_COLUMNS + [BATCH_COLUMN, LANDED_COLUMN]

SUBSCRIBER_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in STORED_COLUMNS])

RAW_SCHEMA = T.StructType([SUBSCRIBER_SCHEMA[c] for c in RAW_COLUMNS])

# Columns removed before cleaning: the id and the bookkeeping columns.
NON_ATTRIBUTE_COLUMNS = [ID_COLUMN, BATCH_COLUMN, LANDED_COLUMN]

# The 20 cleaned columns (19 features then the label) and the 19 features.
CLEAN_COLUMNS = RAW_COLUMNS[1:]
FEATURE_COLUMNS = [c for c in CLEAN_COLUMNS if c != LABEL_COLUMN]

# Numeric raw columns the drift check watches by default.
WATCHED_COLUMNS = ["SeniorCitizen", "tenure", "MonthlyCharges"]

CHARGE_COLUMNS = ["MonthlyCharges", "TotalCharges"]

# Preset codebooks: the value equal to codes[i] encodes as i, anything else
# (NULL included) as the default code.  Used when no column_domains table is
# given; they equal the codebooks that table holds.
PRESET_CODEBOOKS: dict[str, tuple[list[str], int]] = {
    "gender": (["Female"], 1),
    "Partner": (["No"], 1),
    "Dependents": (["No"], 1),
    "PhoneService": (["No"], 1),
    "MultipleLines": (["No", "Yes"], 2),
    "InternetService": (["No", "DSL"], 2),
    "OnlineSecurity": (["No", "Yes"], 2),
    "OnlineBackup": (["No", "Yes"], 2),
    "DeviceProtection": (["No", "Yes"], 2),
    "TechSupport": (["No", "Yes"], 2),
    "StreamingTV": (["No", "Yes"], 2),
    "StreamingMovies": (["No", "Yes"], 2),
    "Contract": (["Month-to-month", "One year"], 2),
    "PaperlessBilling": (["No"], 1),
    "PaymentMethod": (["Bank transfer (automatic)", "Credit card (automatic)",
                       "Electronic check"], 3),
    "Churn": (["No"], 1),
}

# Yes/No columns (No -> 0, else 1) and three-valued service columns
# (No -> 0, Yes -> 1, else 2).
BINARY_COLUMNS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]
SERVICE_COLUMNS = ["MultipleLines", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
                   "TechSupport", "StreamingTV", "StreamingMovies"]

# Text category columns of the raw export (the label excluded).
CATEGORY_COLUMNS = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
]

MODEL_NAME = "subscriber churn classifier"
EXPERIMENT_NAME = "subscriber churn training"
