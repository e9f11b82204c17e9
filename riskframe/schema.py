"""Column names, codebooks and explicit schemas of the exam, request and model tables.

Every reader in the package passes one of these schemas, so a file with a drifted
type fails at the scan instead of silently becoming a string or a null column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 exam features in training order.
FEATURES = [
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalach", "exang", "oldpeak", "slope", "ca", "thal",
]
LABEL = "label"
SEVERITY = "target"

EXAM_KEYS = ["exam_id", "patient_id", "site", "exam_time", "loaded_at"]

EXAMS = T.StructType(
    [
        T.StructField("exam_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("exam_time", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("target", T.IntegerType())]
)

EXAM_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("site", T.StringType()),
        T.StructField("model_name", T.StringType()),
    ]
    + [
        T.StructField(f, T.DoubleType() if f == "oldpeak" else T.IntegerType())
        for f in FEATURES
    ]
)

RISK_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("exam_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

MODELS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("base_margin", T.DoubleType()),
        T.StructField("output", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("inclusive", T.BooleanType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)

TREE_NODES = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("cover", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# A node table of one model, as trainers return it and attribution jobs read it.
NODE_TABLE = T.StructType([f for f in TREE_NODES.fields if f.name != "model_id"])

SEARCH_SPACE = T.StructType(
    [
        T.StructField("param", T.StringType()),
        T.StructField("grid", T.ArrayType(T.DoubleType())),
        T.StructField("fixed", T.DoubleType()),
    ]
)

TABLES = {
    "exams": EXAMS,
    "exam_lines": EXAM_LINES,
    "score_requests": SCORE_REQUESTS,
    "risk_scores": RISK_SCORES,
    "models": MODELS,
    "tree_nodes": TREE_NODES,
    "search_space": SEARCH_SPACE,
}

# Order of the boosted trainer's parameters in the search space.
BOOST_PARAMS = [
    "trees", "max_depth", "learning_rate", "row_sample",
    "column_sample", "min_child_hessian", "min_gain", "leaf_penalty",
]

# Inclusive ranges and allowed codes of the scoring form, in training order.
# Ranges are (low, high); code sets are tuples of allowed values.
FORM_RULES = {
    "age": (1, 120),
    "sex": {0, 1},
    "cp": {1, 2, 3, 4},
    "trestbps": (50, 250),
    "chol": (100, 600),
    "fbs": {0, 1},
    "restecg": {0, 1, 2},
    "thalach": (50, 250),
    "exang": {0, 1},
    "oldpeak": (0.0, 10.0),
    "slope": {1, 2, 3},
    "ca": {0, 1, 2, 3},
    "thal": {3, 6, 7},
}

# Defaults the scoring form gives an unset field.
FORM_DEFAULTS = {
    "age": 50, "sex": 0, "cp": 1, "trestbps": 120, "chol": 200, "fbs": 0,
    "restecg": 0, "thalach": 150, "exang": 0, "oldpeak": 1.0, "slope": 1,
    "ca": 0, "thal": 3,
}
DEFAULT_MODEL = "forest_v1"

# Words for the seven coded fields, keyed by code.
CODEBOOK = {
    "sex": {0: "female", 1: "male"},
    "cp": {1: "typical angina", 2: "atypical angina", 3: "non-anginal pain", 4: "asymptomatic"},
    "fbs": {0: "false", 1: "true"},
    "restecg": {0: "normal", 1: "ST-T wave abnormality", 2: "left ventricular hypertrophy"},
    "exang": {0: "no", 1: "yes"},
    "slope": {1: "upsloping", 2: "flat", 3: "downsloping"},
    "thal": {3: "normal", 6: "fixed defect", 7: "reversible defect"},
}
