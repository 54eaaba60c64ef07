"""Names, types and text headings of the columns that the jobs read and write."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column of a table, with the heading that it has in tab-separated files."""

    name: str
    type: str
    heading: str


LABEL = "correct_first_attempt"
CORRECT_DURATION = "correct_step_duration_sec"
ERROR_DURATION = "error_step_duration_sec"
DURATIONS = ("step_duration_sec", CORRECT_DURATION, ERROR_DURATION)

# The columns of a tutoring log: one row per step that a student worked on.
LOG_FIELDS = (
    Field("row_id", "bigint", "Row"),
    Field("student_id", "string", "Anon Student Id"),
    Field("problem_hierarchy", "string", "Problem Hierarchy"),
    Field("problem_name", "string", "Problem Name"),
    Field("problem_view", "int", "Problem View"),
    Field("step_name", "string", "Step Name"),
    Field("step_start_time", "timestamp", "Step Start Time"),
    Field("first_transaction_time", "timestamp", "First Transaction Time"),
    Field("correct_transaction_time", "timestamp", "Correct Transaction Time"),
    Field("step_end_time", "timestamp", "Step End Time"),
    Field("step_duration_sec", "double", "Step Duration (sec)"),
    Field(CORRECT_DURATION, "double", "Correct Step Duration (sec)"),
    Field(ERROR_DURATION, "double", "Error Step Duration (sec)"),
    Field(LABEL, "int", "Correct First Attempt"),
    Field("incorrects", "int", "Incorrects"),
    Field("hints", "int", "Hints"),
    Field("corrects", "int", "Corrects"),
    Field("kc_default", "string", "KC(Default)"),
    Field("opportunity_default", "string", "Opportunity(Default)"),
)
LOG_COLUMNS = tuple(field.name for field in LOG_FIELDS)

# The columns of a feature table. A code is headed like the name that it stands for.
FEATURE_FIELDS = (
    Field("row_id", "bigint", "Row"),
    Field("problem_view", "int", "Problem View"),
    Field(LABEL, "int", "Correct First Attempt"),
    Field("opportunity_default", "string", "Opportunity(Default)"),
    Field("kc_count", "int", "KC Count"),
    Field("opportunity_avg", "double", "Opportunity Avg"),
    Field("student_code", "bigint", "Anon Student Id"),
    Field("problem_code", "bigint", "Problem Name"),
    Field("unit_code", "bigint", "Problem Unit"),
    Field("section_code", "bigint", "Problem Section"),
    Field("step_code", "bigint", "Step Name"),
    Field("student_rate", "double", "Personal Rate"),
    Field("problem_rate", "double", "Problem Rate"),
    Field("step_rate", "double", "Step Rate"),
    Field("kc_rate", "double", "KC Rate"),
)

UPDATE_FIELDS = (
    Field("delivery_id", "bigint", "Delivery"),
    Field("received_at", "timestamp", "Received At"),
    *LOG_FIELDS,
)
SCORE_FIELDS = (
    Field("row_id", "bigint", "Row"),
    Field("run_name", "string", "Run"),
    Field("score", "double", "Score"),
)
PREDICTION_FIELDS = (
    Field("row_id", "bigint", "Row"),
    Field("model", "string", "Model"),
    Field("scaling", "string", "Scaling"),
    Field("prediction", "double", "Prediction"),
)
LINE_FIELDS = (
    Field("file_name", "string", "File"),
    Field("line_no", "bigint", "Line Number"),
    Field("line", "string", "Line"),
)

TABLES = {
    "train_log": LOG_FIELDS,
    "test_log": LOG_FIELDS,
    "log_updates": UPDATE_FIELDS,
    "log_lines": LINE_FIELDS,
    "feature_train": FEATURE_FIELDS,
    "feature_test": FEATURE_FIELDS,
    "model_scores": SCORE_FIELDS,
    "model_predictions": PREDICTION_FIELDS,
}
SPLITS = ("train", "test")

# Each key of a log row, and the feature that holds its code or its correct rate.
CODE_COLUMN_BY_KEY = {
    "student_id": "student_code",
    "problem_name": "problem_code",
    "problem_unit": "unit_code",
    "problem_section": "section_code",
    "step_name": "step_code",
}
RATE_COLUMN_BY_KEY = {
    "student_id": "student_rate",
    "problem_name": "problem_rate",
    "step_name": "step_rate",
    "kc_default": "kc_rate",
}
NAME_KEYS = ("student_id", "problem_name", "step_name")

CODE_COLUMNS = tuple(CODE_COLUMN_BY_KEY.values())
RATE_COLUMNS = tuple(RATE_COLUMN_BY_KEY.values())
FEATURES = ("problem_view", "kc_count", "opportunity_avg", *CODE_COLUMNS, *RATE_COLUMNS)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CODE_COLUMNS)
