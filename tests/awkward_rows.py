"""Small tables of edge-case values. All names and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

from firsttry.schema import CODE_COLUMNS, LOG_FIELDS, RATE_COLUMNS

NAN, INF = math.nan, math.inf
START = datetime(2024, 3, 30, 22, 30, tzinfo=UTC)

STUDENTS = [None, "", " ", "s1", "S1", "s1 ", "never_right", *["guest"] * 4]
PROBLEMS = [
    None,
    "",
    "P1",
    "p1",
    "caf\u00e9",
    "cafe\u0301",
    "\uff21",
    "\U0001d465",
    *["HOT"] * 4,
]
STEPS = [
    None,
    "",
    "NA",
    "null",
    "a\tb",
    'say "hi"',
    '"',
    '""',
    "ends\\",
    '\\"',
    "a\nb",
    "a\r\nb",
]
STEPS += [
    "\r",
    "a\r",
    "\n",
    " padded ",
    "#1",
    "\ufeffmark",
    "nul\x00byte",
    "long " * 2000,
]
HIERARCHIES = [
    None,
    "",
    ",",
    "Unit A",
    "Unit A,",
    "Unit A, Section 1",
    "Unit B, Section 2, extra",
]
COMPONENT_OPPORTUNITY_PAIRS = [
    (None, None),
    ("", ""),
    ("add", None),
    (None, "3"),
    ("add", "1"),
    ("add", " +2 "),
    ("add", "0"),
    ("add", "-4"),
    ("add", "3\n"),
    ("add", "\t3"),
    ("add", "\u0663"),
    ("add", "1234567890"),
    ("add~~sub", "2~~5"),
    ("sub~~add", "007~~1"),
    ("add~~add", "1~~2"),
    ("add~~", "4~~"),
    ("~~", "1~~1"),
    ("add~~~sub", "1~~~2"),
    ("add~~~sub", "1~~2"),
    ("add~~ sub", "1~~2.5"),
    ("a~~b~~c", "999999999~~999999999~~999999999"),
    ("add~~sub", "1"),
]
DURATION_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -3.0,
    0.1,
    1.0,
    5 / 3,
    7.0,
    25.0,
    99.9,
    100.0,
    1e12,
]
LABELS = [None, 2, -1, 0, 0, 1, 1, 1]


def make_log_row(row_id: int, rng: random.Random) -> dict:
    """Generate a log row by sampling from the values above."""
    student_id = rng.choice(STUDENTS)
    components, opportunities = rng.choice(COMPONENT_OPPORTUNITY_PAIRS)
    event_time = rng.choice(
        [None, START, START + timedelta(hours=rng.randrange(60), microseconds=7)]
    )
    return {
        "row_id": row_id,
        "student_id": student_id,
        "problem_hierarchy": rng.choice(HIERARCHIES),
        "problem_name": rng.choice(PROBLEMS),
        "problem_view": rng.choice([None, 1, 1, 2, 2, 3, 2**31 - 1, -(2**31)]),
        "step_name": rng.choice([rng.choice(STEPS), "common"]),
        "step_start_time": rng.choice(
            [event_time, datetime(1969, 12, 31, 23, 59, 59, 5, UTC)]
        ),
        "first_transaction_time": event_time,
        "step_duration_sec": rng.choice(DURATION_VALUES),
        "correct_step_duration_sec": rng.choice(DURATION_VALUES),
        "error_step_duration_sec": rng.choice(DURATION_VALUES),
        "correct_first_attempt": (
            0 if student_id == "never_right" else rng.choice(LABELS)
        ),
        "hints": rng.choice([None, 0, 3]),
        "kc_default": components,
        "opportunity_default": opportunities,
    }


def make_feature_row(row_id: int, rng: random.Random) -> dict:
    """Generate a feature row. Low cardinality produces duplicate rows and tied distances."""
    is_zero_vector = rng.random() < 0.3
    return {
        "row_id": row_id,
        "correct_first_attempt": rng.choice(LABELS),
        "problem_view": 0 if is_zero_vector else rng.choice([None, 1, 1, 1, 2]),
        "kc_count": 0 if is_zero_vector else rng.randrange(2),
        "opportunity_avg": (
            0.0 if is_zero_vector else rng.choice([None, NAN, INF, -0.0, 1.0, 1.0, 2.0])
        ),
        **{
            code_col: 0 if is_zero_vector else rng.randrange(2)
            for code_col in CODE_COLUMNS
        },
        **{
            rate_col: 0.0 if is_zero_vector else rng.choice([0.1, 0.7])
            for rate_col in RATE_COLUMNS
        },
    }


def make_log_files() -> dict[str, list[str]]:
    """Return the lines of each edge-case log file, keyed by file name."""
    header = "\t".join(field.heading for field in LOG_FIELDS)
    ids = [
        "1",
        "",
        "-0",
        "007",
        "+1",
        " 1",
        "1.0",
        "\u0661",
        str(2**63 - 1),
        str(2**63),
    ]
    labels = ["0", "1", "01", "2", "-1", "1.0", "yes", ""]
    hints = [str(2**31 - 1), str(2**31), str(-(2**31)), "0" * 30 + "5"]
    durations = ["1.5", "-2", "1.", ".5", "1e3", "NaN", "1,5", "1d", "9" * 400]
    timestamps = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
    ]
    timestamps += [
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-09-29 02:30:00.123456",
    ]
    timestamps += [
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00.",
        "2024-13-01 00:00:00",
    ]
    bom_crlf_lines = [
        "\ufeffRow\tStep Name\r",
        '1\t"x\r',
        "\ufeff2\ty\r\r",
        "\ufeff\ufeff3\t",
        "\r",
    ]
    return {
        "full.tsv": [
            header,
            "1" + "\t" * 18,
            header,
            "",
            "2\tcut off",
            "3" + "\t" * 19,
        ],
        "ids.tsv": ["ROW", *ids],
        "labels.tsv": [
            "Correct First Attempt\trow",
            *(f"{text}\t1" for text in labels),
        ],
        "hints.tsv": ["Row\tHints", *(f"1\t{text}" for text in hints)],
        "seconds.tsv": [
            "Row\tStep Duration (sec)",
            *(f"1\t{text}" for text in durations),
        ],
        "times.tsv": ["Row\tStep End time", *(f"1\t{text}" for text in timestamps)],
        "marks.tsv": bom_crlf_lines,
        "sub folder/a+b%.tsv": [
            "Row\tRoom\tRow\t\u212aC(Default)\t",
            "1\t2.5\tx\tadd\t",
        ],
        "headless.tsv": ["1\ts1", "2\ts2", "1\ts1"],
        "only_header.tsv": ["Row\tHints"],
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all input tables. Only the tables' ID constraints are guaranteed to hold."""
    rng = random.Random(seed)
    train_rows = [
        make_log_row(row_id, rng) for row_id in rng.sample(range(-50, 2000), 400)
    ]
    train_rows.append(
        make_log_row(2**63 - 1, rng)
        | {"problem_name": "SINGLE", "kc_default": "add~~~~add"}
    )
    train_rows += [train_rows[0]] * 200 + train_rows[1:20]
    test_rows = [make_log_row(row_id, rng) for row_id in range(80)]
    test_rows.append(
        make_log_row(80, rng)
        | {"student_id": "new", "step_name": "new", "kc_default": "new"}
    )
    updates = []
    for delivery_id in rng.sample(range(1000), 120):
        row_id = rng.choice(
            [train_rows[0]["row_id"], rng.choice(train_rows)["row_id"], delivery_id]
        )
        row = make_log_row(row_id, rng)
        delay = timedelta(days=1, microseconds=rng.choice([-1, 0, 1]))
        received_at = (row["first_transaction_time"] or START) + delay
        row["student_id"] = rng.choice([row["student_id"], "late comer"])
        updates.append(row | {"delivery_id": delivery_id, "received_at": received_at})
    score_values = [
        None,
        NAN,
        INF,
        -0.2,
        0.0,
        0.15,
        0.3,
        0.5,
        0.55,
        0.7,
        1.0,
        1.7,
        1e30,
    ]
    values_by_run = {
        "a": score_values,
        "A": score_values,
        "": [0.5],
        "\u00e9/=": [0.5],
        "idle": [NAN],
    }
    scores = [
        {"row_id": row_id, "run_name": run_name, "score": rng.choice(choices)}
        for run_name, choices in values_by_run.items()
        for row_id in range(5, 90)
    ]
    lines = [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, file_lines in make_log_files().items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    tables = {
        "train_log": train_rows,
        "test_log": test_rows,
        "log_updates": updates + updates[:15],
        "log_lines": [
            *lines,
            {"file_name": "no_first_line.tsv", "line_no": 2, "line": "Row"},
        ],
        "feature_train": [
            make_feature_row(row_id, rng) for row_id in rng.sample(range(900), 400)
        ],
        "feature_test": [make_feature_row(row_id, rng) for row_id in range(90)],
        "model_scores": scores + scores[:40],
    }
    predictions = [
        {
            "row_id": row_id,
            "model": model,
            "scaling": scaling,
            "prediction": rng.choice(choices),
        }
        for model, choices in values_by_run.items()
        for scaling in ("raw", "Raw", "normalized")[: 3 if model else 1]
        for row_id in range(5, 95)
    ]
    return tables | {"model_predictions": predictions + predictions[:40]}
