"""Small test tables. All rows, including the corrupted ones, are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tutorprep.spec import EXPORT_HEADERS

_STRING_FIELDS = [(name, pa.string()) for name in EXPORT_HEADERS]
SCHEMAS = {
    "tutor_log": pa.schema([("row_id", pa.int64()), *_STRING_FIELDS]),
    "log_updates": pa.schema(
        [("update_id", pa.int64()), ("batch_no", pa.int32()), *_STRING_FIELDS]
    ),
    "export_lines": pa.schema(
        [
            ("file_name", pa.string()),
            ("line_no", pa.int64()),
            ("line_text", pa.string()),
        ]
    ),
    "blocked_transactions": pa.schema(
        [("transaction_id", pa.string()), ("reason", pa.string())]
    ),
    "split_assignments": pa.schema(
        [("student_id", pa.string()), ("split_name", pa.string())]
    ),
    "events": pa.schema(
        [
            ("event_id", pa.int64()),
            ("ts", pa.timestamp("us")),
            ("user_id", pa.int64()),
            ("event_type", pa.string()),
            ("value", pa.float64()),
        ]
    ),
}

# The header as it appears in a raw export, with duplicate and blank column names.
RAW_HEADER = {
    name: "" if header.startswith("Unnamed") else header.removesuffix(".1")
    for name, header in EXPORT_HEADERS.items()
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "NA",
        "null",
        "007",
        "a,b",
        '"',
        '""',
        'say "the", or not',
        '"quoted"',
    ),
    *(
        "back\\",
        'a\\"b',
        "two\nlines",
        "\n",
        'x\n\n"y"\n,z',
        "a\rb",
        "a\r\nb",
        "\ttab",
        "#hash",
    ),
    *("thé", "thé", "冠詞 🙂", "﻿mark", "a b", 'long "text",\n' * 2500),
]


def make_attempt(row_id: int, **values) -> dict:
    """Build a valid attempt row for student A, with ``values`` overriding the defaults."""
    return {
        "row_id": row_id,
        "transaction_id": f"t{row_id}",
        "student_id": "A",
        "session_id": "a1",
        "tutor_event_time": "2024-01-01 10:00:00",
        "duration_sec": "1",
        "problem_name": "articleTutor-A",
        "response_type": "ATTEMPT",
        "selection": "dorminComboBox1",
        "input_text": "a",
        "outcome": "CORRECT",
        **values,
    }


def make_survey_answer(row_id: int, question: str, text: str | None, **values) -> dict:
    """Build a survey answer row for the ``sex`` or ``age`` question."""
    selection = {"sex": "dorminComboBox1", "age": "dorminTextField1"}[question]
    return make_attempt(
        row_id, problem_name="survey", selection=selection, input_text=text, **values
    )


def update(batch_no: int, update_id: int, row: dict) -> dict:
    return {**row, "batch_no": batch_no, "update_id": update_id}


def _to_arrow_table(table_name: str, rows) -> pa.Table:
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_rows(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_study(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def format_csv_line(fields, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def format_export_records(
    rows, header=RAW_HEADER, quoting=csv.QUOTE_MINIMAL
) -> list[str]:
    """Return the CSV header and records of an export with the given columns."""
    records = ([row.get(name) for name in header] for row in rows)
    return [format_csv_line(fields, quoting) for fields in (header.values(), *records)]


class DirtyStudyGenerator:
    """Generate random tables that are far dirtier and more skewed than real data.

    One student, one session and one minute each cover about a third of the rows, and one
    transaction ID covers a tenth. That minute falls in a DST gap in the test session's time zone.
    """

    STUDENTS = [
        *(f"Stu_{n}" for n in range(40)),
        "",
        "NA",
        "stu_1",
        "Stu_1 ",
        "Ａ",
        "🙂",
        None,
    ]
    BAD_TIMES = [
        *(
            None,
            "",
            "0",
            "2024-02-30 10:00:00",
            "2023-02-29 10:00:00",
            "2024-03-01 24:00:00",
        ),
        *(
            "2024-03-01 10:00:60",
            "2024-03-01T10:00:00",
            "2024-03-01 10:00",
            "2024-3-1 10:00:00",
        ),
        *(
            " 2024-03-01 10:00:00",
            "2024-03-01 10:00:00\n",
            "2024-03-01 10:00:00.",
            "2024-03-01",
        ),
        *("2024-03-01 10:00:00.1234567", "2024-03-01 10:00:00Z", "0000-01-01 10:00:00"),
    ]
    FAR_TIMES = [
        "0001-01-01 00:00:00",
        "1582-10-10 10:00:00",
        "9999-12-31 23:59:59.999999 \nX",
    ]
    ODD_DURATIONS = [
        *(
            None,
            "",
            " ",
            ".",
            "7d",
            "12,5",
            "1e3",
            "NaN",
            "+1",
            ".5",
            "5.",
            "1234567890",
            "5\n",
        ),
        *(" 4.5 ", "-2", "-0", "0007", "99999.5", "0.123456789", "\t5", "５"),
    ]
    ODD_SELECTIONS = [
        *(
            None,
            "",
            "done",
            "Done",
            "dorminButton1",
            "Box",
            "Box0",
            "Box007",
            "Box999999999",
        ),
        *(
            "Box1234567890",
            "BoxBox1",
            "box1",
            "aBox1b",
            "aBox1\n",
            "a\nBox2",
            "aBox-1",
            "aBox٣",
        ),
    ]
    AGES = [
        *(
            "17",
            "18",
            "18",
            "019",
            "19.5",
            "21 ",
            "999",
            None,
            "",
            "twenty",
            " 22",
            "-3",
        ),
        *("20 years", "20f", "20.", "21\n", "２１", "1234567890"),
    ]

    def __init__(self, seed: int = 0, n_rows: int = 900):
        self._random = random.Random(seed)
        self._n_rows = n_rows
        self._transactions = ["hot"]

    def write(self, data_dir: Path) -> str:
        row_ids = self._random.sample(range(-50, 10 * self._n_rows), self._n_rows)
        return write_study(
            data_dir,
            tutor_log=[{**self._row(), "row_id": row_id} for row_id in row_ids],
            log_updates=self._updates(),
            export_lines=self._export_lines(),
            blocked_transactions=self._blocklist(),
            split_assignments=self._assignments(),
            events=self._events(),
        )

    def _mostly(self, default, alternatives, replace_prob: float = 0.08):
        return (
            self._random.choice(alternatives)
            if self._random.random() < replace_prob
            else default
        )

    def _row(self, repeat_share: float = 0.05) -> dict:
        choice = self._random.choice
        perturb = self._mostly
        self._transactions.append(f"t{len(self._transactions)}")
        transaction_id = perturb(
            self._transactions[-1], self._transactions, repeat_share
        )
        student_id = perturb(choice(self.STUDENTS), ["shared"], 1 / 3)
        session_id = perturb(
            f"{student_id}/{choice('abc')}", [None, "", "Stu_3/a", "Stu_9/b"], 0.04
        )
        if student_id not in self.STUDENTS[:15]:
            session_id = perturb(session_id, ["lab"], 0.4)
        problem_name = perturb(
            choice(["articleTutorA", "articleTutor-A", "B"]), [None, "", "Survey"]
        )
        row = {
            "transaction_id": perturb(transaction_id, ["hot"], 0.1),
            "student_id": student_id,
            "session_id": session_id,
            "tutor_event_time": perturb(self._time(), self.BAD_TIMES + self.FAR_TIMES),
            "duration_sec": perturb(
                str(choice(range(9000)) / 1000), self.ODD_DURATIONS, 0.15
            ),
            "problem_name": problem_name,
            "problem_view": choice(["1", "1", "2", None]),
            "response_type": perturb(
                "ATTEMPT", ["HINT_REQUEST", "hint_request", None], 0.12
            ),
            "selection": perturb(
                f"dorminComboBox{choice(range(1, 6))}", self.ODD_SELECTIONS
            ),
            "input_text": perturb(
                choice(["a", "an", "the", None]), EDGE_CASE_TEXTS, 0.15
            ),
            "outcome": perturb(
                choice(["CORRECT", "INCORRECT"]), [None, None, "", "HINT", "correct"]
            ),
            "attempt_at_step": choice(["1", "2", "x", None]),
            "kc_default": choice(["ordinal", "silent-h", "Ordinal", "", None]),
            "condition_name": choice(["menu", "blend", None]),
            "school": choice(["one school", None]),
            "class_name": choice(["", None]),
            "kc_skill": perturb(None, ["x", "y"], 0.05),
            "feedback_text": choice(["", " ", "good"]),
        }
        if self._random.random() < 0.12:
            survey_answers = [
                (
                    "dorminComboBox1",
                    choice(["female", "male", " male", "", "NA", None]),
                ),
                ("dorminTextField1", choice(self.AGES)),
            ]
            row["selection"], row["input_text"] = perturb(
                choice(survey_answers), [("done", "20")]
            )
            row["problem_name"] = "survey"
        return row

    def _time(self) -> str:
        minutes = self._mostly(self._random.randrange(-30, 30) * 397, [0], 1 / 3)
        offset = timedelta(minutes=minutes, seconds=self._random.randrange(5))
        suffix = self._random.choice(
            ["", ".000", ".5 UTC", ".123456", " UTC", " +05:00"]
        )
        return f"{datetime(2024, 3, 10, 2, 30) + offset}{suffix}"

    def _updates(self) -> list[dict]:
        ids = self._random.sample(range(-20, self._n_rows), self._n_rows // 4)
        rows = [
            update(self._random.choice([0, 2, 7]), n, self._row(repeat_share=0.6))
            for n in ids
        ]
        return rows + self._random.sample(rows, 20)

    def _export_lines(self) -> list[tuple]:
        names = list(RAW_HEADER)
        reordered = {
            name: RAW_HEADER[name] for name in [*names[30:51], *names[:30], *names[51:]]
        }
        layouts = {
            "a.csv": (RAW_HEADER, csv.QUOTE_MINIMAL, self._n_rows // 3),
            "B 100%+é=.csv": (reordered, csv.QUOTE_MINIMAL, 40),
            "_all/quoted.csv.gz": (RAW_HEADER, csv.QUOTE_ALL, 40),
            "a.csv ": (
                {**RAW_HEADER, "x": "CF (a.b`c)", "y": "AGE", "z": "outcome"},
                0,
                40,
            ),
            "lacking.csv": (
                {name: RAW_HEADER[name] for name in names[1:]},
                csv.QUOTE_MINIMAL,
                5,
            ),
            "no records.csv": (RAW_HEADER, csv.QUOTE_MINIMAL, 0),
        }
        lines = []
        for file_name, (header, quoting, n_rows) in layouts.items():
            header_line, *records = format_export_records(
                [self._row() for _ in range(n_rows)], header, quoting
            )
            dirty_records = [
                self._mostly(
                    record,
                    ["", " ", "1,short", record + ",", record + ',"x\ny"', header_line],
                )
                for record in records
            ]
            lines += [
                (file_name, 5 + 2 * n, text)
                for n, text in enumerate([header_line, *dirty_records])
            ]
        self._random.shuffle(lines)
        return lines

    def _blocklist(self) -> list[tuple]:
        blocked_ids = self._random.sample(
            self._transactions[1:], len(self._transactions) // 20
        )
        return [
            (txn_id, None)
            for txn_id in [*blocked_ids, *blocked_ids[:5], None, "T5", " t6", "unknown"]
        ]

    def _assignments(self) -> list[tuple]:
        splits = ["dev", "dev", "cv", "cv", "cv", "test", "DEV", "holdout", None]
        students = [
            *self.STUDENTS[3:],
            *self._random.sample(self.STUDENTS, 15),
            "absent",
        ]
        return [
            ("shared", "dev"),
            *((student, self._random.choice(splits)) for student in students),
        ]

    def _events(self) -> list[tuple]:
        choice = self._random.choice
        perturb = self._mostly
        rows = [
            (
                choice(range(20)),
                perturb(
                    datetime(2024, 3, 10, choice([1, 2, 3]), 30, choice(range(60))),
                    [None],
                ),
                choice([1, 1, 1, 2, 3, None]),
                choice(["click", "error", "Error", "", None]),
                perturb(
                    choice(range(500)) / 100,
                    [None, float("nan"), float("inf"), -1e-9],
                    0.3,
                ),
            )
            for _ in range(300)
        ]
        return rows + rows[:30]
