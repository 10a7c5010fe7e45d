"""Quality rules, run as a cascade that stops at the first rule a text breaks.

A trial on a sample measures what each rule costs and which texts it rejects. The cascade then
takes, again and again, the rule that rejects most of the remaining texts per second. The order
changes how fast texts are judged and which rule is named, never which texts are kept.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tutorprep.llm.words import WHITE_SPACE, make_text_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


class Text:
    """The measures of one text, each computed when it is first asked for. Null counts as empty."""

    def __init__(self, data: bytes | None):
        self.data = data or b""

    def count(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> Counter[bytes]:
        """How often each line that has a word occurs."""
        return Counter(line for line in self.data.split(b"\n") if line.strip())

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The code points within words."""
        return len(self.data.translate(None, WHITE_SPACE).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @property
    def n_dup_lines(self) -> int:
        """The lines with a word that equal an earlier line."""
        return self.lines.total() - len(self.lines)

    @cached_property
    def n_repeat_words(self) -> int:
        """The words in windows of five that the text has twice or more, the first included."""
        windows = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        starts = [start for start, window in enumerate(windows) if counts[window] > 1]
        return REPEAT_WINDOW + sum(
            min(b - a, REPEAT_WINDOW) for a, b in zip(starts, starts[1:])
        )


QualityRule = Callable[[Text], bool]


def too_short(text: Text) -> bool:
    return text.n_words < 10


def repeats_phrases(text: Text) -> bool:
    return 100 * text.n_repeat_words > 20 * text.n_words


def repeats_lines(text: Text) -> bool:
    repeated = sum(len(line) * (count - 1) for line, count in text.lines.items())
    return 100 * repeated > 20 * len(text.data)


def full_of_symbols(text: Text) -> bool:
    return 100 * text.n_symbols > 4 * len(text.data)


def shouts(text: Text) -> bool:
    return 100 * text.count(string.ascii_uppercase.encode()) > 30 * len(text.data)


def mostly_digits(text: Text) -> bool:
    return 100 * text.count(string.digits.encode()) > 50 * len(text.data)


def odd_word_length(text: Text) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 20 * text.n_words


QUALITY_RULES = (
    too_short,
    repeats_phrases,
    repeats_lines,
    full_of_symbols,
    shouts,
    mostly_digits,
    odd_word_length,
)


class Trial(NamedTuple):
    """The sampled texts that break the same rules, and the seconds that each rule spent on them."""

    broken: Sequence[bool]
    n_texts: int
    seconds: Sequence[float]


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 2000
) -> list[Trial]:
    """Run every rule alone on about ``sample_rows`` texts, drawn evenly from the whole table."""

    def try_all(texts: pa.Array) -> pa.Array:
        outcomes = []
        for data in texts.cast(pa.large_binary()).to_pylist():
            broken, seconds = [], []
            for rule in rules:
                began = time.perf_counter()
                broken.append(bool(rule(Text(data))))
                seconds.append(time.perf_counter() - began)
            outcomes.append({"broken": broken, "seconds": seconds})
        return pa.array(outcomes)

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trial = make_text_udf(try_all, "broken array<boolean>, seconds array<double>")(
        "text"
    )
    seconds = array(*(F.sum(col("seconds")[place]) for place in range(len(rules))))
    outcomes = sample.select(trial.alias("trial")).select("trial.*")
    return [
        Trial(*row)
        for row in outcomes.groupBy("broken").agg(F.count("*"), seconds).collect()
    ]


def order_rules(
    rules: Sequence[QualityRule], trials: Sequence[Trial]
) -> list[QualityRule]:
    """Order by rejections per second among the texts still left; the cheaper rule wins a tie."""
    waiting, left, ordered = list(range(len(rules))), trials, []

    def merit(place: int) -> tuple[float, float]:
        rejected = sum(trial.n_texts for trial in left if trial.broken[place])
        seconds = sum(trial.seconds[place] for trial in left or trials)
        return rejected / max(seconds, 1e-9), -seconds

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        ordered.append(rules[best])
        left = [trial for trial in left if not trial.broken[best]]
    return ordered


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``broken_rule`` and the whole-number measures of ``Text`` named in ``report``.

    Columns of these names are replaced. Every row is judged alone, on its whole ``text``; a null or
    empty one is too short. ``broken_rule`` is the first broken rule in the measured order, which
    may differ between runs.
    """
    cascade = (
        order_rules(rules, profile_rules(docs, rules, sample_rows)) if rules else []
    )

    def judge(texts: pa.Array) -> pa.Array:
        verdicts = []
        for text in map(Text, texts.cast(pa.large_binary()).to_pylist()):
            broken = next((rule.__name__ for rule in cascade if rule(text)), None)
            verdicts.append(
                (*(getattr(text, name) for name in report), broken is None, broken)
            )
        return pa.array(verdicts, fields)

    measures = [(name, pa.int64()) for name in report]
    fields = pa.struct([*measures, ("kept", pa.bool_()), ("broken_rule", pa.string())])
    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean, broken_rule string"]
    )
    verdict = make_text_udf(judge, schema)("text")
    return docs.withColumns({field.name: verdict[field.name] for field in fields})
