from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from tutorprep.llm import language
from tutorprep.llm.language import identify_language, train_language_model

WORDS_BY_LANGUAGE = {
    "de": "der die und nicht schön über zeit werden gleich durch mädchen",
    "en": "the and with which through would thing water should their",
    "ru": "это быть который время человек только говорить очень",
    "zh": "我们 没有 什么 时候 可以 知道 中国 问题",
}


def generate_sentences(seed, count):
    rng = Random(seed)
    return [
        (
            doc_id,
            " ".join(
                rng.choices(WORDS_BY_LANGUAGE[lang].split(), k=rng.randint(3, 20))
            ),
            lang,
        )
        for doc_id, lang in enumerate(
            rng.choices(list(WORDS_BY_LANGUAGE), [1, 8, 1, 1], k=count)
        )
    ]


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    def aggregate_counts():
        totals = Counter()
        for chunk in language._count_ngrams(
            pa.array(["Ab, ab!", None, "schön", "x" * 30]), 17
        ):
            for doc_idx, bucket, count in zip(*chunk):
                totals[doc_idx, bucket] += count
        return totals

    baseline = aggregate_counts()
    monkeypatch.setattr(language, "_CHUNK_CHARS", 4)
    assert aggregate_counts() == baseline
    assert (
        sum(count for (doc_idx, _), count in baseline.items() if doc_idx == 0)
        == 7 + 6 + 5
    )
