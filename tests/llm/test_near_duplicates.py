from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.corpora import apply_random_edits, generate_text, split_words
from tutorprep.llm.arrays import splitmix64
from tutorprep.llm.partenum import Signatures


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[i : i + width]) for i in starts}


def links(rows, width, threshold_pct):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            yield left_id, right_id


def corpus():
    """Build a large near-threshold cluster, an edit chain, boilerplate-heavy and short texts."""
    texts = [
        apply_random_edits(generate_text(1, 150), seed % 6, seed) for seed in range(90)
    ]
    texts.append(generate_text(2, 200))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], 2, seed))
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 160)
    ]
    texts += [generate_text(seed, seed % 7 + 1, vocabulary=2) for seed in range(40)]
    return list(
        enumerate([*texts, "ONE Two", "one\ntwo", "É", "é", None, "", " ", None])
    )


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 300), st.sampled_from(["1", "9/10", "4/5", "1/2"]), st.randoms())
def test_similar_sets_share_a_signature(size, ratio, rng):
    threshold = Fraction(ratio)
    max_diff = int(size * (1 - threshold) / threshold)
    n_left_only = rng.randint(0, max_diff)
    elements = splitmix64(
        np.arange(size + max_diff, dtype=np.uint64) + np.uint64(rng.getrandbits(60))
    )
    signatures = Signatures(
        [elements[: size + n_left_only], elements[n_left_only:]], threshold
    )
    counts = Counter(signatures.values.ravel().tolist())
    # Inflate the frequencies, since any number of other sets may share a signature.
    frequencies = [
        counts[value] + value % 3 for value in signatures.values.ravel().tolist()
    ]
    set_ids, values, _ = signatures.rarest(np.array(frequencies))
    assert set(values[set_ids == 0]) & set(values[set_ids == 1])
