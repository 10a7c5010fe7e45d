from hypothesis import given
from hypothesis import strategies as st
from tests.llm.corpora import generate_text, split_words
from tutorprep.llm.quality import Text, Trial, order_rules

# Synthetic low-quality texts. Each violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeats_phrases": f"{generate_text(2, 12)} {generate_text(3, 30)} {generate_text(2, 12)}",
    "repeats_lines": "\nClick here to continue\n".join(
        generate_text(seed, 5) for seed in range(20)
    ),
    "full_of_symbols": generate_text(4, 40).replace(" ", "### "),
    "shouts": generate_text(5, 40).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1040))),
    "odd_word_length": " ".join("abcdefghijklmnopqrstuvwxyz"),
}


@given(
    st.lists(
        st.sampled_from(["a ", "a ", "a\n", "é#", "\n", "\r", "\x0b", "\x1c", "\xa0"])
    )
)
def test_text_metrics_match_brute_force(parts):
    text = "".join(parts) * 2
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(5)
    }
    metrics = Text(text.encode())
    assert (metrics.n_words, metrics.word_chars) == (len(words), len("".join(words)))
    assert metrics.n_symbols == text.count("#")
    assert metrics.n_dup_lines == len(lines) - len(set(lines))
    assert metrics.n_repeat_words == len(repeated_positions)


def test_orders_rules_by_rejections_per_second_on_remaining_texts():
    profiles = [
        Trial([True, True, False], 50, [50, 100, 150]),
        Trial([False, False, True], 10, [10, 20, 30]),
        Trial([False, False, False], 40, [40, 80, 120]),
    ]
    assert order_rules(["cheap", "redundant", "dear"], profiles) == [
        "cheap",
        "dear",
        "redundant",
    ]
