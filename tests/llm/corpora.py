"""Small test corpora. All texts are synthetic."""

import re
from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "lot row key digest rank group spans score kept length offset text_id shard size".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return the text after ``n_edits`` random word insertions, deletions or substitutions."""
    rng, words = Random(seed), text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[pos : pos + (edit_type > 0)] = [f"new{seed}x{i}"] * (edit_type < 2)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, a null ID, and a duplicate."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "één woord 😀 \x00  "),
        (9005, generate_text(9005, 60_000)),
        (9006, "x" * 300_000),
        (9007, generate_text(9007, 30)),
        (9007, generate_text(9007, 30)),
        (None, generate_text(9008, 30)),
    ]
