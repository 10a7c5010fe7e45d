"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. The model stores one log probability per language
and hash slot, so its size is independent of the corpus size. For inference, it is broadcast and
multiplied by the sparse n-gram counts of each batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, struct

from tutorprep.llm.arrays import find_runs
from tutorprep.llm.words import iter_text_slices, make_text_udf

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_MAX_NGRAM_LENGTH = 3
_CHUNK_CHARS = 1 << 17
_SPACE = ord(" ")
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_ASCII_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else _SPACE for byte in range(256)
)


def _count_ngrams(texts: pa.Array, slot_bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse n-gram counts as (text index, slot, count) arrays, ordered by text.

    A long text may span several yields. Texts are lowercased, and each run of non-letter ASCII
    characters is collapsed to a single space.
    """
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    padded = [
        f" {text.translate(_ASCII_NON_ALPHA_TO_SPACE).decode()} " for text in lowered
    ]
    chars = np.frombuffer("\0".join(padded).encode("utf-32-le"), np.uint32)
    chars = chars[np.append(True, (chars[1:] != _SPACE) | (chars[:-1] != _SPACE))]
    first_text_index = 0
    for start in range(0, len(chars), _CHUNK_CHARS):
        chunk = chars[start : start + _CHUNK_CHARS + _MAX_NGRAM_LENGTH - 1]
        text_indices = first_text_index + np.cumsum(chunk[:_CHUNK_CHARS] == 0)
        first_text_index = text_indices[-1]
        key_type = np.min_scalar_type((int(text_indices[-1]) + 1) << slot_bits)
        key_prefixes = text_indices.astype(key_type) << slot_bits
        chunk = np.pad(chunk, (0, _MAX_NGRAM_LENGTH))
        hashes = np.ones(len(key_prefixes), np.uint32)
        is_complete = np.ones(len(key_prefixes), bool)
        keys = []
        for offset in range(_MAX_NGRAM_LENGTH):
            next_chars = chunk[offset : offset + len(key_prefixes)]
            hashes = (hashes ^ (hashes >> 15) ^ next_chars) * _HASH_FACTOR
            is_complete &= next_chars != 0
            keys.append((key_prefixes | (hashes >> (32 - slot_bits)))[is_complete])
        sorted_keys = np.sort(np.concatenate(keys))
        run_starts, counts = find_runs(sorted_keys)
        distinct_keys = sorted_keys[run_starts].astype(np.int64)
        yield distinct_keys >> slot_bits, distinct_keys & ((1 << slot_bits) - 1), counts


def _count_partition_ngrams(
    languages: list[str], slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(languages) << slot_bits, np.int64)
    for batch in batches:
        labels = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        for texts in iter_text_slices(batch["text"]):
            for text_indices, slots, counts in _count_ngrams(texts, slot_bits):
                np.add.at(totals, labels[text_indices] << slot_bits | slots, counts)
            labels = labels[len(texts) :]
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "count": totals[cells]})


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model. ``log_probabilities`` has a row per language and a column per slot."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and its posterior probability, ``score``."""
        class_names = np.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        slot_bits = self.log_probabilities.shape[1].bit_length() - 1
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)

        def predict(texts: pa.Array) -> pa.Array:
            scores = np.tile(log_priors, (len(texts), 1))
            for text_indices, slots, counts in _count_ngrams(texts, slot_bits):
                run_starts = find_runs(text_indices)[0]
                weights = counts.astype(np.float64)
                for language_index, log_probs in enumerate(broadcast_log_probs.value):
                    scores[text_indices[run_starts], language_index] += np.add.reduceat(
                        log_probs[slots] * weights, run_starts
                    )
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = np.array(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            predictions = class_names[np.where(has_letter, scores.argmax(axis=1), -1)]
            return pa.StructArray.from_arrays(
                [predictions, posterior * has_letter], ["lang_pred", "score"]
            )

        return make_text_udf(predict, "lang_pred string, score double")(
            make_valid_utf8(text)
        )


def train_language_model(
    docs: DataFrame, slot_bits: int = 17, smoothing: float = 0.5
) -> LanguageModel:
    """Train on all rows with non-null ``text`` and ``lang``, without deduplicating them.

    Raises ``ValueError`` if the number of languages times ``2 ** slot_bits`` exceeds
    ``MAX_MODEL_CELLS``, which limits the size of the broadcast.
    """
    labelled_df = docs.select(make_valid_utf8("text").alias("text"), "lang").dropna()
    max_languages = MAX_MODEL_CELLS >> slot_bits
    doc_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit the model; lower slot_bits"
        )
    languages = sorted(doc_counts)
    counts = np.zeros((len(languages), 1 << slot_bits))
    if not languages:
        return LanguageModel([], np.empty(0), counts)

    count_partition = partial(_count_partition_ngrams, languages, slot_bits)
    partition_counts_df = labelled_df.mapInArrow(
        count_partition, "cell long, count long"
    )
    cell_counts = partition_counts_df.groupBy("cell").sum("count").toArrow()
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    # Zero out slots unseen in training; otherwise smoothing favours the language with least data.
    is_seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * is_seen.sum()
    log_probabilities = np.log((counts + smoothing) / totals) * is_seen
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(languages, log_priors, log_probabilities.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, predicted from the full ``text`` only.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Ties are broken alphabetically by language.
    """
    prediction = model.prediction(docs.sparkSession, col("text"))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged.

    An empty model cannot score texts, so in that case only rows without any letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.prediction(docs.sparkSession, col("text"))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
