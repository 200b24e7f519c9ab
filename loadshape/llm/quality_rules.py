"""Quality rules: two fixed thresholds, followed by gradient-boosted trees over per-document statistics.

Features with a clear direction have monotonic constraints, so more symbols, capitals, exclamation marks or repetition
can never raise a score, even with noisy labels. Scoring runs in one pass with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm import arrays, frames, logistic
from loadshape.llm.boosting import BoostingConfig, TreeArrays
from loadshape.llm.words import Words, is_whitespace, ngram_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Each feature is a ratio of two counts, given as (numerator, denominator, monotonic constraint on the score).
FEATURES = {
    "words": ("n_words", "one", 0),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "digit_share": ("n_digits", "word_chars", 0),
    "distinct_word_share": ("n_distinct_words", "n_words", +1),
    "symbol_share": ("n_symbols", "word_chars", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "exclamation_share": ("n_exclamations", "n_words", -1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", -1),
    "repeated_phrase_share": ("n_repeat_words", "n_words", -1),
    "doubled_word_share": ("n_doubled_words", "n_words", -1),
}
_CHARACTER_COUNTS = {
    "n_symbols": SYMBOLS,
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
    "n_exclamations": "!",
}


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_labelled: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> TreeArrays:
    """Fit the trees on at most ``max_labelled`` documents, where ``label_column`` is 1 for good and 0 for bad.

    With only one class present, the model is constant. With no examples, it accepts everything.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            features(counts(texts)).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
        )

    sample_df = frames.sample_labelled_docs(
        docs.select("doc_id", "text"), labels, label_column, max_labelled
    )
    features_df = sample_df.select(
        "doc_id",
        "label",
        frames.map_texts(extract_features, "array<double>").alias("features"),
    )
    table = (
        features_df.groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return boosting.fit(
        feature_matrix,
        table["label"].to_numpy(),
        [constraint for _, _, constraint in FEATURES.values()],
    )


def evaluate_quality(
    docs: DataFrame, model: TreeArrays, min_score: float = 0.5
) -> DataFrame:
    """Add the main :func:`counts`, a quality score and pass/fail flags to every row.

    ``base_failed`` flags text with fewer than ten words (including null or empty text) or with over 20% of its words in
    repeated n-grams. ``score`` is the predicted probability that the text is good. ``kept`` is true if the text passes
    the base rules and scores at least ``min_score``. Ids are not used, so rows with null or duplicate ids are processed
    normally. Existing columns with these names are overwritten, and empty input produces empty output.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        text_counts = counts(texts)
        score = logistic.sigmoid(model.margins(features(text_counts)))
        return pa.StructArray.from_arrays(
            [*(text_counts[name] for name in REPORTED_COUNTS), score],
            [*REPORTED_COUNTS, "score"],
        )

    counts_schema = ", ".join(f"{name} long" for name in REPORTED_COUNTS)
    scored_df = frames.with_struct_fields(
        docs,
        frames.map_texts(score_texts, f"{counts_schema}, score double"),
        [*REPORTED_COUNTS, "score"],
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return scored_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def filter_by_quality(
    docs: DataFrame, model: TreeArrays, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only their original columns."""
    return (
        evaluate_quality(
            docs.select(F.struct("*").alias("row"), "text"), model, min_score
        )
        .filter("kept")
        .select("row.*")
    )


def features(text_counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix, with one row of ``FEATURES`` per text."""
    text_counts = {**text_counts, "one": 1}
    return np.column_stack(
        [
            text_counts[numerator] / np.maximum(text_counts[denominator], 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the words, characters and lines of each text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts the words in 5-grams that repeat within the text, including the first occurrence.
    """
    words = Words(texts)
    return {
        "n_words": words.counts,
        **_character_counts(words),
        **_repetition_counts(words),
        **_line_counts(texts),
    }


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets))

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_COUNTS.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    byte_classes = byte_to_class[words.data]
    is_space_or_continuation = is_whitespace(words.data) | (words.data >> 6 == 0b10)
    class_counts = {
        name: count_per_text(byte_classes == class_id)
        for class_id, name in enumerate(_CHARACTER_COUNTS, 1)
    }
    return {
        "word_chars": np.diff(words.byte_offsets)
        - count_per_text(is_space_or_continuation),
        **class_counts,
    }


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    # Salt each word hash with its text index so that words only match within the same text.
    text_idx = arrays.offsets_to_row_indices(words.offsets)
    hashes = arrays.mix64(words.hashes() + text_idx.astype(np.uint64))
    starts, _ = words.windows(REPEAT_WINDOW)
    ngram_codes = arrays.factorize(ngram_hashes(hashes, starts, REPEAT_WINDOW))
    repeat_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    positions = {
        "n_repeat_words": np.flatnonzero(
            arrays.coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
            )
        ),
        "n_distinct_words": arrays.first_occurrence_indices(arrays.factorize(hashes)),
        "n_doubled_words": np.flatnonzero(hashes[1:] == hashes[:-1]),
    }
    return {
        name: np.diff(np.searchsorted(word_idx, words.offsets))
        for name, word_idx in positions.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_idx = pc.list_parent_indices(lines_by_text).to_numpy()[has_word]
    keys = text_idx * len(lines) + arrays.factorize(lines)[has_word]
    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_distinct = np.bincount(
        text_idx[arrays.first_occurrence_indices(arrays.factorize(keys))],
        minlength=len(texts),
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
