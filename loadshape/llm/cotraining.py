"""Semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses only content features, and the other only metadata and layout features. In each round, both score
the full unlabelled corpus, and each is refitted with the other's high-confidence pseudo-labels. Held-out labels are
used to calibrate the two views, making their confidence comparable, and to weight them in the final score.

Texts are read once. Later passes scan a materialized feature table of a few hundred bytes per document, which is only
joined with ids and labels.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loadshape.llm import arrays, frames, logistic
from loadshape.llm.logistic import LogisticModel
from loadshape.llm.words import Words

VIEWS = ("content", "metadata")
METADATA_COLUMNS = ("source", "lang", "n_chars")

_WORD_BUCKETS = 128
_METADATA_BUCKETS = 256
# Character classes for the trigram features that capture writing style. All other bytes count as lowercase letters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 1
_CONTENT_WIDTH = _WORD_BUCKETS + _N_CLASSES**3 + 2
_L2_PENALTY = 0.05
_N_FOLDS = 3


def build_feature_views(
    docs: DataFrame, metadata_columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Materialize two feature views per row: ``content`` from the full text, and ``metadata`` from the given columns.

    The metadata view also includes layout features (line count and mean line length). Numeric columns are bucketed on a
    log scale, and a ``url`` column is expanded into host, top-level domain and path depth. Null text is treated as
    empty, and null metadata as its own category. Other columns are ignored.
    """
    n_lines = F.regexp_count(frames.sanitize_text(), F.lit("\n")) + 1
    layout = [
        _log_bucket(n_lines),
        _log_bucket(F.octet_length(frames.sanitize_text()) / n_lines),
    ]
    features = [
        *layout,
        *(
            feature
            for name in metadata_columns
            for feature in _metadata_features(docs, name)
        ),
    ]
    buckets = [
        F.pmod(F.hash(F.lit(i), feature), F.lit(_METADATA_BUCKETS))
        for i, feature in enumerate(features)
    ]
    views = {
        "content": frames.map_texts(content_features, "binary"),
        "metadata": F.array(*buckets),
    }
    features_df = docs.select(
        F.col("doc_id").cast("long"),
        *(view.alias(name) for name, view in views.items()),
    )
    return frames.materialize(features_df, "views")


def _metadata_features(docs: DataFrame, name: str) -> list[Column]:
    if name == "url":
        host, path = (F.try_parse_url(name, F.lit(part)) for part in ("HOST", "PATH"))
        return [
            host,
            F.substring_index(host, ".", -1),
            F.regexp_count(path, F.lit("/")),
        ]
    return [
        (
            _log_bucket(F.col(name))
            if isinstance(docs.schema[name].dataType, NumericType)
            else F.col(name)
        )
    ]


def _log_bucket(value: Column) -> Column:
    return F.floor(2 * F.log1p(F.abs(value.cast("double"))))


def content_features(texts: pa.Array) -> pa.Array:
    """Encode relative frequencies of hashed words, character-class trigrams and repeated words as sqrt-scaled bytes."""
    words = Words(texts)

    def frequencies(buckets: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
        bin_ids = np.repeat(width * np.arange(len(texts)), np.diff(offsets)) + buckets
        return (
            np.bincount(bin_ids, minlength=len(texts) * width).reshape(-1, width)
            / np.diff(offsets).clip(1)[:, None]
        )

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    trigrams = shifted = byte_to_class[words.data]
    last_byte_indices = words.byte_offsets[words.byte_offsets > 0] - 1
    for _ in range(2):
        shifted = np.roll(shifted, -1)
        shifted[last_byte_indices] = 0
        trigrams = trigrams * np.uint8(_N_CLASSES) + shifted

    hashes = words.hashes()
    doc_word_keys = hashes + arrays.offsets_to_row_indices(words.offsets).astype(
        np.uint64
    )
    is_repeat = np.ones(len(words), bool)
    is_consecutive_repeat = np.zeros(len(words), bool)
    is_repeat[arrays.first_occurrence_indices(arrays.factorize(doc_word_keys))] = False
    is_consecutive_repeat[1:] = doc_word_keys[1:] == doc_word_keys[:-1]
    blocks = [
        frequencies(
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
            words.offsets,
            _WORD_BUCKETS,
        ),
        frequencies(trigrams, words.byte_offsets, _N_CLASSES**3),
        *(
            frequencies(flags, words.offsets, 2)[:, 1:]
            for flags in (is_repeat, is_consecutive_repeat)
        ),
    ]
    return pa.array(
        [
            row.tobytes()
            for row in np.rint(255 * np.sqrt(np.hstack(blocks))).astype(np.uint8)
        ],
        pa.binary(),
    )


def _to_feature_matrix(column: pa.Array) -> np.ndarray:
    """Decode a stored feature view into a dense matrix."""
    if pa.types.is_list(column.type):
        matrix = np.zeros((len(column), _METADATA_BUCKETS), np.float32)
        matrix[
            column.value_parent_indices().to_numpy(), column.flatten().to_numpy()
        ] = 1
        return matrix
    return arrays.strings_to_bytes(column)[0].reshape(-1, _CONTENT_WIDTH) / np.float32(
        255
    )


@dataclass(frozen=True)
class CoTrainedClassifier:
    """One calibrated model per view, plus a stacking model that combines their log-odds.

    ``pseudo_labels`` holds the number of pseudo-labelled examples each view was trained on.
    """

    views: dict[str, LogisticModel]
    combination: LogisticModel
    pseudo_labels: dict[str, int]

    def score(self, features_df: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return per-view and combined probabilities of good quality for every input row, regardless of id."""
        scored = self.with_scores(features_df).drop(*VIEWS)
        return scored.withColumn("kept", F.col("score") >= min_score)

    def with_scores(self, features_df: DataFrame) -> DataFrame:
        view_models = self.views
        meta_model = self.combination
        names = [*(f"{view}_score" for view in VIEWS), "score"]

        def predict_proba(content: pa.Array, metadata: pa.Array) -> pa.Array:
            inputs = {"content": content, "metadata": metadata}
            margins = np.column_stack(
                [
                    view_models[view].margins(_to_feature_matrix(inputs[view]))
                    for view in VIEWS
                ]
            )
            columns = [*margins.T, meta_model.margins(margins)]
            return pa.StructArray.from_arrays(
                [logistic.sigmoid(column) for column in columns], names
            )

        score_udf = F.arrow_udf(
            predict_proba, ", ".join(f"{name} double" for name in names)
        ).asNondeterministic()
        return frames.with_struct_fields(features_df, score_udf(*VIEWS), names)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters, which also bound the number of rows collected to the driver.

    Training uses at most ``max_labelled`` labelled documents and runs for ``exchanges`` rounds. In each round, a view
    pseudo-labels documents whose predicted class probability is at least ``confidence``. Up to ``max_pseudo_labels``
    per class are randomly sampled and added to the other view's training set.
    """

    exchanges: int = 3
    confidence: float = 0.95
    max_labelled: int = 5_000
    max_pseudo_labels: int = 500

    def fit(
        self, features_df: DataFrame, labels: DataFrame, label_column: str = "quality"
    ) -> CoTrainedClassifier:
        """Fit to ``label_column`` (1 = good, 0 = bad). Scores are constant with one class, and 0.5 with no labels."""
        sample = frames.sample_labelled_docs(
            features_df, labels, label_column, self.max_labelled
        )
        deduplicated = sample.groupBy("doc_id", "label").agg(
            F.max(F.struct(*VIEWS)).alias("views")
        )
        examples = deduplicated.select("doc_id", "label", "views.*").toArrow()
        examples = examples.sort_by(
            [("label", "ascending"), ("doc_id", "ascending")]
        ).drop_columns("doc_id")

        labelled_ids = labels.filter(F.col(label_column).isNotNull()).select(
            F.col("doc_id").cast("long")
        )
        unlabelled = frames.materialize(
            frames.size_aware_join(features_df, labelled_ids, ["doc_id"], "left_anti"),
            "unlabelled",
        )
        pseudo_labels = dict.fromkeys(VIEWS, examples[:0])
        classifier = _fit_views(examples, pseudo_labels)
        for iteration in range(self.exchanges):
            candidates = self._confident_pages(
                classifier.with_scores(unlabelled), iteration
            )
            for view in VIEWS:
                other_view_rows = candidates.filter(pc.field("view") != view).select(
                    examples.column_names
                )
                pseudo_labels[view] = pa.concat_tables(
                    [pseudo_labels[view], other_view_rows.cast(examples.schema)]
                )
            classifier = _fit_views(examples, pseudo_labels)
        return classifier

    def _confident_pages(self, scored: DataFrame, seed: int) -> pa.Table:
        """Sample confident pseudo-labels per ``view`` and class, using one pass to count and one to draw uniformly."""
        view_scores = F.array(
            *(
                F.struct(F.lit(v).alias("view"), F.col(f"{v}_score").alias("chance"))
                for v in VIEWS
            )
        )
        predictions = scored.select("doc_id", *VIEWS, F.inline(view_scores)).withColumn(
            "label", F.col("chance") > 0.5
        )
        confident = predictions.filter(
            F.greatest("chance", 1 - F.col("chance")) >= self.confidence
        )
        fraction = F.lit(0.0)
        for view, label, count in confident.groupBy("view", "label").count().collect():
            in_group = (F.col("view") == view) & (F.col("label") == label)
            fraction = F.when(in_group, self.max_pseudo_labels / count).otherwise(
                fraction
            )
        draw = F.xxhash64(F.lit(seed), "doc_id", "content") / 2.0**64 + 0.5
        sampled = (
            confident.filter(draw < fraction)
            .select("view", "label", *VIEWS, draw.alias("draw"))
            .distinct()
        )
        ranked = sampled.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("view", "label").orderBy("draw")),
        )
        return (
            ranked.filter(F.col("place") <= self.max_pseudo_labels)
            .toArrow()
            .sort_by("draw")
        )


def _fit_views(
    examples: pa.Table, pseudo_labels: dict[str, pa.Table]
) -> CoTrainedClassifier:
    """Fit each view on the true labels plus its pseudo-labels, then calibrate and stack on out-of-fold margins."""
    labels = examples["label"].to_numpy()
    view_models = {}
    calibrated_margins = []
    for view in VIEWS:
        model, oof_margins = _cross_fit(
            pa.concat_tables([examples, pseudo_labels[view]]), view, len(examples)
        )
        calibrator = logistic.fit(oof_margins[:, None], labels, _L2_PENALTY)
        view_models[view] = LogisticModel(
            calibrator.weights * model.weights,
            float(calibrator.margins(np.array([model.intercept]))),
        )
        calibrated_margins.append(calibrator.margins(oof_margins[:, None]))
    meta_model = logistic.fit(np.column_stack(calibrated_margins), labels)
    return CoTrainedClassifier(
        view_models,
        meta_model,
        {view: len(rows) for view, rows in pseudo_labels.items()},
    )


def _cross_fit(
    examples: pa.Table, view: str, n_labelled: int
) -> tuple[LogisticModel, np.ndarray]:
    """Cross-fit with folds over the first ``n_labelled`` rows. Return the averaged model and out-of-fold margins."""
    features = _to_feature_matrix(examples[view].combine_chunks())
    labels = examples["label"].to_numpy()
    models, oof_margins = [], np.zeros(n_labelled)
    for fold in (slice(start, n_labelled, _N_FOLDS) for start in range(_N_FOLDS)):
        models.append(
            logistic.fit(
                np.delete(features, fold, axis=0), np.delete(labels, fold), _L2_PENALTY
            )
        )
        oof_margins[fold] = models[-1].margins(features[fold])
    weights, intercepts = zip(
        *((model.weights, model.intercept) for model in models), strict=True
    )
    return (
        LogisticModel(np.mean(weights, axis=0), float(np.mean(intercepts))),
        oof_margins,
    )
