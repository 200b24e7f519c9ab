"""Detect and redact PII by scoring candidates with gradient-boosted trees, using only built-in Spark functions.

Strict patterns produce the *base* spans, which are always accepted. High-recall patterns generate additional,
overlapping candidates. Boosted trees, compiled to a SQL expression, score each candidate on its format and context, and
a per-kind threshold on the calibrated score selects the redactions. Rows are processed in one pass with no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm import frames, logistic, spans
from loadshape.llm.boosting import BoostingConfig, TreeArrays
from loadshape.llm.pii_examples import PII_KEYWORDS, NON_PII_KEYWORDS

# Lookbehinds and possessive quantifiers don't affect the matches. They keep runtime linear and stack depth constant on
# very long runs.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_NAME = r"[\p{L}0-9-]{1,63}+"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
# Street address formats (house number and street) in English, French, Spanish and German.
_PROPER = r"\p{Lu}[\p{L}-]{1,30}+"
_PARTICLES = r"(?: (?i:de|des|du|del|la|los|las)){0,2}"
_STREET_PATTERNS = (
    rf"[0-9]{{1,5}}[A-Za-z]?(?: {_PROPER}){{1,3}} (?i:street|st|road|rd|avenue|ave|lane|drive|boulevard)",
    rf"[0-9]{{1,4}},? (?i:rue|avenue|boulevard|chemin){_PARTICLES}(?: {_PROPER}){{1,2}}",
    rf"(?i:calle|avenida|paseo){_PARTICLES}(?: {_PROPER}){{1,2}},? [0-9]{{1,4}}",
    r"\p{Lu}[\p{L}-]{2,30}(?i:straße|strasse|str\.|weg|gasse|allee) [0-9]{1,3}[a-z]?",
)
CANDIDATE_PATTERNS = {
    "email": r"(?i)(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+"
    rf"(?:(?:@| ?[\[(]at[\])] ?){_NAME}(?:(?:\.|{_DOT}){_NAME}){{1,5}}| at {_NAME}(?:{_DOT}{_NAME}){{1,5}})",
    "ip": r"(?i)(?<![0-9a-z:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![0-9a-z])",
    "card": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])",
    "phone": r"(?<![0-9\p{L}])(?:\([0-9]{2,5}\)|[0-9]{2})(?:[ ./-]?[0-9]){5,11}(?![0-9\p{L}])",
    "iban": r"(?<![0-9\p{L}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})"
    r"(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: ?[0-9]{1,3})?",
    "national_id": r"(?<![0-9\p{L}])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9\p{L}])",
    "birth_date": r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
    "secret": r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[\w+-]{16,}+={0,2}",
    "address": rf"(?<![0-9\p{{L}}])(?:{'|'.join(_STREET_PATTERNS)})(?![0-9\p{{L}}])",
}
PII_KINDS = tuple(CANDIDATE_PATTERNS)

# Short words allowed between a context keyword and its value.
_FILLER_WORDS = "no|nr|number|id|is|at|on|me|am|el"
_IPV4_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class SpanModel:
    """Candidate span classifier: boosted trees, probability calibration and per-kind probability thresholds."""

    forest: TreeArrays
    calibration: logistic.LogisticModel
    thresholds: dict[str, float]

    def accepts_sql(self, features: str) -> str:
        """Return a SQL predicate on a feature array that starts with the kind's 1-based index in ``PII_KINDS``."""
        margin = self.forest.margin_sql(
            [f"{features}[{k}]" for k in range(self.forest.feature.max(initial=0) + 1)]
        )
        slope = float(self.calibration.weights[0])
        intercept = self.calibration.intercept
        thresholds = ", ".join(f"{self.thresholds[kind]!r}D" for kind in PII_KINDS)
        probability = f"1 / (1 + exp(-({slope!r}D * ({margin}) + {intercept!r}D)))"
        return f"{probability} >= element_at(array({thresholds}), int({features}[0]))"


def train(
    examples: DataFrame,
    false_negative_cost: float = 3.0,
    max_candidates: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(trees=30, depth=5, rate=0.5),
) -> SpanModel:
    """Train on up to ``max_candidates`` from rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    A third of the candidates are held out to calibrate the score and choose each kind's minimum-cost threshold.
    ``false_negative_cost`` is the cost of a missed span relative to a false positive.
    """
    candidates = examples.select(
        "spans",
        F.explode(spans.find_matches(frames.sanitize_text(), CANDIDATE_PATTERNS)).alias(
            "found"
        ),
    )
    candidate = F.col("found")

    def matches_candidate(span: Column) -> Column:
        intersection = F.least(span["end"], candidate["end"]) - F.greatest(
            span["start"], candidate["start"]
        )
        union = F.greatest(span["end"], candidate["end"]) - F.least(
            span["start"], candidate["start"]
        )
        return (span["kind"] == candidate["kind"]) & (intersection >= 0.8 * union)

    # Redacting a fragment of a labelled span is harmless, so fragments are neither positive nor negative examples.
    def contains_candidate(span: Column) -> Column:
        is_within = (span["start"] <= candidate["start"]) & (
            candidate["end"] <= span["end"]
        )
        return is_within & (
            candidate["end"] - candidate["start"] < span["end"] - span["start"]
        )

    label, is_fragment = (
        F.exists("spans", predicate).eqNullSafe(True)
        for predicate in (matches_candidate, contains_candidate)
    )
    labelled_df = candidates.filter(label | ~is_fragment).withColumn("label", label)
    features_df = labelled_df.select(
        F.xxhash64(candidate).alias("draw"),
        "label",
        F.array(*_extract_features(candidate)).alias("features"),
    )
    rows = features_df.orderBy("draw", "label").limit(max_candidates).collect()
    if not rows:
        raise ValueError("the examples hold no candidate span to learn from")
    features = np.array([row.features for row in rows])
    labels = np.array([row.label for row in rows])
    n_holdout = len(rows) // 3
    forest = boosting.fit(features[n_holdout:], labels[n_holdout:])
    margins = forest.margins(features[:n_holdout])[:, None]
    holdout_labels = labels[:n_holdout]
    kind_indices = features[:n_holdout, 0]
    calibration = logistic.fit(margins, holdout_labels)
    probabilities = logistic.sigmoid(calibration.margins(margins))
    thresholds = {
        kind: _min_cost_threshold(
            probabilities[kind_indices == i],
            holdout_labels[kind_indices == i],
            false_negative_cost,
        )
        for i, kind in enumerate(PII_KINDS, 1)
    }
    return SpanModel(forest, calibration, thresholds)


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum under perfect calibration."""

    def cost(threshold: float) -> tuple[float, float]:
        predicted = probabilities >= threshold
        return false_negative_cost * (labels & ~predicted).sum() + (
            predicted & ~labels
        ).sum(), abs(threshold - 1 / (1 + false_negative_cost))

    return min((percent / 100 for percent in range(5, 100, 5)), key=cost)


def with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column (``kind``, ``start``, ``end``, ``is_base``), ordered by ``PII_KINDS`` and start.

    Accepted candidates nested in another span are dropped. Null or empty text has no spans. Ids are not used, so rows
    with null or duplicate ids are processed normally. An existing ``spans`` column is overwritten, and empty input
    produces empty output.
    """

    def find_spans(text: Column) -> Column:
        # Prefilter: every pattern requires one of these, so most prose skips the full pattern matching.
        may_contain_pii = text.rlike(r"[0-9@\[(]| (?i:dot) |:[:a-fA-F]")
        base_spans = F.transform(
            F.filter(spans.find_matches(text, BASE_PATTERNS), _is_valid),
            lambda match: _to_sortable_span(match, True),
        )
        candidates = F.transform(
            spans.find_matches(text, CANDIDATE_PATTERNS),
            lambda match: F.struct(
                _to_sortable_span(match, False).alias("span"),
                F.array(*_extract_features(match)).alias("features"),
            ),
        )
        return F.when(
            may_contain_pii,
            F.struct(base_spans.alias("base"), candidates.alias("candidates")),
        )

    accepted_sql = f"filter(found.candidates, candidate -> {model.accepts_sql('candidate.features')}).span"
    sorted_spans = F.expr(
        f"flatten(transform(array_compact(spans), found -> array_sort(concat(found.base, {accepted_sql}))))"
    )
    matches_df = docs.withColumn(
        "spans", F.transform(F.array(frames.sanitize_text()), find_spans)
    )
    return matches_df.withColumn(
        "spans", spans.with_running_max_end(sorted_spans, _drop_nested_spans)
    )


def redact(
    docs: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with ``[KIND]``, preserving all input columns regardless of name.

    Rows without spans are unchanged, so null text stays null. For redacted rows, ``length_column`` is recomputed if
    present.
    """

    def with_text(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        if length_column not in docs.columns:
            return row
        return row.withField(
            length_column, F.length(text).cast(docs.schema[length_column].dataType)
        )

    spans_df = with_spans(docs.select(F.struct("*").alias("row"), "text"), model)
    redacted_row = spans.let(
        spans.replace(frames.sanitize_text(), F.col("spans")), with_text
    )
    return spans_df.select(
        F.inline(
            F.array(F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row")))
        )
    )


def _to_sortable_span(match: Column, is_base: bool) -> Column:
    """Build a span struct that sorts by start, then by descending end, so enclosing spans come first."""
    sort_keys = [
        match["start"].alias("start"),
        (-match["end"]).alias("brevity"),
        F.lit(not is_base).alias("is_added"),
    ]
    other_fields = [
        _kind_index(match).alias("kind_number"),
        match["kind"].alias("kind"),
        match["end"].alias("end"),
    ]
    return F.struct(*sort_keys, *other_fields)


def _drop_nested_spans(sorted_spans: Column, reach: Column) -> Column:
    def key_by_kind(span: Column) -> Column:
        fields = [
            span[name].alias(name) for name in ("kind_number", "kind", "start", "end")
        ]
        return F.struct(*fields, (~span["is_added"]).alias("is_base"))

    filtered_spans = F.filter(
        sorted_spans, lambda span, i: ~span["is_added"] | (span["end"] > reach[i])
    )
    return F.transform(
        F.array_sort(F.transform(filtered_spans, key_by_kind)),
        lambda span: span.dropFields("kind_number"),
    )


def _kind_index(match: Column) -> Column:
    return F.array_position(F.lit(list(PII_KINDS)), match["kind"])


def _is_valid(match: Column) -> Column:
    kind, value = match["kind"], match["value"]
    return (
        F.when(kind == "ip", value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"))
        .when(kind == "card", _is_card_number(value))
        .when(kind == "phone", _count_matches(value, "[0-9]").between(9, 15))
        .otherwise(True)
    )


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 13 to 19 digits that pass the Luhn check."""

    def passes_luhn_check(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = F.substr(reversed_digits, position, F.lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + weighted - 9 * (weighted > 9).cast("int")

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(reversed_digits).between(13, 19), checksum % 10 == 0
        ).otherwise(False)

    return spans.let(
        F.reverse(F.regexp_replace(value, "[^0-9]", "")), passes_luhn_check
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))


def _extract_features(match: Column) -> list[Column]:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def is_preceded_by(keywords: Iterable[str]) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}+(?:{_FILLER_WORDS}))*\W*$"
        )

    format_features = [
        F.length(value),
        *(
            _count_matches(value, pattern)
            for pattern in ("[0-9]", r"\p{L}", r"[^0-9\p{L}]", " ", "-", r"\.")
        ),
        *(
            F.length(F.regexp_extract(value, pattern, 0))
            for pattern in ("^[0-9]*", "(?<![0-9])[0-9]++$")
        ),
        _is_card_number(value),
        value.rlike(r"^[0(]"),
        value.rlike(r"^(?:19|20)[0-9]{2}\b"),
        value.rlike(r"^97[89]"),
        value.rlike(r"^[0-9a-fA-F]++$"),
        value.rlike(r"(?i)^(?:AKIA|gh[pos]_|sk[-_]|xox[abp]-)"),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(match["kind"] == kind, is_preceded_by(PII_KEYWORDS[kind]))
                for kind in PII_KINDS
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"[0-9][.,:/-]\z"),
        after.rlike(r"^[.,:/-][0-9]"),
        after.rlike(r"(?i)^ ?(?:km|kg|eur|usd|gbp)\b"),
    ]
    return [
        feature.cast("double")
        for feature in (_kind_index(match), *format_features, *context_features)
    ]
