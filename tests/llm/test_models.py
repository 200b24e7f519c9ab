import numpy as np
import pytest

from loadshape.llm import logistic
from loadshape.llm.boosting import BoostingConfig
from loadshape.runtime import create_small_df


@pytest.fixture(scope="module")
def wavy():
    """Return features, labels and true margins for a synthetic nonlinear classification problem.

    The positive-class probability oscillates upward with the first feature, decreases with the second, and peaks in
    the middle of the third's range.
    """
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (6000, 3))
    margins = (
        2 * features[:, 0]
        + 2 * np.sin(5 * features[:, 0])
        - 2 * features[:, 1]
        - 2 * features[:, 2] ** 2
        + 2
    )
    return features, rng.random(len(features)) < logistic.sigmoid(margins), margins


def test_boosted_trees_approach_bayes_optimal_accuracy(wavy):
    features, labels, true_margins = wavy
    model = BoostingConfig().fit(features[:4000], labels[:4000])
    accuracy = ((model.margins(features[4000:]) > 0) == labels[4000:]).mean()
    assert accuracy > ((true_margins[4000:] > 0) == labels[4000:]).mean() - 0.03


@pytest.mark.parametrize(("feature", "direction"), [(0, 1), (1, -1)])
def test_monotonic_constraints_are_enforced(wavy, feature, direction):
    features, labels, _ = wavy

    def compute_min_signed_step(constraints):
        model = BoostingConfig(trees=30).fit(features, labels, constraints)
        sweeps = np.repeat(features[:50, None], 200, axis=1)
        sweeps[:, :, feature] = np.linspace(-3, 3, 200)
        return (
            direction * np.diff(model.margins(sweeps.reshape(-1, 3)).reshape(50, 200))
        ).min()

    assert compute_min_signed_step([1, -1, 0]) > -1e-12 > compute_min_signed_step(None)


def test_sql_margins_match_numpy_margins(spark, wavy):
    features, labels, _ = wavy
    model = BoostingConfig(trees=10).fit(features, labels)
    features_df = create_small_df(
        spark, features[:100].tolist(), "a double, b double, c double"
    )
    sql_margins = [
        margin
        for (margin,) in features_df.selectExpr(
            model.margin_sql(["a", "b", "c"])
        ).collect()
    ]
    assert sql_margins == pytest.approx(model.margins(features[:100]))


@pytest.mark.parametrize(
    ("labels", "sign"), [([], 0), ([True] * 20, 1), ([False] * 20, -1)]
)
def test_models_predict_prior_for_empty_or_single_class_labels(labels, sign):
    features = np.arange(2.0 * len(labels)).reshape(-1, 2)
    labels = np.array(labels, bool)
    for model in (
        BoostingConfig().fit(features, labels),
        logistic.fit(features, labels),
    ):
        assert np.sign(
            model.margins(np.array([[0.0, 0.0], [99.0, -5.0]]))
        ).tolist() == [sign, sign]


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    model = logistic.fit(
        features, rng.random(20_000) < logistic.sigmoid(features @ [2, -1] + 0.5)
    )
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.1)
