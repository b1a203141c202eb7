"""Model specifications (horizon, features, learner and target type) and the definitions of the served models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from lotcast.features import presets
from lotcast.models.ensembles import (
    BoostedClassifier,
    BoostedTrees,
    Ensemble,
    CustomEstimator,
)
from lotcast.models.learners import BayesianRidge, Learner, MedianImputedLearner, Ridge
from lotcast.operators.targets import HORIZONS, REGIME_DAYS, Horizon

# Recorded with every forecast. Bump it when the served models below change.
MODEL_VERSION = "lotcast-3"


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for one model. Linear learners are fitted per market; all others are shared across markets.

    ``target`` is ``log_return``, ``price_change``, ``future_price`` or ``bear``. ``variant`` names the
    feature set. Models that share a horizon and a variant can be blended by ``weight``.
    """

    horizon: Horizon
    features: tuple[str, ...]
    learner: Learner | Ensemble | CustomEstimator
    target: str = "log_return"
    variant: str = "standard"
    weight: float = 1.0

    @property
    def key(self) -> tuple[int, str, str]:
        """The ``(horizon_days, variant, model)`` key that uniquely identifies this model within a market."""
        return self.horizon.days, self.variant, self.learner.name

    def using(self, features: Iterable[str], variant: str | None = None) -> ModelSpec:
        """Return a copy of this spec with the given features and, optionally, a new variant."""
        return replace(self, features=tuple(features), variant=variant or self.variant)


def split_linear_and_shared(
    specs: Sequence[ModelSpec],
) -> tuple[list[ModelSpec], list[ModelSpec]]:
    """Split specs into per-market linear models and models shared across markets."""
    linear_specs = [spec for spec in specs if isinstance(spec.learner, Learner)]
    return linear_specs, [spec for spec in specs if spec not in linear_specs]


def _daily_spec(
    days: int,
    rate: float,
    min_leaf: int,
    features: tuple[str, ...] = presets.WEEK_AHEAD_FEATURES,
) -> ModelSpec:
    return ModelSpec(
        HORIZONS[days],
        features,
        BoostedTrees(trees=100, depth=4, rate=rate, min_leaf=min_leaf),
    )


DAILY_MODELS = {
    **{
        days: _daily_spec(
            days, rate=0.12 if days <= 3 else 0.1, min_leaf=max(5, 2 * days)
        )
        for days in range(1, 7)
    },
    7: _daily_spec(7, rate=0.1, min_leaf=10),
    14: _daily_spec(14, rate=0.08, min_leaf=15, features=presets.FORTNIGHT_FEATURES),
}
MONTH_BOOSTED = ModelSpec(
    HORIZONS[28],
    presets.WEEKLY_FEATURES,
    BoostedTrees(trees=150, depth=4, rate=0.05, min_leaf=10),
    weight=0.5,
)
MONTH_RIDGE = ModelSpec(
    HORIZONS[28], presets.WEEKLY_FEATURES, Ridge(penalty=10), weight=0.5
)
QUARTER_MODEL = ModelSpec(
    HORIZONS[90], presets.QUARTER_FEATURES, MedianImputedLearner(BayesianRidge())
)
REGIME_MODEL = ModelSpec(
    HORIZONS[REGIME_DAYS],
    presets.REGIME_FEATURES,
    BoostedClassifier(trees=100, depth=3, rate=0.05, accepts_gaps=True),
    target="bear",
)
SERVED_MODELS = (
    *DAILY_MODELS.values(),
    MONTH_BOOSTED,
    MONTH_RIDGE,
    QUARTER_MODEL,
    REGIME_MODEL,
)


def with_selected_features(
    spec: ModelSpec,
    features_by_horizon: Mapping[int, Sequence[str]],
    variant: str | None = None,
) -> ModelSpec:
    """Apply the features selected for the spec's horizon, if any. Horizons under 7 days use the 7-day selection."""
    return spec.using(
        features_by_horizon.get(max(spec.horizon.days, 7), spec.features), variant
    )
