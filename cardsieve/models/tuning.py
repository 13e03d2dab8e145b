"""Random search over boosting hyperparameters (Bergstra and Bengio, 2012).

Trials are independent, so they are fitted together and share distributed passes over the data.
"""

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from math import inf, prod

from pyspark.sql import DataFrame, SparkSession

from cardsieve.cluster import run_concurrently
from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.models.metrics import Metrics
from cardsieve.models.model import FraudModel
from cardsieve.models.runs import Run
from cardsieve.models.training import Boosting, TrainingSet, fit_boosted_models


@dataclass(frozen=True)
class Between:
    """A continuous range from ``low`` to ``high``, sampled uniformly."""

    low: float
    high: float


# Maps each ``Boosting`` field being tuned to a range or a list of choices.
SearchSpace = Mapping[str, Between | Sequence[float]]

# Default search spaces for the card and customer models.
CARD_SEARCH_SPACE = {
    "learning_rate": Between(0.01, 0.2),
    "num_leaves": (15, 31, 63, 127),
    "max_depth": (3, 5, 7, 10),
    "min_child_weight": Between(1, 10),
    "subsample": Between(0.6, 1.0),
    "colsample_bytree": Between(0.6, 1.0),
}
CUSTOMER_SEARCH_SPACE = {
    "learning_rate": Between(0.01, 0.2),
    "num_leaves": (15, 31, 63),
    "max_depth": (4, 6, 8, 10),
}


@dataclass(frozen=True)
class Trial:
    number: int
    params: Boosting
    metrics: Metrics
    model: FraudModel


@dataclass(frozen=True)
class SearchResult:
    """All trials of a search, and the metric that it maximises."""

    trials: list[Trial]
    searched: list[str]
    objective: str

    @property
    def best(self) -> Trial:
        """The trial with the highest objective value. Ties go to the earliest trial."""
        return max(
            self.trials,
            key=lambda trial: (
                -inf if (value := trial.metrics[self.objective]) is None else value
            ),
        )

    def runs(self, name: str) -> list[Run]:
        """Return a parent run with the best trial's parameters and metrics, followed by one child run per trial."""
        parent = Run(
            name,
            asdict(self.best.params),
            self.best.metrics | {"best_trial": self.best.number},
        )
        child_runs = [
            Run(
                f"trial {trial.number}",
                asdict(trial.params) | trial.model.shape(),
                trial.metrics,
                parent.run_id,
            )
            for trial in self.trials
        ]
        return [parent, *child_runs]

    def report(self, spark: SparkSession, input_rows: int) -> DataFrame:
        """Return one row per trial with its tuned hyperparameters, metrics and ``is_best`` flag."""
        types = {name: type(value) for name, value in asdict(Boosting()).items()}
        metrics = list(self.best.metrics)
        best_trial = self.best
        rows = [
            (
                trial.number,
                input_rows,
                *[types[name](getattr(trial.params, name)) for name in self.searched],
                *[trial.metrics[name] for name in metrics],
                trial is best_trial,
            )
            for trial in self.trials
        ]
        columns = [
            f"{name} {'int' if types.get(name) is int else 'double'}"
            for name in [*self.searched, *metrics]
        ]
        return spark.createDataFrame(
            rows,
            f"trial_no int, input_rows bigint, {', '.join(columns)}, is_best boolean",
        )


def sample_params(
    space: SearchSpace, count: int, base: Boosting, seed: int = DEFAULT_SEED
) -> list[Boosting]:
    """Sample ``count`` distinct parameter sets, or every combination if the search space has fewer."""
    if count < 1:
        raise ValueError("a search needs at least one trial")
    rng = random.Random(seed)

    def count_choices(values: Between | Sequence[float]) -> float:
        return (
            (inf if values.low != values.high else 1)
            if isinstance(values, Between)
            else len(set(values))
        )

    def sample_value(values: Between | Sequence[float]) -> float:
        return (
            rng.uniform(values.low, values.high)
            if isinstance(values, Between)
            else rng.choice(values)
        )

    param_sets: dict[Boosting, None] = {}
    while len(param_sets) < min(count, prod(map(count_choices, space.values()))):
        param_sets[
            replace(
                base, **{name: sample_value(values) for name, values in space.items()}
            )
        ] = None
    return list(param_sets)


def random_search(
    data: TrainingSet,
    space: SearchSpace,
    num_trials: int,
    evaluate: Callable[[FraudModel], Metrics],
    objective: str,
    base: Boosting = Boosting(),
) -> SearchResult:
    """Fit and evaluate a model for each of up to ``num_trials`` randomly sampled parameter sets."""
    param_sets = sample_params(space, num_trials, base, base.seed)
    models = fit_boosted_models(data, param_sets)
    results = zip(
        param_sets, run_concurrently(data.rows.sparkSession, evaluate, models), models
    )
    return SearchResult(
        [Trial(number, *result) for number, result in enumerate(results, 1)],
        list(space),
        objective,
    )
