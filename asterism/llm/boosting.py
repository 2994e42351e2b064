"""Binary gradient-boosted trees, trained with DataFrame aggregations and evaluated as SQL.

Features are small integers. Rows with identical features are pre-aggregated. Each tree level then
needs one aggregation, and only a histogram per node and feature is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import materialize

# Gradients are summed as integer multiples of this unit, so the trees do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-20

GradHessSums = tuple[float, float]


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    ``penalty`` is the L2 regularization on leaf values, and ``min_gain`` is the loss reduction
    that a split must exceed.
    """

    n_trees: int = 12
    max_depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 0.5

    def __post_init__(self) -> None:
        require_at_least(1, n_trees=self.n_trees, max_depth=self.max_depth)
        if self.learning_rate <= 0 or self.penalty <= 0:
            raise ValueError("learning_rate and penalty must be positive")


@dataclass
class Tree:
    """A decision tree. Node ``n`` routes to ``2n`` if feature <= threshold, else to ``2n + 1``."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(
        self,
        features_col: str,
        leaf_exprs: Mapping[int, str] | None = None,
        node: int = 1,
    ) -> str:
        """Build SQL that returns a row's leaf value, or that leaf's entry in ``leaf_exprs``."""
        if node not in self.splits:
            return leaf_exprs[node] if leaf_exprs else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left, right = (
            self.sql(features_col, leaf_exprs, child)
            for child in (2 * node, 2 * node + 1)
        )
        return f"if({features_col}[{feature}] <= {threshold}, {left}, {right})"


@dataclass
class BoostedTrees:
    """A tree ensemble whose positive-class log odds are ``bias`` plus one leaf value per tree."""

    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self, features_col: str = "features") -> Column:
        """Predict the positive-class probability from the ``features_col`` array column."""
        margin = " + ".join(
            [f"{self.bias!r}D", *(tree.sql(features_col) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


def fit_boosted_trees(examples: DataFrame, settings: BoostingSettings) -> BoostedTrees:
    """Fit trees that predict the boolean ``label`` from the integer array ``features``.

    Uses Newton steps on the log loss without subsampling, and stops early once a tree finds no
    split. Ties in gain go to the first feature and the lowest threshold. With no training rows,
    every predicted probability is 0.5.
    """
    label_counts = materialize(
        examples.groupBy("features").agg(
            F.count("*").alias("n"), F.count_if("label").alias("yes")
        )
    )
    n_rows, n_positive = label_counts.selectExpr(
        "nvl(sum(n), 0)", "nvl(sum(yes), 0)"
    ).first()
    model = BoostedTrees(math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)))
    for _ in range(settings.n_trees):
        tree = _grow_tree(label_counts.withColumn("p", model.probability()), settings)
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow_tree(label_counts: DataFrame, settings: BoostingSettings) -> Tree:
    tree, active_nodes = Tree(), [1]
    for _ in range(settings.max_depth):
        histograms = _build_histograms(label_counts, tree, active_nodes)
        active_nodes = []
        for node, feature_histograms in histograms.items():
            if best_split := _find_best_split(feature_histograms, settings):
                tree.splits[node], *child_sums = best_split
                for child, (gradient, hessian) in enumerate(child_sums, start=2 * node):
                    newton_step = -gradient / (hessian + settings.penalty)
                    tree.values[child] = settings.learning_rate * newton_step
                    active_nodes.append(child)
        if not active_nodes:
            break
    return tree


def _build_histograms(
    label_counts: DataFrame, tree: Tree, nodes: Sequence[int]
) -> dict[int, dict[int, dict[int, GradHessSums]]]:
    """Sum gradients and hessians by node, feature and value, with keys in ascending order."""
    grad_hess_sums = (
        label_counts.selectExpr(
            f"{tree.sql('features', {node: str(node) for node in tree.values})} AS node",
            f"bigint((n * p - yes) / {_FIXED_POINT_UNIT!r}D) AS gradient",
            f"bigint(n * p * (1 - p) / {_FIXED_POINT_UNIT!r}D) AS hessian",
            "features",
        )
        .filter(F.col("node").isin(*nodes))
        .selectExpr(
            "node", "gradient", "hessian", "posexplode(features) AS (feature, value)"
        )
        .groupBy("node", "feature", "value")
        .sum("gradient", "hessian")
    )
    histograms = defaultdict(lambda: defaultdict(dict))
    for node, feature, value, gradient, hessian in sorted(grad_hess_sums.collect()):
        histograms[node][feature][value] = (
            gradient * _FIXED_POINT_UNIT,
            hessian * _FIXED_POINT_UNIT,
        )
    return histograms


def _find_best_split(
    feature_histograms: Mapping[int, Mapping[int, GradHessSums]],
    settings: BoostingSettings,
) -> tuple[tuple[int, int], GradHessSums, GradHessSums] | None:
    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + settings.penalty) / 2

    best_split, best_gain = None, settings.min_gain
    for feature, histogram in feature_histograms.items():
        total = tuple(map(sum, zip(*histogram.values(), strict=True)))
        left = (0.0, 0.0)
        for value, (gradient, hessian) in list(histogram.items())[:-1]:
            left = left[0] + gradient, left[1] + hessian
            right = total[0] - left[0], total[1] - left[1]
            if (
                gain := score_leaf(*left) + score_leaf(*right) - score_leaf(*total)
            ) > best_gain:
                best_split = ((feature, value), left, right)
                best_gain = gain
    return best_split
