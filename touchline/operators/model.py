"""Does defence predict a top-four finish? Cross-validated logistic regression.

Rows are the complete cases of the classifier's features and target. Folds
are stratified and unshuffled: rows keep the saved order of the feature
table (league, team, season), each class is laid end to end in order of first
appearance, and each class's rows fill the folds as contiguous blocks. The
fold of every row comes from its position within its class (a distributed
global ordering, see ``ordering.global_position``) compared with a tiny table
of fold boundaries. Each fold is fitted on its training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.operators.ordering import global_position
from touchline.operators.summary import complete_cases
from touchline.sources.tables import stored

SAVED_ORDER = ("league_key", "team_id", "season", "row_id")


def classifier_rows(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Complete cases with their saved-order keys, features and target as doubles."""
    cols = tuple(settings.classifier_features) + (settings.classifier_target,)
    return complete_cases(features, cols, keep=("row_id", "league_key", "team_id", "season"))


def _saved_order():
    return [F.col(c).asc_nulls_last() for c in SAVED_ORDER]


def stratified_folds(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``rows`` with ``fold`` (0..folds-1) assigned stratified and unshuffled."""
    k = settings.folds
    target = settings.classifier_target
    # Ordering reads its rows twice, to find the ranges and to fill them; stored, they are made only once.
    rows = stored(rows, "classifier_rows")
    placed = global_position(rows, _saved_order(), within=[target], out="__p")
    order_key = F.struct(*_saved_order_plain())
    classes = placed.groupBy(target).agg(
        F.count(F.lit(1)).alias("__n"), F.min(order_key).alias("__first")
    )
    # Classes (two for a binary target) laid end to end by first appearance.
    w = Window.orderBy("__first").rowsBetween(Window.unboundedPreceding, -1)
    blocks = classes.withColumn("__a", F.coalesce(F.sum("__n").over(w), F.lit(0))).withColumn(
        "__b", F.col("__a") + F.col("__n")
    )

    def upto(x, i):
        # Number of j in [0, x) with j mod k == i.
        return F.greatest(F.floor((x - F.lit(i) + F.lit(k - 1)) / F.lit(k)), F.lit(0))

    per_fold = [upto(F.col("__b"), i) - upto(F.col("__a"), i) for i in range(k)]
    bounds = []
    running = F.lit(0)
    for c in per_fold:
        running = running + c
        bounds.append(running)
    blocks = blocks.select(target, F.array(*bounds).alias("__ends"))
    # At most `classes` rows: broadcasting the boundaries is always safe.
    joined = placed.join(F.broadcast(blocks), target)
    fold = F.size(F.filter(F.col("__ends"), lambda e: e <= F.col("__p")))
    return joined.withColumn("fold", fold.cast("bigint")).drop("__p", "__ends")


def _saved_order_plain():
    # Struct ordering puts NULL first; a flag column first makes NULLs sort last.
    out = []
    for c in SAVED_ORDER:
        out.append(F.col(c).isNull().alias(f"__null_{c}"))
        out.append(F.col(c).alias(c))
    return out


def _training_rows(folded: DataFrame, columns: Sequence[str], settings: Settings) -> DataFrame:
    """Each row once for every fold it trains (all but its own), named by ``train_fold``."""
    folds = F.sequence(F.lit(0), F.lit(settings.folds - 1))
    return folded.select(F.explode(F.filter(folds, lambda i: i != F.col("fold"))).alias("train_fold"), *columns)


def fold_scalers(folded: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per fold and feature: mean and population std (1 when 0) over the other folds' rows.

    Each row is counted once for each fold it trains (k - 1 of them) inside
    its task, and the grouped aggregate combines partially, so only
    folds x features rows are shuffled.
    """
    feats = list(settings.classifier_features)
    training = _training_rows(folded, feats, settings)
    aggs = []
    for f in feats:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = training.groupBy("train_fold").agg(*aggs)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"m_{f}").alias("mean"),
                    F.when(F.col(f"s_{f}") > 0, F.col(f"s_{f}")).otherwise(F.lit(1.0)).alias("scale"),
                )
                for f in feats
            ]
        )
    )
    return wide.select(F.col("train_fold").cast("bigint").alias("fold"), cells.alias("c")).select(
        "fold", "c.feature", "c.mean", "c.scale"
    )


def cross_validated_accuracy(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per fold: test rows and accuracy, plus the folds' mean and population std of accuracy.

    All folds are fitted together: each step of the fits is one pass over the
    rows, however many folds there are. The fits start from a model of all
    rows, which is close to each of them and takes a fraction of the work, and
    go on until they settle on their own training rows. A fold whose training
    rows are all of one class predicts that class.
    """
    names, target = tuple(settings.classifier_features), settings.classifier_target
    folded = stored(
        stratified_folds(classifier_rows(features, settings), settings).select(*names, target, "fold"), "folded_rows"
    )
    sizes = {r["fold"]: r for r in folded.groupBy("fold").agg(F.count("*").alias("n"), F.min(target).alias("lo"), F.max(target).alias("hi")).collect()}
    scalers = {(r["fold"], r["feature"]): r for r in fold_scalers(folded, settings).collect()}
    scaling, chances = {}, []
    for fold in sizes:
        others = [r for f, r in sizes.items() if f != fold]
        if not others:
            continue
        low, high = min(r["lo"] for r in others), max(r["hi"] for r in others)
        if low == high:
            chances.append(F.when(F.col("fold") == fold, F.lit(low)))
        else:
            scaling[fold] = tuple(tuple(scalers[fold, c][of] for c in names) for of in ("mean", "scale"))
    common = _fit_models(folded.withColumn("train_fold", F.lit(0)), {0: next(iter(scaling.values()))}, settings)[0] if scaling else None
    models = _fit_models(_training_rows(folded, names + (target,), settings), scaling, settings, start=common)
    chances += [F.when(F.col("fold") == fold, model.probability()) for fold, model in models.items()]
    hit = ((F.coalesce(*chances, F.lit(None)) > 0.5).cast("double") == F.col(target)).cast("double")
    accuracy = {r["fold"]: r["accuracy"] for r in folded.groupBy("fold").agg(F.avg(hit).alias("accuracy")).collect()}
    results = [(f, sizes[f]["n"] if f in sizes else 0, accuracy.get(f)) for f in range(settings.folds)]
    per_fold = features.sparkSession.createDataFrame(results, "fold bigint, n_test bigint, accuracy double")
    stats = per_fold.agg(F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy"))
    return per_fold.crossJoin(F.broadcast(stats))


@dataclass(frozen=True)
class Top4Model:
    """A fitted classifier: each feature's training mean and scale, and the weights, the intercept last."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self) -> Column:
        """The chance of the target for a row with all features."""
        scaled = [(F.col(f) - m) / s for f, m, s in zip(self.features, self.means, self.scales)]
        score = sum((w * x for w, x in zip(self.weights, scaled)), F.lit(self.weights[-1]))
        return 1 / (1 + F.exp(-score))

    def weights_at(self, means: Sequence[float], scales: Sequence[float]) -> np.ndarray:
        """The weights that give the same chances for features with other means and scales."""
        slopes = np.array(self.weights[:-1]) / self.scales
        return np.append(slopes * scales, self.weights[-1] + slopes @ (np.array(means) - self.means))


def _fit_models(
    rows: DataFrame, scaling: dict[int, tuple[tuple[float, ...], tuple[float, ...]]], settings: Settings = DEFAULT,
    start: Top4Model | None = None, tolerance: float = 1e-9, max_steps: int = 50,
) -> dict[int, Top4Model]:
    """One classifier for each key of ``scaling`` (its features' means and scales), fitted on the rows with that ``train_fold``.

    Logistic regression on standardised features, minimising summed log-loss
    plus half the squared weights over ``inverse_penalty``; the intercept is
    free. A Newton step of all models takes one aggregate of a few sums for
    each, which is all that reaches the driver. A step that would raise a
    model's loss is halved. The first step goes out from ``start``, if given.
    """
    if not scaling:
        return {}
    names, target = tuple(settings.classifier_features), settings.classifier_target
    size = len(names) + 1
    cells = [(i, j) for i in range(size) for j in range(i + 1)]
    penalty = np.append(np.full(size - 1, 1 / settings.inverse_penalty), 0.0)

    def of_model(values: dict[int, float]) -> str:
        """SQL for the value that belongs to a row's model."""
        return f"array({', '.join(f'{float(values.get(m, 0.0))!r}D' for m in range(max(scaling) + 1))})[train_fold]"

    x = [
        f"(`{c}` - {of_model({m: s[0][i] for m, s in scaling.items()})}) / {of_model({m: s[1][i] for m, s in scaling.items()})}"
        for i, c in enumerate(names)
    ] + ["1D"]

    def at(weights: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
        """Each model's loss, gradient and curvature for its weights."""
        placed = rows.where(F.col("train_fold").isin(list(weights))).selectExpr(
            "train_fold", f"`{target}` AS y", *[f"{c} AS x{i}" for i, c in enumerate(x)]
        )
        score = " + ".join(f"{of_model({m: w[i] for m, w in weights.items()})} * x{i}" for i in range(size))
        chance = placed.selectExpr("*", f"{score} AS z").selectExpr("*", "1 / (1 + exp(-z)) AS p")
        sums = chance.groupBy("train_fold").agg(*[F.expr(e) for e in (
            "sum(greatest(z, 0D) + log1p(exp(-abs(z))) - y * z)", *[f"sum((p - y) * x{i})" for i in range(size)],
            *[f"sum(p * (1 - p) * x{i} * x{j})" for i, j in cells],
        )])
        found = {}
        for model, loss, *rest in sums.collect():
            w, curvature = weights[model], np.diag(penalty)
            for (i, j), value in zip(cells, rest[size:]):
                curvature[i, j] += value
                curvature[j, i] = curvature[i, j]
            found[model] = (loss + (penalty * w**2).sum() / 2, np.array(rest[:size]) + penalty * w, curvature)
        return found

    weights = {m: start.weights_at(*s) if start else np.zeros(size) for m, s in scaling.items()}
    state, moving = at(weights), list(scaling)
    for _ in range(max_steps):
        steps = {m: np.linalg.lstsq(state[m][2], state[m][1], rcond=None)[0] for m in moving}
        # What a step gains bounds how far the weights are off, whatever the number of rows. The length of the step does
        # not: features that are much alike keep it above any small number, by rounding alone. A last step needs no pass.
        last = [m for m in moving if steps[m] @ state[m][1] <= tolerance]
        weights |= {m: weights[m] - steps[m] for m in last}
        moving = [m for m in moving if m not in last]
        if not moving:
            break
        tried = at({m: weights[m] - steps[m] for m in moving})
        # Sums over many rows differ in their last digits, which is no rise of the loss.
        while worse := [m for m in moving if tried[m][0] > state[m][0] * (1 + 1e-9) and steps[m] @ state[m][1] > tolerance]:
            steps |= {m: steps[m] / 2 for m in worse}
            tried |= at({m: weights[m] - steps[m] for m in worse})
        weights |= {m: weights[m] - steps[m] for m in moving}
        state |= tried
    return {m: Top4Model(names, *scaling[m], tuple(w.tolist())) for m, w in weights.items()}


def fit_top4(features: DataFrame, settings: Settings = DEFAULT) -> Top4Model | None:
    """Fit the top-four classifier on all complete rows; None if they hold fewer than two classes."""
    names, target = tuple(settings.classifier_features), settings.classifier_target
    rows = stored(complete_cases(features, names + (target,), keep=()), "classifier_rows")
    moments = rows.agg(F.min(target), F.max(target), *[f(c) for c in names for f in (F.avg, F.stddev_pop)]).first()
    if moments[0] == moments[1]:
        return None
    scaling = (tuple(moments[2::2]), tuple(s if s > 0 else 1.0 for s in moments[3::2]))
    return _fit_models(rows.withColumn("train_fold", F.lit(0)), {0: scaling}, settings)[0]


def predict_top4(scored: DataFrame, model: Top4Model | None, settings: Settings = DEFAULT) -> DataFrame:
    """Rows complete in the features with ``probability`` and ``predicted`` (1 above one half); both null without a model."""
    rows = scored.dropna(subset=list(settings.classifier_features))
    chance = model.probability() if model else F.lit(None).cast("double")
    return rows.withColumn("probability", chance).withColumn("predicted", (F.col("probability") > 0.5).cast("bigint"))


def forecast_inputs(settings: Settings = DEFAULT) -> tuple[str, ...]:
    """The feature columns that ``forecast_top4`` reads."""
    return ("row_id", "league_key", "season", "team_id", "team_name", *settings.classifier_features, settings.classifier_target)


def forecast_top4(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each team's chance of a top-four finish in the season after its league's latest one.

    The model learns from every team's pairs of consecutive seasons in one
    league: the earlier season's defence against the later one's finish. It
    then scores the rows of the latest season. ``features`` is read several
    times and should be a stored table.
    """
    first, last = min(settings.expected_seasons), max(settings.expected_seasons)
    names, target = list(settings.classifier_features), settings.classifier_target
    rows = features.where(F.col("team_id").isNotNull() & F.col("season").between(first, last))
    team = ["league_key", "team_id", "season"]
    finishes = rows.select("league_key", "team_id", (F.col("season") - 1).alias("season"), target)
    fitted = fit_top4(rows.select(*team, *names).join(finishes, team), settings)
    # Stored, this small table is known to be small, and the rows need not be shuffled to meet it.
    latest = stored(rows.groupBy("league_key").agg(F.max("season").alias("season")), "latest_seasons")
    scored = predict_top4(rows.join(latest, ["league_key", "season"], "left_semi"), fitted, settings)
    return scored.select(
        "row_id", "league_key", "season", "team_id", "team_name", (F.col("season") + 1).alias("forecast_season"), "probability"
    )


def majority_baseline(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Accuracy of always predicting the more common class: max(mean, 1 - mean); NULL with no rows."""
    rows = classifier_rows(features, settings)
    y = F.col(settings.classifier_target)
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(y).alias("__m")).select(
        "n", F.greatest(F.col("__m"), 1 - F.col("__m")).alias("baseline")
    )
