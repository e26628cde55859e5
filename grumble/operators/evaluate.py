"""Evaluation of predictors: confusion tables, cut-off accuracy, ROC, log loss, F1, z-tests and
error measures, all as aggregations.

ROC work first aggregates to one row per distinct score (and group), whose counts are then summed
over sorted ranges of scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grumble.functions import columns as C
from grumble.operators.running import running_sums


def _rate(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def confusion_by_cut(
    df: DataFrame, actual: Column, score: Column, cuts: Sequence[float]
) -> DataFrame:
    """(cut, actual, predicted, n, share): predicted = score < cut; all four cells of every cut
    are present; share divides by the rows with that actual value."""
    cut_arr = F.array(*[F.lit(float(c)) for c in cuts])
    aggs = []
    for i, _ in enumerate(cuts):
        pred = score < cut_arr[i]
        for a in (True, False):
            for p in (True, False):
                cond = (actual == F.lit(a)) & (pred == F.lit(p))
                aggs.append(F.count_if(cond).alias(f"c{i}_{int(a)}_{int(p)}"))
    aggs += [F.count_if(actual).alias("n_true"), F.count_if(~actual).alias("n_false")]
    wide = df.agg(*aggs)
    rows = []
    for i, cut in enumerate(cuts):
        for a in (True, False):
            for p in (True, False):
                n = F.col(f"c{i}_{int(a)}_{int(p)}")
                den = F.col("n_true") if a else F.col("n_false")
                rows.append(F.struct(
                    F.lit(float(cut)).alias("cut"), F.lit(a).alias("actual"),
                    F.lit(p).alias("predicted"), n.alias("n"),
                    _rate(n, den).alias("share"),
                ))
    return wide.select(F.inline(F.array(*rows)))


def cut_agreement(df: DataFrame, a: Column, b: Column, cuts: Sequence[float]) -> DataFrame:
    """(cut, accuracy, n): share of rows where a and b fall on the same side of each cut."""
    aggs = [F.count("*").alias("n")]
    for i, cut in enumerate(cuts):
        aggs.append(F.count_if((a < cut) == (b < cut)).alias(f"same{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(float(cut)).alias("cut"),
                 _rate(F.col(f"same{i}"), F.col("n")).alias("accuracy"),
                 F.col("n").alias("n"))
        for i, cut in enumerate(cuts)
    ]
    return wide.select(F.inline(F.array(*rows)))


def score_counts(df: DataFrame, label: Column, score: Column, by: Sequence[str] = ()) -> DataFrame:
    """(by..., score, pos, neg): positives and negatives per distinct score."""
    return df.groupBy(*by, score.alias("score")).agg(
        F.count_if(label).alias("pos"), F.count_if(~label).alias("neg")
    )


def roc_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., score, tpr, fpr): rates at threshold 'score >= s' for every distinct score s."""
    summed = running_sums(counts, ["pos", "neg"], ["score"], by, totals=True)
    rate = lambda x: F.when(F.col(f"{x}_total") > 0, (F.col(f"{x}_total") - F.col(f"{x}_before")) / F.col(f"{x}_total"))
    return summed.select(*by, "score", rate("pos").alias("tpr"), rate("neg").alias("fpr"))


def roc_auc(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., auc, positives, negatives): P(score of a positive > score of a negative) with ties
    counting one half, from per-score counts; null without positives or negatives."""
    agg = running_sums(counts, ["neg"], ["score"], by).groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return agg.select(
        *by,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
    )


def log_loss_term(label: Column, p: Column, eps: float = 1e-15) -> Column:
    """Negative log likelihood of a row, with p clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p.cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = label.cast("double")
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def log_loss(df: DataFrame, label: Column, p: Column, eps: float = 1e-15) -> DataFrame:
    """(log_loss, n): mean negative log likelihood with p clipped to [eps, 1 - eps]."""
    return df.agg(F.avg(log_loss_term(label, p, eps)).alias("log_loss"), F.count("*").alias("n"))


def confusion_counts(df: DataFrame, actual: Column, predicted: dict[str, Column]) -> DataFrame:
    """(predictor, tp, fp, fn, tn, recall, precision) of several predictors over the same rows;
    a rate is 0 when its denominator is."""
    cells = {"tp": lambda p: p & actual, "fp": lambda p: p & ~actual, "fn": lambda p: ~p & actual, "tn": lambda p: ~p & ~actual}
    wide = df.agg(*(F.count_if(cell(p)).alias(f"{name}__{c}") for name, p in predicted.items() for c, cell in cells.items()))
    rows = F.array(*(F.struct(F.lit(name).alias("predictor"), *(F.col(f"{name}__{c}").alias(c) for c in cells)) for name in predicted))
    return wide.select(F.inline(rows)).select(
        "*", _rate(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"), _rate(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def weighted_f1(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """(weighted_f1, accuracy, n): per-class F1 weighted by class support."""
    wide = df.agg(
        F.count("*").alias("n"),
        F.count_if(actual & predicted).alias("tt"),
        F.count_if(actual & ~predicted).alias("tf"),
        F.count_if(~actual & predicted).alias("ft"),
        F.count_if(~actual & ~predicted).alias("ff"),
    )
    tt, tf, ft, ff, n = (F.col(c) for c in ("tt", "tf", "ft", "ff", "n"))
    f1_true = _rate(2 * tt, 2 * tt + ft + tf)
    f1_false = _rate(2 * ff, 2 * ff + tf + ft)
    weighted = _rate((tt + tf) * f1_true + (ft + ff) * f1_false, n)
    return wide.select(
        weighted.alias("weighted_f1"), _rate(tt + ff, n).alias("accuracy"), n.alias("n")
    )


def proportion_z(
    p0: Column, p1: Column, n0: Column, n1: Column, pooled: Column, effect: float = 0.0
) -> Column:
    """Pooled two-proportion z statistic of p1 - p0 against ``effect``."""
    one = F.lit(1.0)
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(one, n0) + F.try_divide(one, n1)))
    return F.when(se > 0, (p1 - p0 - F.lit(effect)) / se)


def p_value(z: Column, tail: str = "two") -> Column:
    if tail == "two":
        return 2 * (1 - C.standard_normal_cdf(F.abs(z)))
    if tail == "upper":
        return 1 - C.standard_normal_cdf(z)
    raise ValueError(f"unknown tail {tail!r}")


def proportion_test(
    df: DataFrame, group1: Column, outcome: Column, effect: float = 0.0,
    tail: str = "two", alpha: float = 0.05,
) -> DataFrame:
    """Two-proportion z-test of the outcome rate in group 1 against group 0, from outcome rows.
    With an empty group its rate, z and the p-value are null."""
    wide = df.agg(
        F.count_if(~group1).alias("n0"),
        F.count_if(group1).alias("n1"),
        F.count_if(~group1 & outcome).alias("bad0"),
        F.count_if(group1 & outcome).alias("bad1"),
    )
    p0 = F.try_divide("bad0", "n0")
    p1 = F.try_divide("bad1", "n1")
    pooled = F.try_divide(F.col("bad0") + F.col("bad1"), F.col("n0") + F.col("n1"))
    z = proportion_z(p0, p1, F.col("n0"), F.col("n1"), pooled, effect)
    out = wide.select(
        p0.alias("p0"), p1.alias("p1"), "n0", "n1", z.alias("z")
    ).withColumn("p_value", p_value(F.col("z"), tail))
    return out.withColumn("reject", F.col("p_value") < alpha)


def flag_scores(df: DataFrame, act: Column, predictors: dict[str, Column]) -> DataFrame:
    """(predictor, accuracy, recall, precision) of several flags against ``act``, 0 on a zero
    denominator, computed in a single aggregation."""
    aggs = [F.count("*").alias("n"), F.count_if(act).alias("pos")]
    for name, p in predictors.items():
        aggs += [
            F.count_if(p == act).alias(f"{name}__agree"),
            F.count_if(p & act).alias(f"{name}__tp"),
            F.count_if(p).alias(f"{name}__flagged"),
        ]

    def rate(num: str, den: str):
        return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(F.col(num) / F.col(den))

    rows = [
        F.struct(
            F.lit(name).alias("predictor"),
            rate(f"{name}__agree", "n").alias("accuracy"),
            rate(f"{name}__tp", "pos").alias("recall"),
            rate(f"{name}__tp", f"{name}__flagged").alias("precision"),
        )
        for name in predictors
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def rmse_rows(df: DataFrame, label: Column, models: dict[str, Column]) -> DataFrame:
    """(model, rmse, n): root mean squared error of each prediction over rows where it exists."""
    aggs = []
    for name, pred in models.items():
        err = (pred.cast("double") - label.cast("double")) ** 2
        aggs += [F.avg(err).alias(f"{name}__mse"), F.count(err).alias(f"{name}__n")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("model"), F.sqrt(f"{name}__mse").alias("rmse"),
                 F.col(f"{name}__n").cast("bigint").alias("n"))
        for name in models
    ]
    return wide.select(F.inline(F.array(*rows)))


def nearest_tpr_threshold(points: DataFrame, target: float, floor: float = 0.01,
                          by: Sequence[str] = ()) -> DataFrame:
    """(by..., threshold, tpr): the score whose tpr is nearest ``target``, ties to the highest
    score, raised to ``floor``."""
    best = points.groupBy(*by).agg(
        F.min(F.struct(F.abs(F.col("tpr") - target).alias("gap"),
                       (-F.col("score")).alias("neg_score"),
                       F.col("tpr").alias("tpr"))).alias("best")
    )
    return best.select(
        *by,
        F.greatest(-F.col("best.neg_score"), F.lit(floor)).alias("threshold"),
        F.col("best.tpr").alias("tpr"),
    )
