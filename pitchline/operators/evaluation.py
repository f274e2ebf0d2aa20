"""Distributed evaluation of outcome and goal forecasts.

Every metric is an aggregate over a predictions table with a grouping
column (a provider or a model). Curves that need a running total over
sorted scores use ``cumulative_sums``, which never puts all scores of a
class into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.outcomes import CLASSES

EPS = 2.0**-52
#: Bandwidths beyond which a normal density is below 1e-11.
KERNEL_REACH = 7.0
SCORE_BUCKETS = 1024


def _class_prob(label: Column, p_draw: str, p_home: str, p_away: str) -> Column:
    return F.when(label == 0, F.col(p_draw)).when(label == 1, F.col(p_home)).otherwise(F.col(p_away))


def clipped_log_loss(label: Column | str, p_draw: str = "p_draw", p_home: str = "p_home", p_away: str = "p_away") -> Column:
    lab = F.col(label) if isinstance(label, str) else label
    p = _class_prob(lab, p_draw, p_home, p_away)
    return -F.log(F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS)))


def accuracy_and_log_loss(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: row count, share of correct picks and mean clipped log loss."""
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(clipped_log_loss("label")).alias("log_loss"),
    )


def class_grid(groups: DataFrame, group: Sequence[str], a: str, b: str) -> DataFrame:
    """Every (a, b) pair of outcome classes for each distinct group."""
    pairs = F.array(*[F.struct(F.lit(i).alias(a), F.lit(j).alias(b)) for i in CLASSES for j in CLASSES])
    return groups.select(*group).distinct().select(*group, F.inline(pairs))


def confusion_counts(rows: DataFrame, group: Sequence[str], actual: str = "label", predicted: str = "predicted",
                     names: tuple[str, str] = ("actual", "predicted")) -> DataFrame:
    """Counts of all nine (actual, predicted) cells per group, zeros included."""
    a, p = names
    counts = rows.groupBy(*group, F.col(actual).alias(a), F.col(predicted).alias(p)).agg(F.count(F.lit(1)).alias("matches"))
    grid = class_grid(rows, group, a, p)
    out = grid.join(counts, [*group, a, p], "left")
    return out.withColumn("matches", F.coalesce("matches", F.lit(0)).cast("long"))


def classification_report(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means."""
    cells = confusion_counts(rows, group)
    per_class = cells.groupBy(*group, F.col("actual").alias("cls")).agg(
        F.sum("matches").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("matches"))).alias("correct"),
    )
    predicted_as = cells.groupBy(*group, F.col("predicted").alias("cls")).agg(F.sum("matches").alias("predicted_n"))
    c = per_class.join(predicted_as, [*group, "cls"])
    c = c.withColumns({
        "precision": F.coalesce(F.try_divide(F.col("correct"), F.col("predicted_n")), F.lit(0.0)).cast("double"),
        "recall": F.coalesce(F.try_divide(F.col("correct"), F.col("support")), F.lit(0.0)).cast("double"),
    })
    c = c.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
        ).cast("double"),
    )
    classes = c.select(*group, F.col("cls").cast("string").alias("class"), "precision", "recall", "f1",
                       F.col("support").cast("long").alias("support"))
    total = F.sum("support")
    means = c.groupBy(*group).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"),
        total.cast("long").alias("support"),
    )
    summary = means.select(*group, F.inline(F.array(
        F.struct(F.lit("macro").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("support")),
        F.struct(F.lit("weighted").alias("class"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("support")),
    )))
    return classes.unionByName(summary)


def one_vs_rest_scores(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Long rows (group, class_label, score, pos, neg) for each class's probability."""
    per = F.array(*[
        F.struct(F.lit(c).alias("class_label"), F.col(p).alias("score"))
        for c, p in zip(CLASSES, ("p_draw", "p_home", "p_away"))
    ])
    long = rows.select(*group, "label", F.inline(per))
    return long.select(
        *group, "class_label", "score",
        (F.col("label") == F.col("class_label")).cast("long").alias("pos"),
        (F.col("label") != F.col("class_label")).cast("long").alias("neg"),
    )


def cumulative_sums(
    df: DataFrame, keys: Sequence[str], score: str, values: Sequence[str], descending: bool,
    buckets: int = SCORE_BUCKETS,
) -> DataFrame:
    """Aggregate ``values`` per (keys, score), then add running totals in score order.

    For each distinct score the output has the value sums at that score and
    ``cum_<v>``: the sums over all scores at or before it (in descending or
    ascending order). Scores in [0, 1] are cut into ``buckets`` ranges; a
    small table of per-range totals supplies each range's starting offset,
    and the running sum inside a range runs over (keys, range) partitions.
    """
    keys = list(keys)
    per_score = df.groupBy(*keys, score).agg(*[F.sum(v).alias(v) for v in values])
    raw = F.floor(F.col(score) * F.lit(buckets)).cast("long")
    bucket = -raw if descending else raw
    per_score = per_score.withColumn("_b", bucket)
    totals = per_score.groupBy(*keys, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_b", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    joined = per_score.join(offsets, [*keys, "_b"])
    order = F.col(score).desc() if descending else F.col(score).asc()
    within = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumns({f"cum_{v}": F.col(f"_o_{v}") + F.sum(v).over(within) for v in values})
    return out.drop("_b", *[f"_o_{v}" for v in values])


def roc_curve(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """False and true positive rates at every distinct score, plus the origin."""
    keys = [*group, "class_label"]
    long = one_vs_rest_scores(rows, group)
    cum = cumulative_sums(long, keys, "score", ["pos", "neg"], descending=True)
    totals = long.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = cum.join(totals, keys).select(
        *keys,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg"), F.col("N")).cast("double").alias("fpr"),
        F.try_divide(F.col("cum_pos"), F.col("P")).cast("double").alias("tpr"),
    )
    origin = totals.select(*keys, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                           F.lit(0.0).alias("tpr"))
    return pts.unionByName(origin)


def roc_auc(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Share of (positive, negative) pairs ranked right, ties counting half."""
    keys = [*group, "class_label"]
    long = one_vs_rest_scores(rows, group)
    cum = cumulative_sums(long, keys, "score", ["pos", "neg"], descending=False)
    wins = cum.groupBy(*keys).agg(
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("pos") * F.col("neg")).alias("w"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("w") / (F.col("positives").cast("double") * F.col("negatives")))
    return wins.select(*keys, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def poisson_deviance(y: Column, mu: Column) -> Column:
    """Unit Poisson deviance, with y ln(y / mu) taken as 0 at y = 0."""
    term = F.when(y == 0, F.lit(0.0)).otherwise(y * F.log(y / mu))
    return 2 * (term - y + mu)


def residual_histogram(residuals: DataFrame, group: str, bins: int = 15) -> DataFrame:
    """Counts of residuals in ``bins`` equal-width bins per group, empty bins included."""
    stats = residuals.groupBy(group).agg(F.min("r").alias("lo"), F.max("r").alias("hi"))
    # One row per group, so broadcasting the range table is bounded.
    r = residuals.join(F.broadcast(stats), group)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("r") - F.col("lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = r.groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(group, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left")
    return out.select(group, "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def residual_density(residuals: DataFrame, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of residuals on an evenly spaced grid per group.

    Bandwidth sd * n^(-1/5); the grid spans min - 3h to max + 3h. Equal
    residuals are counted first, and each adds its kernel values only to the
    grid points within its reach; the sums are combined map-side, so few rows
    per group are shuffled.
    """
    stats = residuals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("r").alias("sd"), F.min("r").alias("rmin"), F.max("r").alias("rmax")
    )
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumns({
        "x0": F.col("rmin") - 3 * F.col("h"),
        "step": ((F.col("rmax") + 3 * F.col("h")) - (F.col("rmin") - 3 * F.col("h"))) / F.lit(points - 1),
    })
    grid = stats.select(group, "n", "sd", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        "x0", "step")
    grid = grid.withColumn("x", F.col("x0") + F.col("point") * F.col("step"))
    # One row per group, so broadcasting the bandwidth table is bounded.
    distinct = residuals.groupBy(group, "r").agg(F.count(F.lit(1)).alias("_times"))
    r = distinct.join(F.broadcast(stats.select(group, "h", "x0", "step")), group).filter(F.col("h") > 0)
    kernel = F.exp(-0.5 * F.pow((F.col("_x") - F.col("r")) / F.col("h"), 2)) / F.lit((2 * 3.141592653589793) ** 0.5)
    at = lambda x: ((x - F.col("x0")) / F.col("step")).cast("int")
    near = F.sequence(
        F.greatest(at(F.col("r") - KERNEL_REACH * F.col("h")), F.lit(0)), F.least(at(F.col("r") + KERNEL_REACH * F.col("h")), F.lit(points - 1))
    )
    spread = r.select(group, "r", "h", "_times", "x0", "step", F.explode(near).alias("point")).withColumn("_x", F.col("x0") + F.col("point") * F.col("step"))
    sums = spread.groupBy(group, "point").agg(F.sum(kernel * F.col("_times")).alias("_k"))
    out = grid.join(sums, [group, "point"], "left")
    ok = (F.col("n") >= 2) & (F.col("sd") > 0)
    dens = F.when(ok, F.coalesce("_k", F.lit(0.0)) / (F.col("n") * F.col("h")))
    return out.select(group, F.col("point").cast("int"), "x", dens.alias("density"))
