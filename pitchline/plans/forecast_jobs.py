"""Jobs that evaluate issued forecasts against results, and turn forecasts into picks.

Evaluation rows pair each played current match with a provider's latest
usable forecast for it: the forecast with the greatest issued_at (then the
greatest forecast_id) among those with all three probabilities, scaled to
sum 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.outcomes import draw_threshold_pick, likeliest_class, match_result, rounded_goals
from pitchline.functions import probability as prob
from pitchline.functions.probability import categorical_draw, hashed_uniform
from pitchline.operators import evaluation as ev
from pitchline.operators.current import current_matches, latest_per_key, played
from pitchline.plans.sql_fragments import CURRENT_MATCHES
from pitchline.sources import Tables

HOUSE = "house_model"
DRAW_THRESHOLDS = (0.12, 0.15)
DEFAULT_SEED = 45


def usable_forecasts(forecasts: DataFrame, provider: str | None = None) -> DataFrame:
    """Latest forecast with all three probabilities per (provider, match), scaled to sum 1."""
    f = forecasts.filter(F.col("p_draw").isNotNull() & F.col("p_home").isNotNull() & F.col("p_away").isNotNull())
    if provider is not None:
        f = f.filter(F.col("provider") == provider)
    latest = latest_per_key(f, ["provider", "match_id"], [F.col("issued_at"), F.col("forecast_id")])
    total = F.col("p_draw") + F.col("p_home") + F.col("p_away")
    return latest.withColumns({
        "p_draw": F.col("p_draw") / total,
        "p_home": F.col("p_home") / total,
        "p_away": F.col("p_away") / total,
    })


def evaluation_rows(t: Tables, provider: str | None = None) -> DataFrame:
    """Played current matches with each provider's latest usable forecast, label and pick."""
    matches = played(current_matches(t.match_results, ["home_score", "away_score"])).select(
        "match_id", match_result("home_score", "away_score").alias("label")
    )
    f = usable_forecasts(t.match_forecasts, provider)
    rows = matches.join(f.select("provider", "match_id", "p_draw", "p_home", "p_away"), "match_id")
    return rows.withColumn("predicted", likeliest_class("p_draw", "p_home", "p_away"))


EVALUATION_ROWS = f"""
m AS ({CURRENT_MATCHES}),
f AS (SELECT * FROM match_forecasts WHERE p_draw IS NOT NULL AND p_home IS NOT NULL AND p_away IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY provider, match_id ORDER BY issued_at DESC, forecast_id DESC) = 1),
fs AS (SELECT provider, match_id, p_draw / (p_draw + p_home + p_away) AS pd,
              p_home / (p_draw + p_home + p_away) AS ph, p_away / (p_draw + p_home + p_away) AS pa FROM f),
ev AS (SELECT fs.*, CASE WHEN m.home_score > m.away_score THEN 1 WHEN m.home_score < m.away_score THEN 2 ELSE 0 END AS label,
              CASE WHEN pd >= ph AND pd >= pa THEN 0 WHEN ph >= pa THEN 1 ELSE 2 END AS predicted
       FROM m JOIN fs ON fs.match_id = m.match_id
       WHERE m.home_score IS NOT NULL AND m.away_score IS NOT NULL AND m.home_score >= 0 AND m.away_score >= 0)
"""


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of played matches whose likeliest forecast outcome happened, per provider."""
    return ev.accuracy_and_log_loss(evaluation_rows(Tables(spark, base_dir)), ["provider"]).select(
        "provider", "matches", "accuracy"
    )


FORECAST_ACCURACY_SQL = f"""
WITH {EVALUATION_ROWS}
SELECT provider, count(*) AS matches, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ev GROUP BY provider
"""


def forecast_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean negative log probability of the actual outcome, per provider."""
    return ev.accuracy_and_log_loss(evaluation_rows(Tables(spark, base_dir)), ["provider"]).select(
        "provider", "matches", "log_loss"
    )


FORECAST_LOG_LOSS_SQL = f"""
WITH {EVALUATION_ROWS}
SELECT provider, count(*) AS matches,
       avg(-ln(least(greatest(CASE label WHEN 0 THEN pd WHEN 1 THEN ph ELSE pa END, pow(2, -52)), 1 - pow(2, -52))))
         AS log_loss
FROM ev GROUP BY provider
"""


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per outcome class, with macro and weighted means."""
    return ev.classification_report(evaluation_rows(Tables(spark, base_dir)), ["provider"])


CLASSIFICATION_REPORT_SQL = f"""
WITH {EVALUATION_ROWS},
c AS (SELECT provider, k AS cls, count(*) FILTER (WHERE label = k) AS support,
             count(*) FILTER (WHERE label = k AND predicted = k) AS correct,
             count(*) FILTER (WHERE predicted = k) AS pred_n
      FROM ev, (VALUES (0), (1), (2)) v(k) GROUP BY provider, k),
s AS (SELECT provider, cls, support,
             CASE WHEN pred_n = 0 THEN 0.0 ELSE correct / pred_n END AS p,
             CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS r FROM c),
s2 AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM s)
SELECT provider, CAST(cls AS VARCHAR) AS class, p AS precision, r AS recall, f AS f1, support FROM s2
UNION ALL
SELECT provider, 'macro', avg(p), avg(r), avg(f), sum(support) FROM s2 GROUP BY provider
UNION ALL
SELECT provider, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support) FROM s2 GROUP BY provider
"""


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All nine (actual, predicted) cells per provider, zeros included."""
    cells = ev.confusion_counts(evaluation_rows(Tables(spark, base_dir)), ["provider"])
    return cells.select("provider", "actual", "predicted", "matches")


CONFUSION_MATRIX_SQL = f"""
WITH {EVALUATION_ROWS},
g AS (SELECT DISTINCT provider FROM ev)
SELECT g.provider, a.k AS actual, p.k AS predicted,
       (SELECT count(*) FROM ev WHERE ev.provider = g.provider AND ev.label = a.k AND ev.predicted = p.k) AS matches
FROM g, (VALUES (0), (1), (2)) a(k), (VALUES (0), (1), (2)) p(k)
"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-vs-rest ROC points of the house model per class, every distinct score kept."""
    rows = evaluation_rows(Tables(spark, base_dir), HOUSE)
    return ev.roc_curve(rows, []).select("class_label", "threshold", "fpr", "tpr")


ONE_VS_REST = """
long AS (SELECT provider, label, 0 AS class_label, pd AS score FROM ev
         UNION ALL SELECT provider, label, 1, ph FROM ev UNION ALL SELECT provider, label, 2, pa FROM ev)
"""

ROC_CURVE_SQL = f"""
WITH {EVALUATION_ROWS}, {ONE_VS_REST},
a AS (SELECT class_label, score, count(*) FILTER (WHERE label = class_label) AS pos,
             count(*) FILTER (WHERE label <> class_label) AS neg
      FROM long WHERE provider = 'house_model' GROUP BY 1, 2),
t AS (SELECT class_label, sum(pos) AS P, sum(neg) AS N FROM a GROUP BY 1)
SELECT a.class_label, score AS threshold,
       sum(neg) OVER w / t.N AS fpr, sum(pos) OVER w / t.P AS tpr
FROM a JOIN t USING (class_label)
WINDOW w AS (PARTITION BY a.class_label ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL SELECT class_label, NULL, 0.0, 0.0 FROM t
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the one-vs-rest ROC curve per provider and class."""
    return ev.roc_auc(evaluation_rows(Tables(spark, base_dir)), ["provider"])


ROC_AUC_SQL = f"""
WITH {EVALUATION_ROWS}, {ONE_VS_REST},
r AS (SELECT *, rank() OVER (PARTITION BY provider, class_label ORDER BY score)
                + (count(*) OVER (PARTITION BY provider, class_label, score) - 1) / 2.0 AS avg_rank
      FROM long),
s AS (SELECT provider, class_label, count(*) FILTER (WHERE label = class_label) AS positives,
             count(*) FILTER (WHERE label <> class_label) AS negatives,
             sum(avg_rank) FILTER (WHERE label = class_label) AS rank_sum
      FROM r GROUP BY 1, 2)
SELECT provider, class_label, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM s
"""


def _goal_rows(t: Tables, positive: bool, provider: str | None = None) -> DataFrame:
    """Per (provider, match, side): actual goals and that side's expected goals.

    Per side, the latest forecast (greatest issued_at, then forecast_id) with
    that side's expected goals present (and positive when asked).
    """
    matches = played(current_matches(t.match_results, ["home_score", "away_score"])).select("match_id", "home_score", "away_score")
    f = t.match_forecasts if provider is None else t.match_forecasts.filter(F.col("provider") == provider)
    sides = f.select(
        "provider", "match_id", "issued_at", "forecast_id",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("exp_home_goals").alias("mu")),
            F.struct(F.lit("away").alias("side"), F.col("exp_away_goals").alias("mu")),
        )),
    ).filter(F.col("mu").isNotNull() & ((F.col("mu") > 0) if positive else F.lit(True)))
    latest = latest_per_key(sides, ["provider", "match_id", "side"], [F.col("issued_at"), F.col("forecast_id")])
    rows = latest.join(matches, "match_id")
    y = F.when(F.col("side") == "home", F.col("home_score")).otherwise(F.col("away_score")).cast("double")
    return rows.select("provider", "match_id", "side", y.alias("y"), "mu")


def _goal_rows_sql(positive: bool, provider: str | None = None) -> str:
    cond = "mu > 0" if positive else "TRUE"
    prov = f"AND provider = '{provider}'" if provider else ""
    return f"""
m AS ({CURRENT_MATCHES}),
s AS (SELECT provider, match_id, issued_at, forecast_id, 'home' AS side, exp_home_goals AS mu FROM match_forecasts
      UNION ALL SELECT provider, match_id, issued_at, forecast_id, 'away', exp_away_goals FROM match_forecasts),
l AS (SELECT * FROM s WHERE mu IS NOT NULL AND {cond} {prov}
      QUALIFY row_number() OVER (PARTITION BY provider, match_id, side ORDER BY issued_at DESC, forecast_id DESC) = 1),
g AS (SELECT l.provider, l.match_id, l.side, l.mu,
             CAST(CASE WHEN l.side = 'home' THEN m.home_score ELSE m.away_score END AS DOUBLE) AS y
      FROM l JOIN m ON m.match_id = l.match_id
      WHERE m.home_score IS NOT NULL AND m.away_score IS NOT NULL AND m.home_score >= 0 AND m.away_score >= 0)
"""


def poisson_deviance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Poisson deviance of expected goals against actual goals, per provider and side."""
    rows = _goal_rows(Tables(spark, base_dir), positive=True)
    return rows.groupBy("provider", "side").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(ev.poisson_deviance(F.col("y"), F.col("mu"))).alias("deviance")
    )


POISSON_DEVIANCE_SQL = f"""
WITH {_goal_rows_sql(True)}
SELECT provider, side, count(*) AS matches,
       avg(2 * (CASE WHEN y = 0 THEN 0 ELSE y * ln(y / mu) END - y + mu)) AS deviance
FROM g GROUP BY 1, 2
"""


def goal_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute and squared errors of expected goals, and the root of the latter."""
    rows = _goal_rows(Tables(spark, base_dir), positive=False)
    e = F.col("y") - F.col("mu")
    out = rows.groupBy("provider", "side").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse")
    )
    return out.withColumn("rmse", F.sqrt("mse"))


GOAL_ERRORS_SQL = f"""
WITH {_goal_rows_sql(False)}
SELECT provider, side, count(*) AS matches, avg(abs(y - mu)) AS mae, avg((y - mu) * (y - mu)) AS mse,
       sqrt(avg((y - mu) * (y - mu))) AS rmse
FROM g GROUP BY 1, 2
"""


def _residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _goal_rows(Tables(spark, base_dir), positive=False, provider=HOUSE)
    return rows.select("side", (F.col("y") - F.col("mu")).alias("r"))


def residual_histogram(spark: SparkSession, base_dir: str, bins: int = 15) -> DataFrame:
    """House-model expected-goal residuals in equal-width bins per side."""
    return ev.residual_histogram(_residuals(spark, base_dir), "side", bins)


RESIDUAL_HISTOGRAM_SQL = f"""
WITH {_goal_rows_sql(False, HOUSE)},
r AS (SELECT side, y - mu AS r FROM g),
st AS (SELECT side, min(r) AS lo, max(r) AS hi FROM r GROUP BY side),
b AS (SELECT r.side, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((r - lo) / ((hi - lo) / 15)) AS INTEGER) + 1, 15) END AS bin
      FROM r JOIN st USING (side)),
c AS (SELECT side, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT st.side, CAST(k.range AS INTEGER) AS bin, lo, hi, coalesce(c.n, 0) AS count
FROM st, range(1, 16) k LEFT JOIN c ON c.side = st.side AND c.bin = k.range
"""


def residual_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of house-model residuals per side on a 200-point grid."""
    return ev.residual_density(_residuals(spark, base_dir), "side", points)


RESIDUAL_DENSITY_SQL = f"""
WITH {_goal_rows_sql(False, HOUSE)},
r AS (SELECT side, y - mu AS r FROM g),
st AS (SELECT side, count(*) AS n, stddev_samp(r) AS sd, min(r) AS rmin, max(r) AS rmax FROM r GROUP BY side),
st2 AS (SELECT *, sd * pow(n, -0.2) AS h FROM st),
grid AS (SELECT side, n, sd, h, CAST(k.range AS INTEGER) AS point,
                (rmin - 3 * h) + k.range * (((rmax + 3 * h) - (rmin - 3 * h)) / 199) AS x
         FROM st2, range(0, 200) k),
d AS (SELECT grid.side, grid.point, sum(exp(-0.5 * pow((grid.x - r.r) / grid.h, 2)) / sqrt(2 * pi())) AS k
      FROM grid JOIN r ON r.side = grid.side WHERE grid.h > 0 GROUP BY 1, 2)
SELECT grid.side, grid.point, grid.x, CASE WHEN n >= 2 AND sd > 0 THEN d.k / (n * h) END AS density
FROM grid LEFT JOIN d ON d.side = grid.side AND d.point = grid.point
"""


def draw_threshold_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and confusion counts of threshold draw picks, for thresholds 0.12 and 0.15."""
    rows = evaluation_rows(Tables(spark, base_dir), HOUSE)
    per_t = rows.select(
        "label", "p_home", "p_away", F.explode(F.array(*[F.lit(t) for t in DRAW_THRESHOLDS])).alias("t")
    )
    per_t = per_t.withColumn(
        "pick",
        F.when(F.abs(F.col("p_home") - F.col("p_away")) < F.col("t"), F.lit(0))
        .when(F.col("p_home") > F.col("p_away"), F.lit(1))
        .otherwise(F.lit(2)),
    )
    cells = ev.confusion_counts(per_t, ["t"], actual="label", predicted="pick", names=("actual", "pick"))
    acc = per_t.groupBy("t").agg(F.avg((F.col("pick") == F.col("label")).cast("double")).alias("accuracy"))
    return cells.join(acc, "t").select("t", "actual", "pick", "matches", "accuracy")


DRAW_THRESHOLD_REPORT_SQL = f"""
WITH {EVALUATION_ROWS},
p AS (SELECT t.t, label, CASE WHEN abs(ph - pa) < t.t THEN 0 WHEN ph > pa THEN 1 ELSE 2 END AS pick
      FROM ev, (VALUES (0.12), (0.15)) t(t) WHERE provider = 'house_model'),
acc AS (SELECT t, avg(CASE WHEN pick = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM p GROUP BY t)
SELECT CAST(acc.t AS DOUBLE) AS t, a.k AS actual, k.k AS pick,
       (SELECT count(*) FROM p WHERE p.t = acc.t AND p.label = a.k AND p.pick = k.k) AS matches, accuracy
FROM acc, (VALUES (0), (1), (2)) a(k), (VALUES (0), (1), (2)) k(k)
"""


def draw_threshold_picks(spark: SparkSession, base_dir: str, t: float = 0.15) -> DataFrame:
    """Per match: a draw when the house model's win probabilities are close, else the likelier side."""
    f = usable_forecasts(Tables(spark, base_dir).match_forecasts, HOUSE)
    return f.select("match_id", "p_home", "p_away", draw_threshold_pick("p_home", "p_away", t).alias("pick"))


HOUSE_FORECASTS = """
hf AS (SELECT match_id, p_draw / (p_draw + p_home + p_away) AS pd, p_home / (p_draw + p_home + p_away) AS ph,
              p_away / (p_draw + p_home + p_away) AS pa
       FROM match_forecasts
       WHERE provider = 'house_model' AND p_draw IS NOT NULL AND p_home IS NOT NULL AND p_away IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY issued_at DESC, forecast_id DESC) = 1)
"""

DRAW_THRESHOLD_PICKS_SQL = f"""
WITH {HOUSE_FORECASTS}
SELECT match_id, ph AS p_home, pa AS p_away, CASE WHEN abs(ph - pa) < 0.15 THEN 0 WHEN ph > pa THEN 1 ELSE 2 END AS pick
FROM hf
"""


def poisson_outcome_probs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact win, draw and loss probabilities implied by each forecast's two goal rates."""
    f = Tables(spark, base_dir).match_forecasts.filter(
        (F.col("exp_home_goals") > 0) & (F.col("exp_away_goals") > 0)
    )
    p = prob.poisson_outcome_probs("exp_home_goals", "exp_away_goals")
    out = f.select("forecast_id", "match_id", p.alias("_p"))
    return out.select("forecast_id", "match_id", F.col("_p.home").alias("p_home_win"),
                      F.col("_p.draw").alias("p_draw"), F.col("_p.away").alias("p_away_win"))


POISSON_OUTCOME_PROBS_SQL = """
WITH f AS (SELECT forecast_id, match_id, exp_home_goals AS a, exp_away_goals AS b,
                  CAST(ceil(greatest(exp_home_goals, exp_away_goals) + 10 * sqrt(greatest(exp_home_goals, exp_away_goals)) + 10) AS BIGINT) AS kmax
           FROM match_forecasts WHERE exp_home_goals > 0 AND exp_away_goals > 0),
k AS (SELECT forecast_id, match_id, a, b, unnest(generate_series(0, kmax)) AS i FROM f),
px AS (SELECT *, exp(-a + i * ln(a) - lgamma(i + 1)) AS pa_i, exp(-b + i * ln(b) - lgamma(i + 1)) AS pb_i FROM k),
pairs AS (SELECT x.forecast_id, any_value(x.match_id) AS match_id,
                 sum(x.pa_i * y.pb_i) FILTER (WHERE x.i > y.i) AS h,
                 sum(x.pa_i * y.pb_i) FILTER (WHERE x.i = y.i) AS d,
                 sum(x.pa_i * y.pb_i) FILTER (WHERE x.i < y.i) AS w
          FROM px x JOIN px y ON x.forecast_id = y.forecast_id GROUP BY x.forecast_id)
SELECT forecast_id, match_id, h / (h + d + w) AS p_home_win, d / (h + d + w) AS p_draw, w / (h + d + w) AS p_away_win
FROM pairs
"""


def rounded_score_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted outcome from expected goals rounded half to even."""
    f = Tables(spark, base_dir).match_forecasts.filter(
        F.col("exp_home_goals").isNotNull() & F.col("exp_away_goals").isNotNull()
    )
    out = f.select("forecast_id", "match_id", rounded_goals("exp_home_goals").alias("home_goals"),
                   rounded_goals("exp_away_goals").alias("away_goals"))
    return out.withColumn("predicted", match_result("home_goals", "away_goals"))


ROUNDED_SCORE_RESULT_SQL = """
WITH r AS (SELECT forecast_id, match_id, CAST(round_even(exp_home_goals, 0) AS INTEGER) AS home_goals,
                  CAST(round_even(exp_away_goals, 0) AS INTEGER) AS away_goals
           FROM match_forecasts WHERE exp_home_goals IS NOT NULL AND exp_away_goals IS NOT NULL)
SELECT *, CASE WHEN home_goals > away_goals THEN 1 WHEN home_goals < away_goals THEN 2 ELSE 0 END AS predicted FROM r
"""


def sample_outcomes(spark: SparkSession, base_dir: str, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """n simulated outcomes per match from its house-model forecast, repeatable for a seed.

    Each draw's uniform number is a hash of (seed, match_id, draw_id), so
    the rows do not depend on how the data is partitioned.
    """
    f = usable_forecasts(Tables(spark, base_dir).match_forecasts, HOUSE)
    draws = f.select("match_id", "p_draw", "p_home", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("draw_id"))
    u = hashed_uniform(seed, F.col("match_id"), F.col("draw_id"))
    return draws.select("match_id", "draw_id", categorical_draw(u, F.col("p_draw"), F.col("p_home")).alias("outcome"))


def outcome_frequencies(spark: SparkSession, base_dir: str, n: int = 10_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Count and percentage of each simulated outcome per match over n draws."""
    return outcome_counts(usable_forecasts(Tables(spark, base_dir).match_forecasts, HOUSE), n, seed)


def outcome_counts(forecasts: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """How often each outcome occurs in n draws per match, counted inside the match's row: draws first, then home wins among the rest."""
    drawn = forecasts.select("match_id", "p_draw", "p_home", prob.binomial_count(F.lit(n), F.col("p_draw"), seed, "match_id", F.lit(0)).alias("drawn"))
    among_rest = F.when(F.col("p_draw") < 1, F.least(F.col("p_home") / (1 - F.col("p_draw")), F.lit(1.0))).otherwise(F.lit(0.0))
    won = prob.binomial_count(F.col("rest"), F.col("among_rest"), seed, "match_id", F.lit(1))
    rows = drawn.withColumns({"rest": n - F.col("drawn"), "among_rest": among_rest}).withColumn("won", won)
    counts = F.posexplode(F.array("drawn", "won", F.col("rest") - F.col("won"))).alias("outcome", "draws")
    return rows.select("match_id", counts).where("draws > 0").withColumn("pct", F.col("draws") * F.lit(100.0) / F.lit(n))


CALIBRATION_BINS = 10


def forecast_calibration(spark: SparkSession, base_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Calibration of each provider's probabilities: per class and probability bin, the mean
    forecast probability against the observed share of that outcome."""
    rows = evaluation_rows(Tables(spark, base_dir))
    long = ev.one_vs_rest_scores(rows, ["provider"])
    b = F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return long.groupBy("provider", "class_label", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_probability"),
        F.avg(F.col("pos").cast("double")).alias("observed_rate"),
    )


FORECAST_CALIBRATION_SQL = f"""
WITH {EVALUATION_ROWS}, {ONE_VS_REST}
SELECT provider, class_label, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(score) AS mean_probability, avg(CASE WHEN label = class_label THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM long GROUP BY 1, 2, 3
"""
