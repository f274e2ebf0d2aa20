"""Jobs that train, save, score and evaluate the outcome and goal models."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions.labels import percent_label, winner_label
from pitchline.functions.outcomes import match_result, rounded_goals
from pitchline.functions.probability import categorical_draw, hashed_uniform
from pitchline.operators import evaluation as ev
from pitchline.operators.boosting import BoostedTrees
from pitchline.plans import models as md
from pitchline.plans.features import FEATURES
from pitchline.plans.forecast_jobs import DEFAULT_SEED
from pitchline.plans import features as fe
from pitchline.plans.rating_jobs import build_feature_table, features_from, saved_features
from pitchline.session import source_tag, work_path
from pitchline.sources import Tables
from pitchline.sources.freshness import check_inputs, record_inputs

TRAINING_END = dt.date(2026, 6, 1)
HOLDOUT_CUT = dt.date(2024, 1, 1)
LEADERBOARD_CUT = dt.date(2023, 6, 1)
LEADERBOARD_END = dt.date(2026, 5, 1)

# Leaderboard models: name -> (kind, rows per leaf); boosted_b and boosted_c
# share one configuration, so one fitted model serves both.
LEADERBOARD = {
    "boosted_a": ("boosted", 70),
    "boosted_b": ("boosted", 50),
    "boosted_c": ("boosted", 50),
    "random_forest": ("random_forest", 50),
    "logistic": ("logistic", 0),
}


def _features(spark: SparkSession, base_dir: str, leak_free: bool = False) -> DataFrame:
    features = features_from(spark, base_dir, leak_free=True) if leak_free else feature_table(spark, base_dir)
    return features.select("match_id", "date", "result", "home_score", "away_score", *FEATURES)


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved feature table of these tables, built and saved first if there is none or the tables changed.

    All models read this one copy.
    """
    try:
        return saved_features(spark, base_dir)
    except FileNotFoundError:
        return build_feature_table(spark, base_dir)


def train_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the outcome model on complete rows before 2026-06-01, save it, score later complete rows."""
    feats = md.checkpointed(_features(spark, base_dir))
    model = md.fit_outcome_model(md.before(feats, TRAINING_END))
    path = md.model_path(spark, "outcome", base_dir)
    md.save(model, path)
    record_inputs(spark, base_dir, path)
    return md.score(md.load(spark, path), md.from_day(feats, TRAINING_END))


def saved_outcome_model(spark: SparkSession, base_dir: str) -> BoostedTrees:
    """The model that ``train_outcome_model`` last saved for these tables.

    Fails with ``FileNotFoundError`` when there is none, and with
    ``OutdatedError`` when the tables changed since.
    """
    path = md.model_path(spark, "outcome", base_dir)
    model = md.load(spark, path)
    check_inputs(spark, base_dir, path, "the outcome model")
    return model


def outcome_model(spark: SparkSession, base_dir: str) -> BoostedTrees:
    """The saved outcome model, trained and saved first if there is none or the tables changed."""
    try:
        return saved_outcome_model(spark, base_dir)
    except FileNotFoundError:
        train_outcome_model(spark, base_dir)
        return saved_outcome_model(spark, base_dir)


def score_fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch-score every feature row with all ten features using the saved outcome model.

    Fails with ``FileNotFoundError`` when no model is saved for these tables, or an outdated one.
    """
    return md.score(saved_outcome_model(spark, base_dir), _features(spark, base_dir))


def train_and_score_fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all fixtures, after training and saving the outcome model if there is none."""
    outcome_model(spark, base_dir)
    return score_fixtures(spark, base_dir)


def holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit before 2024-01-01, score later played matches, report accuracy, log loss and AUCs."""
    return _holdout(_features(spark, base_dir))


def holdout_evaluation_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same hold-out evaluation on leak-free features.

    Rankings and ratings come from the latest rows strictly before each
    match day instead of the nearest rows, which can postdate the match and
    encode its result. Comparing the two reports shows how much of the
    model's score comes from that leak.
    """
    return _holdout(_features(spark, base_dir, leak_free=True))


def _holdout(features: DataFrame) -> DataFrame:
    feats = md.checkpointed(md.complete(features))
    train = md.before(feats, HOLDOUT_CUT)
    test = md.from_day(feats, HOLDOUT_CUT)
    model = md.fit_outcome_model(train)
    scored = md.score(model, test, keep=["match_id", "result"])
    rows = scored.select(
        F.lit("model").alias("group"), F.col("result").alias("label"), "predicted",
        F.col("p_draw"), F.col("p_local").alias("p_home"), F.col("p_away"),
    )
    summary = ev.accuracy_and_log_loss(rows, ["group"])
    aucs = ev.roc_auc(rows, ["group"])
    no_class = F.lit(None).cast("int").alias("class_label")

    def count_row(df: DataFrame, name: str) -> DataFrame:
        n = df.agg(F.count(F.lit(1)).cast("double").alias("value"))
        return n.select(F.lit(name).alias("metric"), no_class, "value")

    out = summary.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("log_loss").alias("metric"), F.col("log_loss").alias("value")),
    ))).select("metric", no_class, "value")
    out = out.unionByName(
        aucs.select(F.lit("roc_auc").alias("metric"), F.col("class_label").cast("int"), F.col("auc").alias("value"))
    )
    return out.unionByName(count_row(train, "n_train")).unionByName(count_row(test, "n_test"))


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit several classifiers on one time split and rank them by test accuracy."""
    feats = md.checkpointed(md.complete(_features(spark, base_dir)))
    train = md.before(feats, LEADERBOARD_CUT)
    test = md.from_day(feats, LEADERBOARD_CUT, LEADERBOARD_END)
    configs = sorted(set(LEADERBOARD.values()))
    # The fits are independent Spark jobs; submitting them from a few threads
    # lets the cluster run them side by side, as MLlib's own parallelism does.
    with ThreadPoolExecutor(max_workers=len(configs)) as pool:
        models = dict(zip(configs, pool.map(lambda c: md.fit_outcome_model(train, c[0], c[1], weighted=False), configs)))
    scored = None
    for name, config in LEADERBOARD.items():
        s = md.score(models[config], test, keep=["match_id", "result"]).withColumn("model", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
    rows = scored.select("model", F.col("result").alias("label"), "predicted", "p_draw",
                         F.col("p_local").alias("p_home"), "p_away")
    board = ev.accuracy_and_log_loss(rows, ["model"])
    # One row per model reaches this window.
    w = Window.orderBy(F.desc("accuracy"), F.asc("model"))
    return board.select("model", "accuracy", "log_loss", F.row_number().over(w).alias("rank"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten features ranked by importance in the leaderboard's boosted_c model."""
    feats = md.checkpointed(md.complete(_features(spark, base_dir)))
    kind, leaf = LEADERBOARD["boosted_c"]
    model = md.fit_outcome_model(md.before(feats, LEADERBOARD_CUT), kind, leaf, weighted=False)
    shares = model.importances(len(FEATURES)).sum(axis=0)
    total = shares.sum()
    shares = [(f, float(v / total) if total > 0 else 1.0 / len(FEATURES)) for f, v in zip(FEATURES, shares)]
    df = spark.createDataFrame(shares, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("feature", "importance", F.row_number().over(w).alias("rank"))


def expected_goals_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit home and away goal-rate models on played rows before 2026-06-01; rates for complete rows."""
    feats = md.checkpointed(_features(spark, base_dir))
    home, away = md.fit_goal_models(md.before(feats, TRAINING_END))
    md.save(home, md.model_path(spark, "home_goals", base_dir))
    md.save(away, md.model_path(spark, "away_goals", base_dir))
    return md.predict_goals(home, away, feats, keep=["match_id"])


def goal_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goal models fitted before 2024-01-01, evaluated on later played matches."""
    feats = md.checkpointed(
        md.complete(_features(spark, base_dir), label=None).filter(
            (F.col("home_score") >= 0) & (F.col("away_score") >= 0)
        )
    )
    home, away = md.fit_goal_models(md.before(feats, HOLDOUT_CUT))
    test = md.from_day(feats, HOLDOUT_CUT)
    pred = md.predict_goals(home, away, test, keep=["match_id", "home_score", "away_score"])
    def side(name: str, score: str, rate: str) -> F.Column:
        return F.struct(F.lit(name).alias("side"), F.col(score).cast("double").alias("y"), F.col(rate).alias("mu"))

    sides = pred.select(F.inline(F.array(
        side("local", "home_score", "lambda_local"), side("away", "away_score", "lambda_away")
    )))
    e = F.col("y") - F.col("mu")
    per_side = sides.groupBy("side").agg(
        F.avg(ev.poisson_deviance(F.col("y"), F.col("mu"))).alias("poisson_deviance"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
    ).withColumn("rmse", F.sqrt("mse"))
    long = per_side.select("side", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("poisson_deviance", "mae", "mse", "rmse")
    ])))
    picks = pred.select(
        (match_result(rounded_goals("lambda_local"), rounded_goals("lambda_away"))
         == match_result("home_score", "away_score")).cast("double").alias("hit")
    )
    acc = picks.agg(F.avg("hit").alias("value")).select(F.lit("outcome_accuracy").alias("metric"),
                                                        F.lit("both").alias("side"), "value")
    return long.select("metric", "side", "value").unionByName(acc)


def predict_pair_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neutral-venue draw and win probabilities for each requested pair of known teams.

    Each pair is scored in both orientations and the two are averaged, which
    removes home advantage: p_a = (p1 home + p2 away) / 2, p_b = (p1 away +
    p2 home) / 2, p_draw = (p1 draw + p2 draw) / 2, renormalised. Requests
    naming an unknown team or the same team twice are written to a rejects
    report instead.

    Fails with ``FileNotFoundError`` when the model or the feature table is
    missing, or when the tables changed since they were saved.
    """
    t = Tables(spark, base_dir)
    model = saved_outcome_model(spark, base_dir)
    snapshot = md.checkpointed(fe.latest_team_snapshot(saved_features(spark, base_dir)))
    requests = fe.clean_requests(t.pair_requests)
    known = snapshot.select("team")
    reasons = requests.join(known.withColumnRenamed("team", "team_a"), "team_a", "left_anti").select(
        "request_id", F.lit("unknown team_a").alias("reason")
    ).unionByName(
        requests.join(known.withColumnRenamed("team", "team_b"), "team_b", "left_anti").select(
            "request_id", F.lit("unknown team_b").alias("reason"))
    ).unionByName(
        requests.filter(F.col("team_a") == F.col("team_b")).select("request_id", F.lit("same team twice").alias("reason"))
    )
    requests.join(reasons, "request_id").write.mode("overwrite").parquet(
        work_path(spark, "reports", f"rejected_pair_requests-{source_tag(base_dir)}")
    )
    odds = pair_odds(model, fe.pair_features(t.pair_requests, snapshot))
    return odds.join(requests.select("request_id", "team_a", "team_b"), "request_id").select(
        "request_id", "team_a", "team_b", "p_draw", "p_a", "p_b"
    )


def train_and_predict_pair_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odds of the requested pairs, after training and saving the outcome model if there is none for these tables."""
    outcome_model(spark, base_dir)
    return predict_pair_odds(spark, base_dir)


def pair_odds(model, pairs: DataFrame) -> DataFrame:
    """Average both orientations of each pair into neutral-venue (p_draw, p_a, p_b)."""
    scored = md.score(model, pairs, keep=["request_id", "orientation"], allow_missing=True)
    first = F.col("orientation") == 0
    per_request = scored.groupBy("request_id").agg(
        F.avg("p_draw").alias("d"),
        F.avg(F.when(first, F.col("p_local")).otherwise(F.col("p_away"))).alias("a"),
        F.avg(F.when(first, F.col("p_away")).otherwise(F.col("p_local"))).alias("b"),
    )
    total = F.col("d") + F.col("a") + F.col("b")
    return per_request.select("request_id", (F.col("d") / total).alias("p_draw"),
                              (F.col("a") / total).alias("p_a"), (F.col("b") / total).alias("p_b"))


#: Draws that one row stands for until they are made.
DRAWS_AT_ONCE = 10_000


def simulate_pair_requests(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Simulate the requested number of results of each pair and report how often each outcome occurred."""
    requests = fe.clean_requests(Tables(spark, base_dir).pair_requests).select("request_id", "n_draws")
    return simulated_outcomes(predict_pair_odds(spark, base_dir).join(requests, "request_id"), seed)


def train_and_simulate_pair_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simulated results of the requested pairs, after training and saving the outcome model if there is none for these tables."""
    outcome_model(spark, base_dir)
    return simulate_pair_requests(spark, base_dir)


def simulated_outcomes(odds: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw ``n_draws`` results for each row of odds; one row per outcome that occurs.

    A draw depends only on the seed, the request and its own number, so the
    rows stay the same however the data is split.
    """
    end = F.col("n_draws").cast("long")
    blocks = odds.where("n_draws > 0").withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), end - 1, F.lit(DRAWS_AT_ONCE).cast("long"))))
    draw = F.explode(F.sequence("start", F.least(F.col("start") + DRAWS_AT_ONCE, end) - 1))
    draws = blocks.select("request_id", "p_draw", "p_a", draw.alias("draw"))
    outcome = categorical_draw(hashed_uniform(seed, F.col("request_id"), F.col("draw")), F.col("p_draw"), F.col("p_a"))
    counts = draws.groupBy("request_id", outcome.alias("drawn")).agg(F.count(F.lit(1)).alias("times"))
    labels = F.array(F.lit("Draw"), winner_label("team_a"), winner_label("team_b"))
    share = F.col("times") / F.col("n_draws")
    named = counts.join(odds, "request_id").select(
        "request_id", labels[F.col("drawn")].alias("outcome"), F.array("p_draw", "p_a", "p_b")[F.col("drawn")].alias("probability"),
        "times", (F.lit(100.0) * F.col("times") / F.col("n_draws")).alias("pct"), percent_label(share).alias("label"),
    )
    report = F.format_string("%s: %s (%d times)", "outcome", "label", "times")
    return named.withColumn("report", report).drop("label")
