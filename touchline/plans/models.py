"""Models of match outcomes with Spark ML: outcome probabilities from the
pre-match odds, and total goals from match statistics.

Training and scoring are distributed Spark ML stages; models are trained
only on seasons before the one they score, and fitted models can be saved
to shared storage for later scoring.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import dec, match_date, num, result_by_goals, season_of

OUTCOMES = ["H", "D", "A"]
STAT_COLUMNS = ["HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR"]


def _seasoned(matches: DataFrame) -> DataFrame:
    md = match_date("Date")
    return matches.withColumn("season", season_of(md))


def _odds_features(matches: DataFrame) -> DataFrame:
    odds = matches.withColumns({"oh": dec("B365H"), "od": dec("B365D"), "oa": dec("B365A")}).where(
        (F.col("oh") > 0) & (F.col("od") > 0) & (F.col("oa") > 0)
    )
    over = 1 / F.col("oh") + 1 / F.col("od") + 1 / F.col("oa")
    return odds.withColumns({
        "ip_home": (1 / F.col("oh")) / over,
        "ip_draw": (1 / F.col("od")) / over,
        "ip_away": (1 / F.col("oa")) / over,
        "log_ratio": F.log(F.col("oa") / F.col("oh")),
    })


def outcome_model(train: DataFrame) -> PipelineModel:
    """Multinomial logistic regression of the result on odds-implied
    probabilities and the division."""
    label = StringIndexer(inputCol="outcome", outputCol="label", stringOrderType="alphabetAsc")
    div = StringIndexer(inputCol="div_key", outputCol="div_idx", handleInvalid="keep")
    div_vec = OneHotEncoder(inputCols=["div_idx"], outputCols=["div_vec"], handleInvalid="keep")
    features = VectorAssembler(
        inputCols=["ip_home", "ip_draw", "ip_away", "log_ratio", "div_vec"], outputCol="features"
    )
    lr = LogisticRegression(family="multinomial", maxIter=40, tol=1e-6, regParam=1e-4)
    return Pipeline(stages=[label, div, div_vec, features, lr]).fit(train)


def outcome_prediction(
    matches: DataFrame,
    predict_season: int = 2025,
    model_path: str | None = None,
    keep: tuple = (),
) -> DataFrame:
    """Probabilities of home win, draw and away win for every match of
    ``predict_season`` with readable odds, from a model trained on earlier
    seasons.  Uses only the division, teams, date and odds of a match.

    When ``model_path`` is given the fitted pipeline is saved there.
    ``keep`` names input columns to carry into the output (e.g. the goals,
    to measure accuracy afterwards); they are never used as features.
    """
    rows = _odds_features(_seasoned(matches)).withColumn("div_key", F.coalesce("Div", F.lit("")))
    train = rows.where(
        (F.col("season") < predict_season) & F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
    ).withColumn("outcome", result_by_goals("FTHG", "FTAG"))
    model = outcome_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return score_outcomes(model, rows.where(F.col("season") == predict_season), keep)


def score_outcomes(model: PipelineModel, rows: DataFrame, keep: tuple = ()) -> DataFrame:
    """Apply a fitted outcome model to rows carrying the odds features."""
    labels = model.stages[0].labels
    scored = model.transform(rows.drop("label", "outcome"))
    probs = vector_to_array("probability")
    p = {lab: probs[i] for i, lab in enumerate(labels)}
    best = F.array_max(probs)
    predicted = F.when(p["H"] == best, "H").when(p["D"] == best, "D").otherwise("A")
    return scored.select(
        "Div", "Date", "HomeTeam", "AwayTeam", predicted.alias("predicted"),
        p["H"].alias("p_home"), p["D"].alias("p_draw"), p["A"].alias("p_away"), *keep,
    )


def _stat_rows(matches: DataFrame) -> DataFrame:
    cols = {c: (F.col(c) if c in ("HS", "AS") else num(c)).cast("double") for c in STAT_COLUMNS}
    return _seasoned(matches).withColumns(cols).where(
        F.col("HS").isNotNull() & F.col("AS").isNotNull() & F.col("HST").isNotNull() & F.col("AST").isNotNull()
    )


def total_goals_prediction(
    matches: DataFrame, predict_season: int = 2025, model_path: str | None = None, keep: tuple = ()
) -> DataFrame:
    """Total goals estimated from match statistics (shots, shots on target,
    fouls, corners, cards) by a linear model trained on earlier seasons.

    Missing optional statistics are imputed with the training mean.
    ``keep`` names input columns to carry into the output, never features.
    """
    rows = _stat_rows(matches)
    train = rows.where(
        (F.col("season") < predict_season) & F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
    ).withColumn("label", F.col("FTHG").cast("double") + F.col("FTAG"))
    optional = [c for c in STAT_COLUMNS if c not in ("HS", "AS", "HST", "AST")]
    imputer = Imputer(inputCols=optional, outputCols=[f"{c}_i" for c in optional], strategy="mean")
    assembler = VectorAssembler(
        inputCols=["HS", "AS", "HST", "AST"] + [f"{c}_i" for c in optional], outputCol="features"
    )
    lr = LinearRegression(maxIter=50, regParam=1e-3, elasticNetParam=0.0)
    model = Pipeline(stages=[imputer, assembler, lr]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(rows.where(F.col("season") == predict_season))
    return scored.select("Div", "Date", "HomeTeam", "AwayTeam", F.col("prediction").alias("predicted_goals"), *keep)
