"""Login activity models: return prediction, member segmentation and login forecasting."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.functions.dates import ONE_DAY, explode_date_range
from lingomart.models.logistic import Features, fit_logistic
from lingomart.operators.facts import get_logins_with_country, get_member_logins
from lingomart.sources.scratch import materialize

WEEK = timedelta(days=7)

# Lookback windows for the login count features, in days up to the cutoff date.
RECENT_PERIODS = (7, 14, 28, 56)
# Lookback window for the baselines and the forecast's weekday medians.
BASELINE_DAYS = 28
# Half-life of a login's weight when computing country shares.
SHARE_HALF_LIFE_DAYS = 14


def predict_returns(facts: DataFrame, dim: DataFrame, cut: date) -> DataFrame:
    """Predict the ``probability`` that each member seen up to ``cut`` logs in the following week.

    The model is trained on a snapshot from one week earlier. The actual outcome ``returned`` and
    the baseline score ``logins_28d`` are included for ``return_report``.
    """
    filtered_facts = facts.filter(F.col("login_date") <= cut + WEEK)
    logins = materialize(get_member_logins(filtered_facts, dim), "logins")
    features = _return_features()
    model = fit_logistic(
        _build_activity_snapshot(logins, cut - WEEK), features, F.col("returned")
    )
    return _build_activity_snapshot(logins, cut).select(
        "user_id",
        model.probability(features).alias("probability"),
        "returned",
        f"logins_{BASELINE_DAYS}d",
    )


def return_report(predictions: DataFrame) -> DataFrame:
    """Report ROC AUC against a recent-logins baseline, and MSE against the best constant."""
    label = F.col("returned").cast("double")

    def area_under_roc(score_col: str) -> Column:
        scored = predictions.select(
            F.col(score_col).cast("double"), label.alias("label")
        )
        return F.lit(
            BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(scored)
        )

    return predictions.agg(
        F.count("*").alias("n_members"),
        area_under_roc("probability").alias("auc"),
        area_under_roc(f"logins_{BASELINE_DAYS}d").alias("baseline_auc"),
        F.avg((F.col("probability") - label) ** 2).alias("squared_error"),
        F.var_pop(label).alias("baseline_squared_error"),
    )


def segment_members(
    facts: DataFrame, dim: DataFrame, k: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster members by their login counts per day of the week.

    Many members have the same counts, so k-means runs on distinct vectors weighted by frequency.
    ``distance`` is the squared distance to the centroid of the member's segment.
    """
    weekday_counts = F.array(
        *(F.count_if(F.weekday("login_date") == day) for day in range(7))
    )
    members = materialize(
        get_member_logins(facts, dim)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_logins"),
            weekday_counts.cast("array<double>").alias("habit"),
        ),
        "habits",
    ).withColumn("features", array_to_vector(F.col("habit")))
    if members.isEmpty():
        clustered = members.withColumn("segment", F.lit(0))
    else:
        pattern_counts = materialize(members.groupBy("habit").count(), "habits")
        k_means = KMeans(
            k=k,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            tol=0.01,
        )
        model = k_means.fit(
            pattern_counts.withColumn("features", array_to_vector(F.col("habit")))
        )
        clustered = model.transform(members)

    centroid = F.array(*(F.avg(F.col("habit")[day]) for day in range(7)))
    centroids = clustered.groupBy("segment").agg(centroid.alias("mean"))
    distance = sum((F.col("habit")[day] - F.col("mean")[day]) ** 2 for day in range(7))
    # Safe to broadcast: there are at most k centroids.
    return clustered.join(F.broadcast(centroids), "segment").select(
        "user_id", "n_logins", "segment", distance.alias("distance")
    )


def forecast_logins(facts: DataFrame, dim: DataFrame, cut: date) -> DataFrame:
    """Forecast each country's logins for the seven days after ``cut``.

    A day's total is the median of the same weekday in recent weeks, which is robust to a spike or
    a missing load. It is allocated to countries by their share of logins, with exponential time
    decay. ``baseline`` is the country's unweighted recent mean, used by ``forecast_report``.
    """
    logins = get_logins_with_country(
        facts.filter(F.col("login_date") <= cut + WEEK), dim
    )
    daily_counts = materialize(
        logins.groupBy("login_date", "country").count(), "volume"
    )
    history = daily_counts.filter(F.col("login_date") <= cut)
    age_days = F.datediff(F.lit(cut), "login_date")

    weekday_totals = (
        history.filter(age_days < BASELINE_DAYS)
        .groupBy("login_date")
        .agg(F.sum("count").alias("total"))
        .groupBy(F.weekday("login_date").alias("weekday"))
        .agg(F.median("total").alias("total"))
    )
    weight = F.sum(F.col("count") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS))
    recent_total = F.sum(F.when(age_days < BASELINE_DAYS, F.col("count")).otherwise(0))
    country_stats = history.groupBy("country").agg(
        weight.alias("weight"), (recent_total / BASELINE_DAYS).alias("baseline")
    )
    forecast = F.col("total") * F.try_divide("weight", history.agg(weight).scalar())
    return (
        country_stats.withColumn(
            "login_date", explode_date_range(F.lit(cut + ONE_DAY), F.lit(cut + WEEK))
        )
        .withColumn("weekday", F.weekday("login_date"))
        .join(F.broadcast(weekday_totals), "weekday", "left")
        .join(daily_counts, ["login_date", "country"], "left")
        .select(
            "login_date",
            "country",
            F.coalesce(forecast, F.lit(0.0)).alias("forecast"),
            F.coalesce("count", F.lit(0)).alias("actual"),
            "baseline",
        )
    )


def forecast_report(forecasts: DataFrame) -> DataFrame:
    """Report the total absolute error of the forecast and of its baseline."""
    return forecasts.agg(
        F.sum("actual").alias("n_logins"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )


def _build_activity_snapshot(logins: DataFrame, cut: date) -> DataFrame:
    """Aggregate member activity as of ``cut``, with a ``returned`` label for the following week."""
    age_days = F.datediff(F.lit(cut), "login_date")
    past_login_age = F.when(age_days >= 0, age_days)
    members = logins.groupBy("user_id").agg(
        *(
            F.count_if(past_login_age < days).alias(f"logins_{days}d")
            for days in RECENT_PERIODS
        ),
        F.count(past_login_age).alias("logins"),
        F.min(past_login_age).alias("days_absent"),
        (F.max(past_login_age) + 1).alias("days_known"),
        F.max(age_days.between(-WEEK.days, -1)).alias("returned"),
    )
    return members.filter(F.col("logins") > 0)


def _return_features() -> Features:
    lookback_cols = (f"logins_{days}d" for days in RECENT_PERIODS)
    count_cols = (*lookback_cols, "logins", "days_absent", "days_known")
    # Expected number of logins since the last one, at the member's historical rate.
    expected_logins = F.col("days_absent") * F.col("logins") / F.col("days_known")
    return {
        **{name: F.log1p(name) for name in count_cols},
        "overdue": F.log1p(expected_logins),
    }
