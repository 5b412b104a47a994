"""Model queries. Predictions are saved with an evaluation report comparing them to a baseline."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lingomart.models import activity, languages, partners
from lingomart.models.store import store_with_report
from lingomart.queries.dataset import LAST_LOADED_DAY, AS_OF_DAY, dimension, facts
from lingomart.sources.scratch import scratch_folder

# Hold out the last week of facts so forecasts can be evaluated against actuals.
FORECAST_CUTOFF = LAST_LOADED_DAY - activity.WEEK


def return_login_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's login probability and actual outcome for the last loaded week.

    Matching can use the probability to prioritize members likely to see a message soon.
    """
    logins = facts(spark, data_dir)
    dim = dimension(spark, data_dir)
    predictions = activity.predict_returns(logins, dim, FORECAST_CUTOFF)
    saved_predictions = _stored("return-model", predictions, activity.return_report)
    return saved_predictions.select("user_id", "probability", "returned")


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into six segments by login frequency and day-of-week activity.

    The segments distinguish daily users, weekend learners and one-time visitors.
    """
    return activity.segment_members(facts(spark, data_dir), dimension(spark, data_dir))


def login_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual login counts per country for the last loaded week.

    The forecast is a more stable baseline for volume checks than the previous day's count.
    """
    logins = facts(spark, data_dir)
    dim = dimension(spark, data_dir)
    forecasts = activity.forecast_logins(logins, dim, FORECAST_CUTOFF)
    return _stored("volume-forecast", forecasts, activity.forecast_report).drop(
        "baseline"
    )


def native_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a native language for members missing one and for the holdout set.

    Members without a native language cannot be matched as candidates.
    """
    dim = dimension(spark, data_dir)
    report_fn = partial(languages.native_language_report, dim=dim)
    return _stored(
        "native-language-model", languages.infer_native_languages(dim), report_fn
    )


def next_language_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three languages for each member to learn next, as of ``AS_OF_DAY``.

    Recommendations are evaluated against the languages members added after that date.
    """
    dim = dimension(spark, data_dir)
    report_fn = partial(languages.recommendation_report, dim=dim, day=AS_OF_DAY)
    return _stored(
        "recommender", languages.recommend_languages(dim, AS_OF_DAY), report_fn
    )


def learned_partner_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three candidates each member is most likely to meet online next week.

    The model combines language, activity, country and interest features; other rankings use one each.
    """
    dim = dimension(spark, data_dir)
    logins = facts(spark, data_dir)
    ranking = partners.train_partner_ranking(dim, logins, LAST_LOADED_DAY)
    return _stored("partner-ranking", ranking.partners, lambda _: ranking.report)


def _stored(
    model_name: str, predictions: DataFrame, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    output_dir = scratch_folder(predictions.sparkSession, model_name)
    return store_with_report(predictions, report_fn, output_dir)
