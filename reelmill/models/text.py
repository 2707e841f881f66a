"""Review text models: spoiler detection, rating prediction and critic verdict classification."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.facts import (
    filter_dated_reviews,
    filter_not_null,
    with_numeric_rating,
)
from reelmill.functions.critics import has_verdict, is_fresh
from reelmill.functions.dates import iso_date
from reelmill.models import REVIEW_CUTOFF_YEAR
from reelmill.models.linear import (
    fit_classifier,
    with_predicted_rating,
    with_probability,
    with_text_features,
)
from reelmill.operators.skew import ensure_min_parallelism
from reelmill.sources import folders


def predict_spoiler_scores(
    reviews: DataFrame, cutoff_year: int = REVIEW_CUTOFF_YEAR
) -> DataFrame:
    """Train a spoiler classifier on labelled reviews before the cutoff year, and score all later ones from 0 to 1.

    `is_spoiler` must still be a nullable boolean, because unlabelled reviews have to be excluded from training.
    """
    dated_reviews = filter_dated_reviews(reviews)
    before_cutoff = F.year("review_day") < cutoff_year
    model = fit_classifier(
        _with_review_features(
            filter_not_null(dated_reviews.filter(before_cutoff), "is_spoiler")
        ),
        F.col("is_spoiler"),
    )
    scored = with_probability(
        _with_review_features(dated_reviews.filter(~before_cutoff)),
        model,
        "spoiler_score",
    )
    return scored.select(
        "movie_id", "user_id", "review_date", "is_spoiler", "spoiler_score"
    )


def predict_ratings_from_text(
    reviews: DataFrame, cutoff_year: int = REVIEW_CUTOFF_YEAR
) -> DataFrame:
    """Train on rated reviews before the cutoff year, and predict a rating for all remaining dated reviews."""
    dated_reviews = with_numeric_rating(filter_dated_reviews(reviews))
    is_train = (F.year("review_day") < cutoff_year) & F.col("rating").isNotNull()
    train_df, scoring_df = (
        _with_review_features(dated_reviews.filter(condition))
        for condition in (is_train, ~is_train)
    )
    predictions = with_predicted_rating(scoring_df, train_df)
    return predictions.select(
        "movie_id", "user_id", "review_date", "rating", "predicted_rating"
    )


def load_or_train_verdict_model(
    critic_reviews: DataFrame, path: str, cutoff_year: int = REVIEW_CUTOFF_YEAR
) -> LogisticRegressionModel | None:
    """Load the Fresh/Rotten classifier from `path`, training and saving it first if it does not exist.

    A restarted stream therefore reuses its original model. Returns None if there is no usable training data.
    """
    spark = critic_reviews.sparkSession
    marker_path = f"{path}/_saved"
    if not folders.exists(spark, marker_path):
        before_cutoff = F.year(iso_date(F.col("review_date"))) < cutoff_year
        train_reviews = critic_reviews.filter(
            has_verdict() & (F.col("review_content") != "") & before_cutoff
        )
        texts = ensure_min_parallelism(
            train_reviews.select("review_type", "review_content")
        )
        model = fit_classifier(with_text_features(texts, "review_content"), is_fresh())
        if model is None:
            return None
        model.write().overwrite().save(path)
        folders.write_metadata_file(spark, marker_path, "")
    return LogisticRegressionModel.load(path)


def _with_review_features(reviews: DataFrame) -> DataFrame:
    return with_text_features(
        ensure_min_parallelism(reviews), "review_summary", "review_text"
    )
