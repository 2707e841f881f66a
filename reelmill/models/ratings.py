"""Models that predict users' movie ratings and the listed ratings of new movies."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics.facts import (
    filter_dated_reviews,
    filter_not_null,
    filter_rated_reviews,
)
from reelmill.analytics.networks import RatingEffects
from reelmill.functions.dates import release_year
from reelmill.functions.durations import lenient_minutes
from reelmill.models import REVIEW_CUTOFF_YEAR
from reelmill.models.linear import on_rating_scale, with_predicted_rating
from reelmill.operators.skew import lookup_join
from reelmill.sources.folders import materialize

GENRE_FEATURES = 1 << 14

# Duration is encoded as a log ratio to a typical duration, and release year as an offset from the cutoff. Both are
# scaled to roughly the magnitude of the binary genre features.
TYPICAL_MINUTES, LENGTH_RATIO_PER_UNIT = 110, 1.3
YEARS_PER_UNIT = 30

# Damping makes the effects converge long before this; the limit only guarantees termination.
MAX_ITERATIONS = 1_000


def predict_user_ratings(
    reviews: DataFrame, cutoff_year: int = REVIEW_CUTOFF_YEAR, tolerance: float = 0.01
) -> DataFrame:
    """Predict each rating from the cutoff year on as the training mean plus the movie effect and the user bias.

    Cold-start movies and users get an effect or bias of zero. Fitting stops when the mean absolute change in the
    effects is below `tolerance` rating points.
    """
    valid_reviews = filter_rated_reviews(
        filter_dated_reviews(filter_not_null(reviews, "movie_id", "user_id"))
    )
    ratings = materialize(
        valid_reviews.select(
            "user_id", "movie_id", "rating", F.year("review_day").alias("year")
        )
    )
    model = RatingEffects.of(ratings.filter(F.col("year") < cutoff_year))
    effects = model.movie_effects(MAX_ITERATIONS, tolerance)

    holdout = ratings.filter(F.col("year") >= cutoff_year)
    holdout = lookup_join(
        holdout, model.user_biases(effects).toDF("user_id", "bias"), "user_id", "left"
    )
    holdout = lookup_join(
        holdout, effects.toDF("movie_id", "effect"), "movie_id", "left", costly=True
    )
    prediction = on_rating_scale(
        F.lit(model.mean) + F.zeroifnull("effect") + F.zeroifnull("bias")
    )
    return holdout.select(
        "user_id", "movie_id", "rating", prediction.alias("predicted_rating")
    )


def predict_listed_rating(movies: DataFrame, cutoff_year: int = 2020) -> DataFrame:
    """Predict the listed rating of movies released from the cutoff year on, using genres, duration and release year."""
    movies_with_year = movies.withColumn(
        "release_year", release_year(F.col("release_date"), allow_time=False)
    )
    minutes = lenient_minutes(F.col("duration"))
    genres = F.transform(F.array_compact("genre"), lambda genre: F.lower(F.trim(genre)))
    feature_cols = {
        "genres": F.coalesce(genres, F.array()),
        "length": F.coalesce(
            F.log(LENGTH_RATIO_PER_UNIT, minutes / TYPICAL_MINUTES), F.lit(0.0)
        ),
        "era": (F.col("release_year") - cutoff_year) / YEARS_PER_UNIT,
    }
    genre_hasher = HashingTF(
        inputCol="genres",
        outputCol="genre_flags",
        numFeatures=GENRE_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["genre_flags", "length", "era"], outputCol="features"
    )
    featurized = assembler.transform(
        genre_hasher.transform(
            filter_not_null(movies_with_year, "release_year").withColumns(feature_cols)
        )
    )

    before_cutoff = F.col("release_year") < cutoff_year
    predictions = with_predicted_rating(
        featurized.filter(~before_cutoff),
        examples=filter_not_null(featurized.filter(before_cutoff), "rating"),
    )
    return predictions.select(
        "movie_id",
        "release_year",
        F.col("rating").alias("listed_rating"),
        "predicted_rating",
    )
