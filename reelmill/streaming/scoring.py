"""Model inference on the review stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.ingest.messages import decode
from reelmill.models.linear import with_probability, with_text_features
from reelmill.models.text import load_or_train_verdict_model
from reelmill.streaming.outlet import LiveTable, Outlet


def verdict_scores(
    messages: DataFrame, outlet: Outlet, critic_reviews: DataFrame
) -> LiveTable:
    """Append the Fresh probability of each message with review text, using a model trained on historical reviews."""
    model = load_or_train_verdict_model(critic_reviews, outlet.path("verdict_model"))
    features = with_text_features(
        decode(messages).filter(F.col("review_content") != ""), "review_content"
    )
    scored = with_probability(features, model, "fresh_score")
    return outlet.append(
        "verdict_scores",
        scored.select(
            "msg_partition", "msg_offset", "review_type", "review_date", "fresh_score"
        ),
    )
