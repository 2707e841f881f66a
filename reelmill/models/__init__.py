"""Machine learning models. Predictive models train on data before a cutoff year and score the remaining data."""

# Bounds of the rating scale. Predictions are clipped to this range.
LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

# Reviews from this year on are held out of training.
REVIEW_CUTOFF_YEAR = 2022
