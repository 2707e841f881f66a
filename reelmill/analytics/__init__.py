"""Analytics reports, implemented as DataFrame transformations.

Unless documented otherwise, `reviews` and `movies` are cleaned tables (see `reelmill.ingest.cleaning`), while
`critic_reviews` and `catalog` are raw. String comparisons are exact, and duplicate rows are counted.
"""
