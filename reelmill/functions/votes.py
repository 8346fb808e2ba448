"""Vote validation predicates, usable on any table with the four vote columns."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from reelmill.functions.dates import is_valid_epoch, timestamp_to_epoch

RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))
MIN_LIKED_RATING = 4.0


@cache
def is_on_scale() -> Column:
    return col("rating").isin(*RATING_SCALE)


@cache
def is_counted_vote() -> Column:
    """Return whether a vote has a user id, a movie id and a rating in `RATING_SCALE`. The timestamp is not checked."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull() & is_on_scale()


@cache
def is_valid_vote() -> Column:
    """Return whether a vote satisfies `is_counted_vote` and has a valid timestamp."""
    return is_counted_vote() & is_valid_epoch(col("rated_epoch"))


def arrival_delay() -> Column:
    """Return the seconds between a vote's event time and its arrival, or null if the event time is invalid."""
    epoch = col("rated_epoch")
    return timestamp_to_epoch(col("received_at")) - when(is_valid_epoch(epoch), epoch)
