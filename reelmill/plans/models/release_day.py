"""Point-in-time film features as of the release date, for teams that train their own models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    lead,
    lit,
    sequence,
    year,
    zeroifnull,
)

from reelmill.functions.dates import epoch_to_date
from reelmill.functions.votes import is_valid_vote
from reelmill.operators.joins import join_lookup
from reelmill.operators.partitioning import estimate_num_partitions
from reelmill.plans.analytics.budgets import (
    is_in_top_quartile,
    is_low_budget,
    with_year_rank,
)
from reelmill.plans.analytics.people import CREDITS, explode_credits
from reelmill.plans.movies.table import load_unique_films
from reelmill.sinks.folder import FolderStore
from reelmill.sinks.loads import sink_truncate_reload
from reelmill.sources.tables import read_table
from reelmill.workspace import checkpoint

FILM_FEATURES = "film_features"
COMPETITION_WINDOW_DAYS = 7


def _get_roles_with_career_dates(films: DataFrame) -> DataFrame:
    """Return one row per film and credited person, with the person's `first_release` and `last_release` dates."""
    roles = (
        explode_credits(films, keep=["release_date"])
        .select("kaggle_id", "release_date", "person")
        .distinct()
    )
    career_dates = roles.groupBy("person").agg(
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    return checkpoint(join_lookup(roles, career_dates, "person"))


def _estimate_max_events(roles: DataFrame, votes: DataFrame) -> int:
    """Return an upper bound on timeline rows: per role, one for the release and one per possible vote date."""
    vote_days = votes.groupBy("kaggle_id").agg(
        expr("least(count(*), datediff(max(voted_on), min(voted_on)) + 1) AS days")
    )
    events_per_role = "1 + if(release_date < last_release, zeroifnull(days), 0)"
    return (
        join_lookup(roles, vote_days, "kaggle_id", "left")
        .selectExpr(f"zeroifnull(sum({events_per_role}))")
        .first()[0]
    )


def _compute_prior_vote_totals(roles: DataFrame, votes: DataFrame) -> DataFrame:
    """Return cumulative `votes` and `stars` for each person's earlier films as of each `release_date`.

    A vote counts only after both its own date and its film's release date. Votes are pre-aggregated by day
    before the join to roles, then repartitioned by person and year, with the partition count based on the
    estimated event count. Only release dates and each year's last event feed the cross-year running total.
    """
    valid_votes = votes.filter(is_valid_vote()).select(
        col("movie_id").alias("kaggle_id"),
        epoch_to_date(col("rated_epoch")).alias("voted_on"),
        "rating",
    )
    num_partitions = estimate_num_partitions(
        roles, _estimate_max_events(roles, valid_votes)
    )
    metrics = ("votes", "stars")
    daily_votes = valid_votes.groupBy("kaggle_id", "voted_on").agg(
        count("*").alias("votes"), F.sum("rating").alias("stars")
    )
    role_votes = join_lookup(
        daily_votes, roles.filter("release_date < last_release"), "kaggle_id"
    ).filter("voted_on < last_release")
    vote_events = role_votes.selectExpr(
        "person",
        "greatest(voted_on, release_date) AS day",
        "votes",
        "stars",
        "false AS is_release",
    )
    timeline = (
        vote_events.union(roles.selectExpr("person", "release_date", "0", "0", "true"))
        .withColumn("year", year("day"))
        .repartition(num_partitions, "person", "year")
        .groupBy("person", "year", "day")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            bool_or("is_release").alias("is_release"),
        )
    )

    year_window = Window.partitionBy("person", "year").orderBy("day")
    ytd_sums = {
        f"{name}_so_far": F.sum(name).over(
            year_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        for name in metrics
    }
    ytd_timeline = timeline.withColumns(
        {**ytd_sums, "ends_year": lead("day").over(year_window).isNull()}
    )
    prior_window = (
        Window.partitionBy("person")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_prior_days(name: str) -> Column:
        prior_years_total = F.sum(expr(f"if(ends_year, {name}_so_far, 0)")).over(
            prior_window
        )
        return (
            zeroifnull(prior_years_total) + col(f"{name}_so_far") - col(name)
        ).alias(name)

    releases_and_year_ends = ytd_timeline.filter("is_release OR ends_year").repartition(
        num_partitions, "person"
    )
    prior_totals = releases_and_year_ends.select(
        "person", "day", "is_release", *map(sum_prior_days, metrics)
    )
    return prior_totals.filter("is_release").selectExpr(
        "person", "day AS release_date", *metrics
    )


def _count_competing_releases(films: DataFrame) -> DataFrame:
    day_offsets = explode(
        sequence(lit(-COMPETITION_WINDOW_DAYS), lit(COMPETITION_WINDOW_DAYS))
    )
    daily_counts = films.groupBy("release_date").count().withColumn("gap", day_offsets)
    by_shifted_date = daily_counts.groupBy(
        date_add("release_date", "gap").alias("release_date")
    )
    return by_shifted_date.agg((F.sum("count") - 1).alias("rival_releases"))


def build_release_day_features(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Build budget, credit, prior-vote and competition features and an `is_hit` label for films with a release date."""
    dated_films = checkpoint(films.filter("release_date IS NOT NULL"))
    roles = _get_roles_with_career_dates(dated_films)
    roles_by_film = join_lookup(
        roles, _compute_prior_vote_totals(roles, votes), ["person", "release_date"]
    ).groupBy("kaggle_id")
    credit_stats = roles_by_film.agg(
        expr("count(*) AS people"),
        expr("count_if(release_date = first_release) AS newcomers"),
        expr("sum(votes) AS prior_votes"),
        expr("try_divide(sum(stars), sum(votes)) AS prior_mean_rating"),
        expr("max(votes) AS top_person_votes"),
    )
    hits = with_year_rank(dated_films.drop(*CREDITS)).filter(
        is_low_budget() & is_in_top_quartile()
    )
    base = dated_films.selectExpr(
        "kaggle_id", "release_date", "if(budget > 0, budget, NULL) AS budget"
    )
    features = join_lookup(
        base.join(credit_stats, "kaggle_id", "left"),
        _count_competing_releases(dated_films),
        "release_date",
    )
    features = features.join(
        hits.selectExpr("kaggle_id", "true AS is_hit"), "kaggle_id", "left"
    )
    return features.fillna(
        {
            "people": 0,
            "newcomers": 0,
            "prior_votes": 0,
            "top_person_votes": 0,
            "is_hit": False,
        }
    )


def film_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each film's release-date features and label to the feature table, and read it back."""
    films = load_unique_films(
        spark, data_dir, "release_date", "budget", "popularity", *CREDITS
    )
    store = FolderStore.scratch(spark, "features")
    sink_truncate_reload(
        build_release_day_features(films, read_table(spark, data_dir, "ratings")),
        store,
        FILM_FEATURES,
    )
    return store.read(FILM_FEATURES)
