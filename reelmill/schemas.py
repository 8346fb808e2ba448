"""Schemas for the three sources and the tables derived from them."""

CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
_CATALOG_RAW_SCHEMA = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)

VOTE_COLUMNS = ("user_id", "movie_id", "rating", "rated_epoch")
VOTE_TYPES = ("bigint", "bigint", "double", "bigint")
VOTES_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in zip(VOTE_COLUMNS, VOTE_TYPES)
)

# The same four columns as they are named in CSV files and in the published ratings table.
VOTE_HEADER = ("userId", "movieId", "rating", "timestamp")
VOTES_CSV_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in zip(VOTE_HEADER, VOTE_TYPES)
)

TABLE_SCHEMAS = {
    "wiki_records": "record_no bigint, record_json string",
    "film_catalog": f"row_no bigint, {_CATALOG_RAW_SCHEMA}",
    "ratings": VOTES_SCHEMA,
    "wiki_files": "file_name string, delivered_on date, content string",
    "catalog_files": "file_name string, delivered_on date, content string",
    "rating_lines": "file_name string, line_no bigint, line_text string",
    "catalog_updates": f"update_no bigint, changed_at timestamp_ntz, {_CATALOG_RAW_SCHEMA}",
    "rating_feed": f"{VOTES_SCHEMA}, received_at timestamp_ntz",
}
