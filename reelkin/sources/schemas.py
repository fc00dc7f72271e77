"""Schemas of the input tables."""

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]

_LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"

TABLE_SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "tags": "user_id bigint, movie_id bigint, tag string, ts bigint",
    "links": "movie_id bigint, imdb_id string, tmdb_id bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, op string, rating double, ts bigint, received_at timestamp"
    ),
    "user_pairs": "user_1 bigint, user_2 bigint, pair_type string",
    "served_lists": (
        "list_id bigint, user_id bigint, model_name string, served_ts bigint, "
        "recommendations array<struct<movie_id: bigint, score: double>>"
    ),
    "rating_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "tag_lines": _LINE_SCHEMA,
    "link_lines": _LINE_SCHEMA,
}

# Header line of each CSV dataset. Fields map to table columns by position.
CSV_HEADERS = {
    "ratings": "userId,movieId,rating,timestamp",
    "movies": "movieId,title,genres",
    "tags": "userId,movieId,tag,timestamp",
    "links": "movieId,imdbId,tmdbId",
}

# Maps each dataset to the table holding its raw, unparsed CSV lines.
LINE_TABLES = {
    "ratings": "rating_lines",
    "movies": "movie_lines",
    "tags": "tag_lines",
    "links": "link_lines",
}
