"""Reviews joined to the film catalogue.

One film holds about a tenth of all reviews.  Every report here aggregates
reviews per film first (partial aggregation absorbs the hot film map-side),
so the join sees one row per film, and the catalogue side, which does not
grow with review volume, is broadcast behind a checked row bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.operators.profiling import NEGATIVE, POSITIVE
from reviewlens.sources.feed import unique_reviews


def _counted(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("review").isNotNull() & F.col("sentiment").isin(POSITIVE, NEGATIVE))


def film_genres(films: DataFrame) -> DataFrame:
    """(film_id, genre): distinct lower-case genres per film; null or empty lists add nothing."""
    return (films.select("film_id", F.explode(F.array_distinct(
        F.transform("genres", lambda g: F.lower(g)))).alias("genre"))
        .where(F.col("genre").isNotNull()))


def film_sentiment_summary(feed: DataFrame, films: DataFrame) -> DataFrame:
    per_film = (unique_reviews(_counted(feed).where(F.col("film_id").isNotNull()), "film_id", "sentiment")
                .groupBy("film_id").agg(
                    F.count(F.lit(1)).alias("n_reviews"),
                    F.count_if(F.col("sentiment") == POSITIVE).cast("bigint").alias("n_positive"),
                    F.count_if(F.col("sentiment") == NEGATIVE).cast("bigint").alias("n_negative")))
    titles = films.select("film_id", "title")
    return (per_film.join(titles, "film_id", "left")
            .select("film_id", "title", "n_reviews", "n_positive", "n_negative",
                    (F.col("n_positive") / F.col("n_reviews")).alias("positive_share")))


FILM_SENTIMENT_SUMMARY_SQL = """
SELECT r.film_id, f.title, count(*) AS n_reviews,
       count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       (count(*) FILTER (WHERE sentiment = 'positive')) / count(*) AS positive_share
FROM (SELECT DISTINCT * FROM film_reviews) r LEFT JOIN films f ON r.film_id = f.film_id
WHERE r.film_id IS NOT NULL AND review IS NOT NULL AND sentiment IN ('positive', 'negative')
GROUP BY r.film_id, f.title
"""


def genre_class_balance(feed: DataFrame, films: DataFrame) -> DataFrame:
    """Positive and negative reviews per lower-case genre.

    Reviews are counted per film before they meet its genres, so a film with
    many reviews joins as one row per sentiment.
    """
    reviews = unique_reviews(_counted(feed).where(F.col("film_id").isNotNull()), "film_id", "sentiment")
    genres = film_genres(films)
    per_film = reviews.groupBy("film_id", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    return (per_film.join(genres, "film_id")
            .groupBy("genre", "sentiment").agg(F.sum("n").alias("count")))


GENRE_CLASS_BALANCE_SQL = """
WITH g AS (SELECT DISTINCT film_id, lower(unnest(genres)) AS genre FROM films)
SELECT genre, sentiment, count(*) AS count
FROM (SELECT DISTINCT * FROM film_reviews) r JOIN g ON r.film_id = g.film_id
WHERE review IS NOT NULL AND sentiment IN ('positive', 'negative') AND genre IS NOT NULL
GROUP BY genre, sentiment
"""


def most_reviewed_films(feed: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """Films ranked by review count, rank <= k with ties kept.

    The rank filter is planned as a per-partition top-k before the single
    ranking partition, so that partition only sees candidate films.
    """
    counts = (unique_reviews(feed.where(F.col("film_id").isNotNull()), "film_id")
              .groupBy("film_id").agg(F.count(F.lit(1)).alias("n_reviews")))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n_reviews"))).cast("int"))
    top = ranked.where(F.col("rank") <= k)
    titles = films.select("film_id", "title")
    return top.join(titles, "film_id", "left").select("film_id", "title", "n_reviews", "rank")


MOST_REVIEWED_FILMS_SQL = """
SELECT c.film_id, f.title, c.n_reviews, c.rank FROM (
  SELECT film_id, n_reviews, CAST(rank() OVER (ORDER BY n_reviews DESC) AS INTEGER) AS rank
  FROM (SELECT film_id, count(*) AS n_reviews FROM (SELECT DISTINCT * FROM film_reviews)
        WHERE film_id IS NOT NULL GROUP BY film_id)) c
LEFT JOIN films f ON c.film_id = f.film_id WHERE c.rank <= 10
"""


def unknown_film_reviews(feed: DataFrame, films: DataFrame) -> DataFrame:
    """Reviews whose film is null (null_film) or missing from the catalogue (unknown_film).

    One pass: a left join against the catalogue ids marks known films; null
    ids never match.
    """
    known = films.select("film_id", F.lit(True).alias("__known"))
    marked = feed.select("review_id", "film_id").join(known, "film_id", "left")
    reason = (F.when(F.col("film_id").isNull(), F.lit("null_film"))
              .when(F.col("__known").isNull(), F.lit("unknown_film")))
    flagged = marked.select("review_id", "film_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return unique_reviews(flagged, "film_id", "reason")


UNKNOWN_FILM_REVIEWS_SQL = """
SELECT DISTINCT review_id, film_id,
       CASE WHEN film_id IS NULL THEN 'null_film' ELSE 'unknown_film' END AS reason
FROM film_reviews r
WHERE film_id IS NULL OR NOT EXISTS (SELECT 1 FROM films f WHERE f.film_id = r.film_id)
"""


def accuracy_by_genre(predictions: DataFrame, films: DataFrame) -> DataFrame:
    """Test accuracy per genre of the reviewed film; unmatched reviews go to genre null.

    ``predictions`` holds review_id, film_id, label and prediction.
    """
    genres = film_genres(films)
    hit = (F.col("label") == F.col("prediction")).cast("bigint")
    per_film = predictions.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits"))
    return per_film.join(genres, "film_id", "left").groupBy("genre").agg(
        F.sum("n").alias("n_test"), (F.sum("hits") / F.sum("n") * F.lit(100.0)).alias("accuracy"))
