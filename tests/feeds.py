"""Small hand-built review feeds (made up for the tests)."""

import datetime as dt

SCHEMA = ("review_id bigint, film_id bigint, source string, posted_at timestamp, "
          "ingested_at timestamp, review string, sentiment string")

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)
T1 = dt.datetime(2024, 4, 1, 0, 30, 0)

ROWS = [
    (1, 10, "web", T0, T0, "Good movie, <i>great</i> acting!", "positive"),
    (1, 10, "web", T0, T0, "Good movie, <i>great</i> acting!", "positive"),   # re-delivered copy
    (2, None, "app", T0, T1, None, "negative"),
    (3, 11, "web", T1, T1, "", "Positive"),
    (4, 12, "partner_feed", T1, T1, "  ", None),
    (5, 99, "web", T1, T1, "bad film, not good", "negative"),
]


def feed(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA).repartition("review_id")
