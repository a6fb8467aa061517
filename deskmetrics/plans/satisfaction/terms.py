"""Rating statistics for the terms used in survey comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, avg, col, count, count_if, explode

from deskmetrics.functions.measures import has_low_rating, has_valid_rating
from deskmetrics.functions.ratios import percent, ratio
from deskmetrics.functions.text import has_letter, extract_words
from deskmetrics.sources.tables import DeskCatalog


def compute_ratings_by_term(surveys: DataFrame, min_surveys: int = 5) -> DataFrame:
    """Aggregate ratings for each term found in at least ``min_surveys`` validly rated comments.

    ``low_lift`` is the low-rating rate of comments with the term divided by that of all comments.
    """
    commented_surveys = surveys.filter(has_valid_rating() & has_letter("comments"))
    low_pct = percent(count_if(has_low_rating()), count("*"))
    return (
        commented_surveys.withColumn(
            "term", explode(array_distinct(extract_words("comments")))
        )
        .groupBy("term")
        .agg(
            count("*").alias("surveys"),
            avg("csat_rating").alias("avg_csat"),
            low_pct.alias("low_pct"),
        )
        .filter(col("surveys") >= min_surveys)
        .withColumn(
            "low_lift", ratio("low_pct", commented_surveys.agg(low_pct).scalar())
        )
    )


def comment_term_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms in survey comments associated with low and high ratings."""
    return compute_ratings_by_term(DeskCatalog(spark, data_dir).surveys)
