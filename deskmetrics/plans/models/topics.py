"""Discover recurring topics in survey comments.

Comments are too short for per-document topic mixtures to be reliable, so topics are found by
community detection on a word co-occurrence graph instead. The vocabulary, edges and communities
are all DataFrames, so there is no limit on the number of topics.
"""

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from deskmetrics.functions.measures import RATINGS, has_low_rating, has_valid_rating
from deskmetrics.functions.ratios import percent, ratio
from deskmetrics.functions.text import has_letter, extract_words
from deskmetrics.operators.communities import detect_communities
from deskmetrics.operators.joins import semi_join, lookup
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog

# Minimum document frequency for a word, so that only recurring topics are found.
MIN_COMMENTS_PER_WORD = 5

# A word indicates sentiment rather than topic if its rating distribution is this far from the
# overall distribution, measured as total variation distance.
SENTIMENT_THRESHOLD = 0.2

# Co-occurrence window: each vocabulary word in a comment is paired with this many that follow it.
NEIGHBOURS = 8

# Two words are related if their correlation exceeds this and is statistically significant.
MIN_CORRELATION = 0.05
MIN_WORDS_PER_TOPIC = 4
KEYWORDS_PER_TOPIC = 8


def tokenize_surveys(surveys: DataFrame) -> DataFrame:
    """Return a ``comment_id``, the rating and the distinct ``words`` of each survey with text."""
    deduplicated = surveys.filter(has_letter("comments")).distinct()
    return materialize(
        deduplicated.select(
            monotonically_increasing_id().alias("comment_id"),
            "csat_rating",
            array_distinct(extract_words("comments")).alias("words"),
        )
    )


def build_topic_vocabulary(comments: DataFrame) -> DataFrame:
    """Return each frequent ``word`` and its comment count, excluding stop and sentiment words."""
    rated_count = count_if(has_valid_rating())
    shares = array(
        *(ratio(count_if(col("csat_rating") == r), rated_count) for r in RATINGS)
    )
    overall_shares = comments.agg(shares).scalar()
    distance = (
        sum(F.abs(col("shares")[i] - col("usual")[i]) for i in range(len(RATINGS))) / 2
    )
    sampling_noise = ratio(lit(1), sqrt("rated"))
    return materialize(
        comments.select("csat_rating", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("comments"),
            rated_count.alias("rated"),
            shares.alias("shares"),
        )
        .filter(col("comments") >= MIN_COMMENTS_PER_WORD)
        .filter(~col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .withColumn("usual", overall_shares)
        .filter((col("rated") == 0) | (distance < SENTIMENT_THRESHOLD + sampling_noise))
        .select("word", "comments")
    )


def compute_word_correlations(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return related words ``a`` and ``b`` with their co-occurrence correlation as ``weight``."""
    occurrences = comments.select(
        "comment_id", posexplode("words").alias("place", "word")
    )
    # Drop near-empty comments: the shared absence of words would inflate every correlation.
    informative_comments = materialize(
        semi_join(occurrences, vocabulary, ["word"])
        .groupBy("comment_id")
        .agg(sort_array(collect_list(struct("place", "word")))["word"].alias("words"))
        .filter(size("words") >= 2)
    )
    num_comments = float(max(informative_comments.count(), 1))
    word_counts = (
        informative_comments.select(explode("words").alias("a")).groupBy("a").count()
    )

    def with_next_words(word: Column, index: Column) -> Column:
        next_words = array(
            *(get("words", index + offset) for offset in range(1, NEIGHBOURS + 1))
        )
        return struct(word.alias("word"), array_compact(next_words).alias("followers"))

    pair_counts = materialize(
        informative_comments.select(inline(transform("words", with_next_words)))
        .withColumn("other", explode("followers"))
        .groupBy(
            least("word", "other").alias("a"), greatest("word", "other").alias("b")
        )
        .agg(count("*").alias("both"))
    )
    pair_stats = lookup(pair_counts, word_counts.toDF("a", "with_a"), ["a"])
    pair_stats = lookup(
        pair_stats, word_counts.toDF("b", "with_b"), ["b"], skew_from=pair_counts
    )
    p_a, p_b, p_ab = (col(name) / num_comments for name in ("with_a", "with_b", "both"))
    correlation = ratio(p_ab - p_a * p_b, sqrt(p_a * (1 - p_a) * p_b * (1 - p_b)))
    related_pairs = pair_stats.filter(
        correlation > max(MIN_CORRELATION, 6 / math.sqrt(num_comments))
    )
    return related_pairs.select("a", "b", correlation.alias("weight"))


def discover_topics(comments: DataFrame) -> DataFrame:
    """Return each topic's words and their comment counts, using the top word as the ``topic``."""
    vocabulary = build_topic_vocabulary(comments)
    communities = detect_communities(
        compute_word_correlations(comments, vocabulary)
    ).withColumnRenamed("node", "word")
    community_words = materialize(communities.join(vocabulary, "word"))
    top_word = F.min(struct(-col("comments"), "word"))["word"]
    topics = community_words.groupBy("community").agg(
        top_word.alias("topic"), count("*").alias("size")
    )
    topic_words = lookup(community_words, topics, ["community"]).filter(
        col("size") >= MIN_WORDS_PER_TOPIC
    )
    return topic_words.select("topic", "word", "comments")


def with_topic(comments: DataFrame, topic_words: DataFrame) -> DataFrame:
    """Add the ``topic`` with the most matching words, or null. Ties go to the earliest mention."""
    occurrences = comments.select(
        "comment_id", posexplode("words").alias("place", "word")
    )
    best_topics = (
        lookup(occurrences, topic_words.select("word", "topic"), ["word"])
        .filter("topic IS NOT NULL")
        .groupBy("comment_id", "topic")
        .agg(struct(-count("*"), F.min("place")).alias("rank"))
        .groupBy("comment_id")
        .agg(min_by("topic", "rank").alias("topic"))
    )
    return comments.join(best_topics, "comment_id", "left")


def comment_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover topics in survey comments and report volume and satisfaction for each.

    Every comment counts towards exactly one topic. Unmatched comments go under the null topic.
    """
    folder = resolve_output_folder(spark, output_dir, "comment_topics")
    comments = tokenize_surveys(DeskCatalog(spark, data_dir).surveys)
    topic_words = overwrite_table(discover_topics(comments), folder, "topic_words")

    frequency_window = Window.partitionBy("topic").orderBy(desc("comments"), "word")
    top_words = sort_array(collect_list(struct("rank", "word")))["word"]
    keywords = (
        topic_words.withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= KEYWORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(array_join(top_words, ", ").alias("keywords"))
    )
    rating = when(has_valid_rating(), col("csat_rating"))
    topic_stats = (
        with_topic(comments, topic_words)
        .groupBy("topic")
        .agg(
            count("*").alias("surveys"),
            percent(count("*"), lit(comments.count())).alias("share_pct"),
            avg(rating).alias("avg_csat"),
            percent(count_if(has_low_rating()), count(rating)).alias("low_pct"),
        )
    )
    return keywords.join(topic_stats, "topic", "right").fillna("", ["keywords"])
