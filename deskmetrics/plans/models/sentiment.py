"""Detect negative sentiment in survey comments using only their text."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    lower,
    regexp_extract_all,
    right,
    upper,
    when,
)

from deskmetrics.functions.measures import has_low_rating, has_valid_rating
from deskmetrics.functions.text import has_letter
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.plans.models.evaluation import report_evaluation
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog

HASH_BUCKETS = 2**16

# A token is a pictograph, one character of an unspaced script, or a word in any other script.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_TOKEN_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}\p{{So}}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]+"
)


def with_text_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` vector of hashed unigrams and bigrams from the full comment.

    Bigrams capture phrases such as "not good". Hashing keeps the model size fixed for any number
    of languages, and L2 normalization prevents very long comments from dominating the fit.
    """
    # Round-trip through upper case so that forms such as "straße" and "STRASSE" compare equal.
    casefolded = lower(upper(lower("comments")))
    tokens = df.withColumn(
        "tokens", regexp_extract_all(casefolded, lit(_TOKEN_PATTERN), 0)
    )
    bigrams = NGram(n=2, inputCol="tokens", outputCol="pairs").transform(tokens)
    terms = bigrams.withColumn("terms", concat("tokens", "pairs"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="used", numFeatures=HASH_BUCKETS, binary=True
    )
    normalized = Normalizer(inputCol="used", outputCol="features").transform(
        hashing_tf.transform(terms)
    )
    return normalized.select(*df.columns, "features")


def fit_sentiment_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``is_low`` from ``comments``."""
    weighted = train_df.groupBy("comments", "is_low").agg(count("*").alias("weight"))
    # Add one empty comment per class so the fit is still defined when a class is missing.
    prior = create_literal_df(
        train_df.sparkSession, [("", 0, 1), ("", 1, 1)], weighted.schema
    )
    estimator = LogisticRegression(
        labelCol="is_low",
        weightCol="weight",
        regParam=2e-5,
        standardization=False,
        maxIter=25,
    )
    return estimator.fit(
        materialize(with_text_features(weighted.union(prior)).drop("comments"))
    )


def score_comments(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``low_probability`` by scoring ``comments`` with the model saved at ``model_path``."""
    scored = LogisticRegressionModel.load(model_path).transform(with_text_features(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("low_probability")
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the number of labelled rows and their ROC AUC."""
    labelled = scored.filter("is_low IS NOT NULL")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="low_probability", labelCol="is_low"
    )
    metrics = [(labelled.count(), evaluator.evaluate(labelled))]
    return create_literal_df(
        scored.sparkSession, metrics, "judged_surveys bigint, area double"
    )


def comment_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a negative-sentiment classifier on rated surveys and score the unrated ones.

    Surveys whose ticket id ends in 0 or 5 are held out as the test set and are also scored.
    """
    folder = resolve_output_folder(spark, output_dir, "comment_sentiment")
    is_low = when(has_valid_rating(), has_low_rating().cast("int"))
    surveys = (
        DeskCatalog(spark, data_dir).surveys.filter(has_letter("comments")).distinct()
    )
    surveys = surveys.withColumn("is_low", is_low)
    is_holdout = right("ticket_id", lit(1)).isin("0", "5").eqNullSafe(True)
    should_score = is_holdout | col("is_low").isNull()

    model_path = str(folder / "sentiment_model")
    fit_sentiment_model(surveys.filter(~should_score)).write().overwrite().save(
        model_path
    )
    scored = score_comments(surveys.filter(should_score), model_path)
    scored = overwrite_table(scored, folder, "sentiment_scores")
    report_evaluation(compute_roc_auc(scored), folder, "sentiment")
    return scored
