"""Topic clustering of user questions."""

from collections.abc import Sequence
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_repeat,
    col,
    concat,
    countDistinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    split,
)

from turnledger.functions.events import TURN
from turnledger.functions.text import tokenize_words
from turnledger.learning.questions import (
    UNBOUNDED_MAX_ITER,
    extract_turn_questions,
    with_failed,
    with_specialist,
)
from turnledger.operators.ranking import top_k
from turnledger.plans.telemetry import Telemetry
from turnledger.sources.workspace import checkpoint_dataframe

_NUM_HASH_FEATURES = 2**13

# Term frequency assigned to the specialist, high enough to outweigh shared phrasing.
_SPECIALIST_WEIGHT = 3

# Languages whose stop words are removed, as named by Spark ML.
LANGUAGES = ("english", "french", "german", "spanish", "portuguese", "russian")

_MIN_TOPICS = 8
# Clusters up to this fraction of turns may mix topics, since rare questions still need a cluster.
_CATCH_ALL_SHARE = 0.03


def question_topics(
    telemetry: Telemetry,
    topics: int | None = None,
    num_keywords: int = 6,
    languages: Sequence[str] = LANGUAGES,
    seed: int = 7,
) -> DataFrame:
    """Return one row per topic with its keywords, most common question, turns, tokens, cost and failure rate.

    Topics are spherical k-means clusters of the questions' TF-IDF vectors. ``topics`` sets the initial
    cluster count, which defaults to one per specialist and at least ``_MIN_TOPICS``. Catch-all clusters (large
    clusters with no term shared by most turns) are reclustered. Questions are short and often share phrasing
    across topics, so the specialist each was routed to is added as a term. All turns are weighted equally;
    those with no words left after stop word removal get a null topic.
    """
    questions = checkpoint_dataframe(_group_turns_by_terms(telemetry, languages))
    assigned = _with_topic(questions, topics, seed)
    totals = assigned.groupBy("topic").agg(
        expr("max(struct(turns, example)).example AS example"),
        F.sum("turns").alias("turns"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("cost_usd").alias("cost_usd"),
        expr("sum(failures) / sum(turns) AS failure_rate"),
    )
    summary = totals.join(_get_topic_keywords(assigned, num_keywords), "topic", "left")
    return summary.select("topic", "typical_words", *totals.columns[1:]).orderBy(
        desc("turns"), "topic"
    )


def _group_turns_by_terms(telemetry: Telemetry, languages: Sequence[str]) -> DataFrame:
    """Group turns by words (excluding stop words) and specialist, so duplicate questions are clustered once."""
    sums = [F.sum(name).alias(name) for name in ("total_tokens", "cost_usd")]
    turns = with_specialist(
        with_failed(extract_turn_questions(telemetry.events), telemetry.events),
        telemetry.events,
    )
    turn_usage = turns.join(
        telemetry.calls.groupBy(*TURN).agg(*sums), list(TURN), "left"
    )
    default_stop_words = (
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )
    stop_words = split(lit(" ".join(default_stop_words)), " ")
    return turn_usage.groupBy(
        array_except(tokenize_words("question"), stop_words).alias("words"),
        "specialist",
    ).agg(
        F.count("*").alias("turns"),
        count_if("failed").alias("failures"),
        F.min("question").alias("example"),
        *sums
    )


def _with_topic(questions: DataFrame, topics: int | None, seed: int) -> DataFrame:
    assigned = questions.filter("size(words) = 0").withColumn(
        "topic", lit(None).cast("bigint")
    )
    non_empty = questions.filter("size(words) > 0")
    n_turns, n_specialists = non_empty.agg(
        F.sum("turns"), countDistinct("specialist")
    ).first()
    if not n_turns:
        return assigned
    k = topics or max(_MIN_TOPICS, n_specialists)
    # Unlike the block solver, the row solver handles fewer distinct questions than clusters.
    kmeans = KMeans(
        k=k, weightCol="turns", distanceMeasure="cosine", seed=seed, solver="row"
    )
    unassigned = checkpoint_dataframe(_with_features(non_empty))
    for topic_offset in count(1, k):
        model = kmeans.setMaxIter(UNBOUNDED_MAX_ITER).fit(unassigned)
        clustered = checkpoint_dataframe(model.transform(unassigned))
        was_split = sum(map(bool, model.summary.clusterSizes)) > 1
        catch_all_ids = (
            _find_catch_all_clusters(clustered, _CATCH_ALL_SHARE * n_turns)
            if was_split
            else []
        )
        topic = (col("prediction") + topic_offset).cast("bigint")
        assigned = assigned.union(
            clustered.filter(~col("prediction").isin(catch_all_ids)).select(
                *questions.columns, topic
            )
        )
        if not catch_all_ids:
            return assigned
        unassigned = clustered.filter(col("prediction").isin(catch_all_ids)).drop(
            "prediction"
        )


def _with_features(questions: DataFrame) -> DataFrame:
    routing_terms = array_compact(
        array_repeat(concat(lit("specialist="), "specialist"), _SPECIALIST_WEIGHT)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=_NUM_HASH_FEATURES
    )
    term_counts = hashing_tf.transform(
        questions.withColumn("terms", concat("words", routing_terms))
    )
    # Add one so that terms found in every question keep a nonzero weight, avoiding all-zero vectors.
    idf_weights = IDF(inputCol="counts", outputCol="weights").fit(term_counts).idf + 1
    return ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    ).transform(term_counts)


def _find_catch_all_clusters(clustered: DataFrame, min_turns: float) -> list[int]:
    """Return the IDs of clusters larger than ``min_turns`` where no term appears in more than half of the turns."""
    exploded = clustered.select(
        "prediction", "turns", explode(array_distinct("terms")).alias("term")
    )
    term_counts = exploded.groupBy("prediction", "term").agg(
        F.sum("turns").alias("turns")
    )
    max_term_counts = dict(
        term_counts.groupBy("prediction").agg(F.max("turns")).collect()
    )
    cluster_sizes = clustered.groupBy("prediction").agg(F.sum("turns")).collect()
    return [
        cluster
        for cluster, turns in cluster_sizes
        if turns > min_turns and 2 * max_term_counts[cluster] <= turns
    ]


def _get_topic_keywords(assigned: DataFrame, limit: int) -> DataFrame:
    """Return each topic's top words, ranked by in-topic frequency weighted by exclusivity to the topic."""
    word_counts = (
        assigned.select("topic", "turns", explode("words").alias("word"))
        .groupBy("topic", "word")
        .agg(F.sum("turns").alias("in_topic"))
    )
    word_stats = word_counts.join(
        word_counts.groupBy("word").agg(F.sum("in_topic").alias("overall")), "word"
    )
    keywords = top_k(
        word_stats,
        ["topic"],
        [expr("in_topic / overall * in_topic").desc(), "word"],
        limit,
    )
    return keywords.groupBy("topic").agg(
        expr("listagg(word, ', ') WITHIN GROUP (ORDER BY position) AS typical_words")
    )
