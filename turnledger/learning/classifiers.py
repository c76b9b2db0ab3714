"""Classifiers that predict failure risk and specialist routing from a turn's first message.

Both models use only the question's words and the orchestrator as features, so a turn can be scored as
soon as it starts. They are Spark ML pipelines and can be reloaded with ``PipelineModel.load``.
"""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, avg, col, concat_ws, lit

from turnledger.functions.events import TURN
from turnledger.functions.text import tokenize_words
from turnledger.learning.questions import (
    UNBOUNDED_MAX_ITER,
    extract_turn_questions,
    with_failed,
    with_specialist,
)
from turnledger.sources.workspace import checkpoint_dataframe

# Feature hashing bounds model size regardless of vocabulary size and handles unseen words.
_NUM_HASH_FEATURES = 2**15

# Fallback prediction when the training set is empty.
_DEFAULT_FAILURE_RISK = 0.5


def _with_terms(turns: DataFrame) -> DataFrame:
    orchestrator_term = concat_ws("=", lit("root_agent"), "root_agent")
    return turns.withColumn(
        "terms", array_append(tokenize_words("question"), orchestrator_term)
    )


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )


def _build_constant_model(column_sql: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {column_sql} FROM __THIS__")]
    )


def train_failure_model(turns: DataFrame) -> PipelineModel:
    """Fit an L2-regularized logistic regression on ``extract_turn_questions`` output labeled with ``failed``.

    Duplicate examples are collapsed into one row weighted by their count.
    """
    failure_rate = turns.agg(avg(col("failed").cast("int"))).first()[0]
    if failure_rate in (None, 0, 1):
        return _build_constant_model(
            f"{_DEFAULT_FAILURE_RISK if failure_rate is None else failure_rate}D AS risk"
        )
    examples = (
        _with_terms(turns)
        .groupBy("terms", col("failed").cast("double").alias("label"))
        .count()
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1e-3,
        standardization=False,
        maxIter=UNBOUNDED_MAX_ITER,
    )
    return Pipeline(stages=[_build_hashing_tf(), regression]).fit(examples)


def score_failure_risk(model: PipelineModel, turns: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted failure probability, to ``extract_turn_questions`` output."""
    scored = model.transform(_with_terms(turns))
    risk = (
        vector_to_array(col("probability"))[1]
        if "probability" in scored.columns
        else col("risk")
    )
    return scored.select(*turns.columns, F.round(risk, 6).alias("risk"))


def train_specialist_model(turns: DataFrame) -> PipelineModel:
    """Fit naive Bayes, which needs a single pass, on ``extract_turn_questions`` output labeled with ``specialist``."""
    label_indexer = StringIndexer(inputCol="specialist", outputCol="label").fit(turns)
    if not label_indexer.labels:
        return _build_constant_model("CAST(NULL AS STRING) AS predicted_specialist")
    hashing_tf = _build_hashing_tf()
    naive_bayes = NaiveBayes(smoothing=0.02, probabilityCol="", rawPredictionCol="")
    model = naive_bayes.fit(
        hashing_tf.transform(label_indexer.transform(_with_terms(turns)))
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_specialist",
        labels=label_indexer.labels,
    )
    return PipelineModel([hashing_tf, model, label_decoder])


def predict_specialist(model: PipelineModel, turns: DataFrame) -> DataFrame:
    """Add ``predicted_specialist`` to ``extract_turn_questions`` output."""
    return model.transform(_with_terms(turns)).select(
        *turns.columns, "predicted_specialist"
    )


def _split_train_test(
    turns: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split turns into a training set (before ``cutoff``) and a test set. A naive cutoff is treated as UTC."""
    is_train = col("asked_at") < cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
    checkpointed = checkpoint_dataframe(turns)
    return checkpointed.filter(is_train), checkpointed.filter(~is_train)


def turn_failure_risk(
    events: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train the failure model on turns before ``cutoff``, save it to a new path and score the remaining turns."""
    train_df, test_df = _split_train_test(
        with_failed(extract_turn_questions(events), events), cutoff
    )
    model = train_failure_model(train_df)
    model.save(model_path)
    return score_failure_risk(model, test_df).select(
        *TURN, "asked_at", "failed", "risk"
    )


def specialist_prediction(
    events: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train the specialist model on routed turns before ``cutoff``, save it to a new path and predict on the rest."""
    routed_turns = with_specialist(extract_turn_questions(events), events).filter(
        "specialist IS NOT NULL"
    )
    train_df, test_df = _split_train_test(routed_turns, cutoff)
    model = train_specialist_model(train_df)
    model.save(model_path)
    return predict_specialist(model, test_df).select(
        *TURN, "asked_at", "specialist", "predicted_specialist"
    )
