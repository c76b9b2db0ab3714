"""Test the ML models against held-out data, NumPy and synthetic logs with known expected results."""

from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.compare import assert_same_rows, collect_rows
from tests.logs import (
    PRICES,
    ask,
    at,
    make_llm_response,
    make_event,
    frame,
    make_telemetry,
    make_tool_completion,
)
from turnledger import DataFolder
from turnledger.learning import (
    anomalies,
    classifiers,
    forecast,
    latency_model,
    queries,
    topics,
)
from turnledger.learning.questions import extract_turn_questions, with_failed
from turnledger.sources import schemas

SECONDS_PER_DAY = 86_400


def make_turn_events(index, question, specialist, status="OK"):
    ids = {"session": f"s{index}", "turn": f"t{index}"}
    request = make_event(
        index + 0.1,
        "LLM_REQUEST",
        agent=specialist,
        attributes={"root_agent_name": "root"},
        **ids,
    )
    return [
        ask(index, question, **ids),
        request,
        make_llm_response(index + 0.2, status=status, **ids),
    ]


def make_alternating_turns(indices):
    scenarios = [
        ("refund my order", "billing", "ERROR"),
        ("reset the password", "access", "OK"),
    ]
    return [row for i in indices for row in make_turn_events(i, *scenarios[i % 2])]


def test_failure_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_sample_dir
):
    scored_pdf = (
        queries.turn_failure_risk(spark, large_sample_dir)
        .select("failed", "risk")
        .toPandas()
    )
    n_failures = scored_pdf.failed.sum()
    auc = (scored_pdf.risk.rank()[scored_pdf.failed].mean() - (n_failures + 1) / 2) / (
        len(scored_pdf) - n_failures
    )
    assert len(scored_pdf) >= 3_000 and scored_pdf.risk.between(0, 1).all()
    assert auc >= 0.70
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.failed.mean(), abs=0.02)


def test_failure_model_training_converges(spark, large_sample_dir):
    events_df = DataFolder(spark, large_sample_dir).events
    model = classifiers.train_failure_model(
        with_failed(extract_turn_questions(events_df), events_df)
    )
    regression = model.stages[-1]
    losses = regression.summary.objectiveHistory
    assert losses[-3] - losses[-1] < regression.getTol() * losses[-1]


def test_specialist_prediction_meets_accuracy_threshold_on_holdout(
    spark, large_sample_dir
):
    predictions_df = queries.specialist_prediction(spark, large_sample_dir)
    n_turns, accuracy = predictions_df.selectExpr(
        "count(*)", "avg(int(specialist <=> predicted_specialist))"
    ).first()
    assert n_turns >= 2_000 and accuracy >= 0.85


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (classifiers.turn_failure_risk, classifiers.score_failure_risk),
        (classifiers.specialist_prediction, classifiers.predict_specialist),
    ],
)
def test_saved_model_reproduces_predictions_from_questions_only(
    spark, tmp_path, job, score
):
    train_events = make_alternating_turns(range(20))
    questions = ["Refund!", "password?", "未知の質問", "", None]

    def train_and_predict(model_dir, *labels):
        test_events = [
            row
            for i, text in enumerate(questions, 100)
            for row in make_turn_events(i, text, *labels)
        ]
        scored_df = job(
            frame(spark, train_events + test_events * 2),
            at(100),
            f"{tmp_path}/{model_dir}",
        )
        return [(row[0], row[-1]) for row in sorted(collect_rows(scored_df))]

    predictions = train_and_predict("first", "billing", "ERROR")
    assert len(predictions) == len(questions) and all(
        prediction is not None for _, prediction in predictions
    )
    assert predictions[0][1] > predictions[1][1]
    assert train_and_predict("second", "newcomer", "OK") == predictions

    question_events_df = frame(
        spark,
        [make_turn_events(i, text, None)[0] for i, text in enumerate(questions, 100)],
    )
    rescored_df = score(
        PipelineModel.load(f"{tmp_path}/first"),
        extract_turn_questions(question_events_df),
    )
    assert [
        (row[0], row[-1]) for row in sorted(collect_rows(rescored_df))
    ] == predictions


@pytest.mark.parametrize(
    ("history", "risk", "specialist"), [([], 0.5, None), ([1], 0.0, "access")]
)
def test_scores_turns_with_little_or_no_training_data(
    spark, tmp_path, history, risk, specialist
):
    events_df = frame(spark, make_alternating_turns([*history, 100]))
    assert (
        collect_rows(
            classifiers.turn_failure_risk(events_df, at(100), f"{tmp_path}/a")
        )[0][-1]
        == risk
    )
    assert (
        collect_rows(
            classifiers.specialist_prediction(events_df, at(100), f"{tmp_path}/b")
        )[0][-1]
        == specialist
    )


def test_latency_model_matches_least_squares_and_handles_degenerate_input(spark):
    rng = Random(6)
    noisy_samples = [
        (rng.randrange(10**6), rng.randrange(900), rng.randrange(9_000))
        for _ in range(50)
    ]
    samples = {
        "noisy": [*noisy_samples, (-1, 5, 5), (5, 5, -1), (5, None, 5), (5, 5, 1.5)],
        "exact": [
            (prompt, output, 7 + 2 * prompt + 3 * output)
            for prompt, output, _ in noisy_samples
        ],
        "collinear": [
            (prompt, 3 * prompt + 1, ms) for prompt, _, ms in noisy_samples[:30]
        ],
        "rare": noisy_samples[:29],
    }
    calls = [
        make_llm_response(0, model, prompt, output, latency={"total_ms": ms})
        for model, rows in samples.items()
        for prompt, output, ms in rows
    ]

    points = np.array(noisy_samples, dtype=float)
    coefficients, (squared_error,), *_ = np.linalg.lstsq(
        np.c_[np.ones(50), points[:, :2]], points[:, 2]
    )
    expected = [
        ("noisy", 50, *coefficients.tolist(), float(np.sqrt(squared_error / 50))),
        ("exact", 50, 7.0, 2.0, 3.0, 0.0),
        ("collinear", 30, None, None, None, None),
    ]
    assert_same_rows(
        collect_rows(latency_model.llm_latency_model(frame(spark, calls))), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_forecast_outperforms_weekday_mean_baseline_on_holdout_week(
    spark, request, folder
):
    forecast_pdf = forecast.daily_token_forecast(
        DataFolder(spark, request.getfixturevalue(folder)).events
    ).toPandas()
    assert len(forecast_pdf) == 7 * forecast_pdf.root_agent.nunique()
    abs_errors = (
        forecast_pdf[["forecast_tokens", "baseline_tokens"]]
        .sub(forecast_pdf.actual_tokens, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.forecast_tokens < abs_errors.baseline_tokens


def run_forecast(spark, daily_tokens):
    calls = [
        make_llm_response(day * SECONDS_PER_DAY, prompt=tokens, output=0)
        for day, tokens in enumerate(daily_tokens)
        if tokens
    ]
    return [
        row[2:]
        for row in sorted(
            collect_rows(forecast.daily_token_forecast(frame(spark, calls)))
        )
    ]


def test_forecast_reproduces_weekly_seasonality_without_holdout_leakage(spark):
    weekly_pattern = [900, 800, 0, 700, 600, 50, 10]
    test_week = [0, 5, 10**9, 0, 0, 0, 1]
    assert run_forecast(spark, weekly_pattern * 3 + test_week) == list(
        zip(test_week, weekly_pattern, weekly_pattern)
    )


def test_forecast_extrapolates_growth_trend(spark):
    daily_tokens = [(100 + 5 * day) ** 2 for day in range(35)]
    assert [
        predicted for *_, predicted in run_forecast(spark, daily_tokens)
    ] == pytest.approx(daily_tokens[-7:], rel=0.001)


def test_forecast_handles_short_and_empty_training_history(spark):
    assert run_forecast(spark, [400] * 8) == [(400, 0.0, 400.0)] * 6 + [
        (400, 400.0, 400.0)
    ]
    assert run_forecast(spark, [400] * 7) == []


def test_topics_separate_two_subjects_and_count_every_turn(spark):
    telemetry = make_telemetry(
        spark,
        *make_alternating_turns(range(11)),
        *make_turn_events(50, "the?", None),
        *make_turn_events(51, None, None),
    )
    topics_df = topics.question_topics(telemetry, topics=2).select(
        "typical_words", "turns", "cost_usd", "failure_rate"
    )
    assert collect_rows(topics_df) == [
        ("order, refund", 6, 18.0, 1.0),
        ("password, reset", 5, 15.0, 0.0),
        (None, 2, 6.0, 0.0),
    ]


def test_topics_separate_multilingual_subjects(spark):
    subjects = [
        "refund order",
        "reset password",
        "Rechnung fehlt",
        "factura perdida",
        "colis abîmé",
        "вернуть деньги",
    ]
    templates = ["{}", "what about my {}?", "und die {}", "por qué la {}", "avec le {}"]
    questions = [
        template.format(subject) for subject in subjects for template in templates
    ]
    telemetry = make_telemetry(
        spark,
        *(
            row
            for i, text in enumerate(questions)
            for row in make_turn_events(i, text, None)
        ),
    )
    topics_df = topics.question_topics(telemetry, topics=2).select(
        "typical_words", "turns"
    )
    assert_same_rows(
        collect_rows(topics_df),
        [(", ".join(sorted(subject.lower().split())), 5) for subject in subjects],
    )


def test_injected_anomalies_rank_first_and_report_their_cause(spark):
    rng = Random(7)

    def make_session_events(session_id, tool_ms=None, n_failures=0):
        base_events = [
            ask(0, session=session_id),
            make_llm_response(
                rng.uniform(5, 9), prompt=rng.randrange(900, 1_500), session=session_id
            ),
        ]
        error_events = [
            make_event(1, "LLM_ERROR", status="ERROR", session=session_id)
        ] * n_failures
        return [
            *base_events,
            *error_events,
            make_tool_completion(
                2, ms=tool_ms or rng.randrange(500), session=session_id
            ),
        ]

    normal_events = [row for i in range(200) for row in make_session_events(f"s{i}")]
    anomalous_events = make_session_events(
        "stuck", tool_ms=10**7
    ) + make_session_events("failing", n_failures=4)
    events_df = frame(spark, [*normal_events, *anomalous_events, ask(0, session=None)])
    ranked_df = anomalies.anomalous_sessions(
        events_df, frame(spark, PRICES, schemas.PRICING)
    )
    assert sorted(collect_rows(ranked_df.select("position", "unusual"))) == [
        (rank, rank <= 2) for rank in range(1, 203)
    ]
    causes_df = ranked_df.where("unusual").select("session_id", "unusual_figure")
    assert_same_rows(
        collect_rows(causes_df), [("stuck", "slowest_step_ms"), ("failing", "errors")]
    )
