"""Generate small fuzzed tables with a high rate of edge cases and malformed values.

All data is synthetic, including the IDs, chat messages, error messages and malformed JSON.
IDs are drawn from small pools and timestamps from a coarse grid to produce key collisions, timestamp
ties and events exactly on range, time bucket, deadline and day boundaries.
"""

import json
import math
from random import Random

from tests.logs import at, make_event
from turnledger.functions.events import MAIN_EVENT_TYPES
from turnledger.sources import schemas

SESSIONS = ["hot"] * 8 + [
    None,
    "",
    "All",
    "Select_Session",
    "é",
    "Z",
    *(f"s{n}" for n in range(10)),
]
TURNS = ["loop"] * 6 + [
    None,
    "",
    "a-same-ending",
    "b-same-ending",
    *(f"t{n}" for n in range(12)),
]
USERS = [None, "", "All", "guest", "guest", "Ünal", "u1", "u2"]
AGENTS = [None, "", "root", "root", "Root", "billing", "search"]
TOOLS = [
    None,
    "",
    "lookup",
    "lookup",
    "lookup",
    "Lookup",
    "root",
    7,
    {"name": "lookup"},
]
MODELS = [
    None,
    "small",
    "small",
    "large",
    "large",
    "free",
    "small ",
    "unlisted",
    {"name": "small"},
]
TEXTS = [
    None,
    "",
    " ",
    "Refund  please",
    "refund\tPLEASE ",
    "Bitte PRÜFEN 🙂",
    "see [1]",
    '{"a": 1}',
    5,
    True,
    ["x"],
]
NUMBERS = [
    None,
    "",
    "n/a",
    "+3",
    " 4",
    "5\n",
    12.0,
    1.5,
    True,
    {"value": 1},
    2**63,
    -1,
    "-2",
    "007",
]
TIME_ZONES = [
    None,
    "",
    "UTC",
    "utc",
    "CET",
    "Nowhere/Office",
    "Europe/Berlin",
    "Asia/Kathmandu",
    "America/New_York",
]
ERRORS = [
    None,
    "",
    "Timeout after 12 s",
    "timeout  after 345 s\nat line 9",
    "\nsecond line only",
    " Denied\r\n",
]

_HOUR, _DAY = 3_600, 86_400
_BASE_TIMES_SECONDS = [
    -23 * _DAY,
    -8 * _DAY,
    -7 * _DAY,
    -35 * _HOUR,
    0,
    300,
    600,
    1_800,
    _HOUR,
    12 * _HOUR,
    13 * _HOUR,
    3 * _DAY,
]
_OFFSETS_SECONDS = [0, 0, 0, -1e-6, 1e-6, 0.0005, 1, 10, 10.000001, 59.5, 600, 900]


def _random_time(rng: Random) -> float:
    return rng.choice(_BASE_TIMES_SECONDS) + rng.choice(_OFFSETS_SECONDS)


def _random_number(rng: Random, *typical_values: int) -> object:
    if rng.random() < 0.2:
        return rng.choice(NUMBERS)
    return rng.choice((int, int, str))(rng.choice(typical_values))


def _sample_fields(rng: Random, chance: float, **fields: object) -> dict:
    sampled = [field for field in fields.items() if rng.random() < chance]
    return dict(rng.sample(sampled, len(sampled)))


def _random_payload(rng: Random) -> object:
    return rng.choice(
        [None, "raw", 3, [], _sample_fields(rng, 0.8, b=1, a={"y": "é\n", "x": [None]})]
    )


def _documents(rng: Random) -> list[dict]:
    payloads = {
        key: _random_payload(rng)
        for key in ("args", "arguments", "parameters", "input", "result", "output")
    }
    content = _sample_fields(rng, 0.9, tool=rng.choice(TOOLS)) | _sample_fields(
        rng,
        0.4,
        text=rng.choice(TEXTS),
        text_summary=rng.choice(TEXTS),
        response=rng.choice([*TEXTS, {"text": rng.choice(TEXTS)}]),
        prompt=_random_payload(rng),
        request=rng.choice(["flat", {"prompt": _random_payload(rng)}]),
        **payloads,
    )
    usage = _sample_fields(
        rng,
        0.95,
        prompt_token_count=_random_number(rng, 0, 10, 100, 4_000),
        candidates_token_count=_random_number(rng, 0, 5, 50),
        total_token_count=_random_number(rng, 15, 50_000, 100_000, 500_000, -50_000),
    )
    attributes = _sample_fields(
        rng,
        0.9,
        model_version=rng.choice(MODELS),
        root_agent_name=rng.choice(AGENTS[:5]),
        usage_metadata=rng.choice([usage] * 9 + ["unavailable"]),
        session_metadata={
            "state": rng.choice(
                [{"state": {"user:timezone": rng.choice(TIME_ZONES)}}] * 9 + [[]]
            )
        },
    )
    latency = _sample_fields(
        rng,
        0.8,
        total_ms=_random_number(rng, 0, 1, 100, 101, 3_000, 700_000),
        time_to_first_token_ms=_random_number(rng, 0, 100, 100, 2_999, 3_000, 7_000),
    )
    return [content, attributes, latency]


def _fuzz_json(rng: Random, document: object) -> str:
    ensure_ascii = rng.random() < 0.5
    separators = rng.choice([(",", ":"), (", ", ": ")])
    text = json.dumps(document, ensure_ascii=ensure_ascii, separators=separators)
    if rng.random() < 0.9:
        return text
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [truncated, f"{text} x", text * 2, f" {text} ", "", "null", "[]", '"x"']
    )


def _columns(rng: Random) -> tuple:
    session = rng.choice(SESSIONS)
    use_session_owner = (session or "").startswith("s") and rng.random() < 0.99
    return (
        rng.choice(
            [
                *MAIN_EVENT_TYPES * 3,
                "LLM_RESPONSE",
                "LLM_RESPONSE",
                "TOOL_ERROR",
                "llm_response",
                None,
            ]
        ),
        session,
        rng.choice(TURNS),
        f"owner-{session}" if use_session_owner else rng.choice(USERS),
        rng.choice(AGENTS),
        rng.choice(["OK"] * 10 + ["ERROR", "ERROR", "error", None]),
        rng.choice(ERRORS),
    )


def _random_event(rng: Random) -> tuple:
    documents = (
        None if rng.random() < 0.05 else _fuzz_json(rng, document)
        for document in _documents(rng)
    )
    return make_event(_random_time(rng), *_columns(rng), *documents)


def _random_log_line(rng: Random) -> str:
    timestamps = [
        *[at(_random_time(rng)).isoformat()] * 6,
        "2025-03-31T23:30:00.5-07:00",
        "2025-04-01T00:00:00Z",
        "2025-02-30T00:00:00Z",
        "2025-04-01T24:00:00Z",
        "2025-04-01T00:00:00",
        "2025-04-01 00:00:00Z",
        "2025-04-01T00:00:00.1234567Z",
        "2025-04-01T00:00:00Z\n",
        1_743_465_600,
        None,
    ]
    keys = ["timestamp", *list(schemas.EVENTS)[1:]]
    fields = dict(zip(keys, [rng.choice(timestamps), *_columns(rng), *_documents(rng)]))
    fields |= _sample_fields(
        rng,
        0.1,
        user_id=42,
        status=True,
        agent=["a"],
        content='{"sent": "as text"}',
        extra={},
    )
    # Whole documents are compared as JSON text, and Spark serializes 12.0 as 12 while DuckDB does not.
    line = _fuzz_json(rng, _sample_fields(rng, 0.95, **fields)).replace("12.0", "12.5")
    return rng.choice([line] * 20 + ["   ", "\t", "WARN restarted"])


def _random_time_range(rng: Random) -> tuple:
    bounds = sorted((_random_time(rng), _random_time(rng)), reverse=rng.random() < 0.1)
    return tuple(map(at, bounds))


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def generate_fuzzed_tables(seed: int = 1, size: int = 3_000) -> dict[str, list[tuple]]:
    """Generate rows for all seven tables, with about ``size`` events in the log."""
    rng = Random(seed)
    full_time_range = (at(-900 * _DAY), at(900 * _DAY))
    version_timestamps = [at(-7 * _DAY), at(0), at(_HOUR)]
    prices = [0.0, 0.5, 1.5, 3.0, 3.0, None, -1.0, math.inf, math.nan]

    def random_filter_value(placeholders: list[str], values: list) -> str:
        return rng.choice(
            rng.choice(
                [placeholders, [value for value in values if isinstance(value, str)]]
            )
        )

    def random_user_and_session() -> tuple[str, str]:
        return random_filter_value(
            ["Select_User", "--", "All", ""], USERS
        ), random_filter_value(["Select_Session", "--", "All", ""], SESSIONS)

    return {
        "agent_events": _shuffle_with_duplicates(
            rng, [_random_event(rng) for _ in range(size)]
        ),
        "event_deliveries": _shuffle_with_duplicates(
            rng,
            [
                (
                    row_id,
                    at(12 * _HOUR + rng.choice(_OFFSETS_SECONDS)),
                    *_random_event(rng),
                )
                for row_id in range(size // 50)
            ],
        ),
        "event_lines": [
            (row_id, f"export-{row_id % 3}.jsonl", _random_log_line(rng))
            for row_id in range(size // 10)
        ],
        "model_pricing": [
            ("small", 5e-7, 1.5e-6),
            ("large", 3e-6, 9e-6),
            ("free", 0.0, 0.0),
            ("unused", 0.0, 0.0),
        ],
        "price_lists": [
            (
                row_id,
                rng.choice(version_timestamps),
                rng.choice([*MODELS[:-1], " "]),
                *rng.choices(prices, k=2),
            )
            for row_id in range(50)
        ],
        "saved_selections": [(0, *full_time_range, "All", "All", "All", "All")]
        + [
            (
                row_id,
                *_random_time_range(rng),
                *random_user_and_session(),
                random_filter_value(["All"], AGENTS),
                random_filter_value(["All"], TOOLS),
            )
            for row_id in range(1, 30)
        ],
        "drilldowns": [(0, *full_time_range, "guest", "hot")]
        + [
            (row_id, *_random_time_range(rng), *random_user_and_session())
            for row_id in range(1, 60)
        ],
    }
