"""Tests for conversations, sessions and the episodic log. All chat turns are synthetic."""

import random

import pytest

from tallyglass.operators import memory
from tallyglass.sources.schemas import (
    CHAT_REQUESTS_SCHEMA,
    EPISODES_SCHEMA,
    MEMORIES_SCHEMA,
)
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    settings,
    load_job_sql,
    table,
    write_rows,
)


def make_request(request_id, ts=None, session_id="s", **columns):
    return {
        "request_id": request_id,
        "session_id": session_id,
        "user_id": "u",
        "ts": ts or timestamp_at(),
        **columns,
    }


def make_step(route):
    return {
        "route": route,
        "task": "task",
        "question": "question",
        "answer": "see [ENCODED_PLOT_HERE]",
    }


@pytest.fixture(scope="module")
def lopsided_folder(tmp_path_factory):
    """Skewed tables where one session and one user hold half the rows, with many duplicate timestamps and vectors."""
    rng = random.Random(3)
    input_dir = tmp_path_factory.mktemp("chat")
    vectors = [[rng.randrange(-2, 3) / 8 for _ in range(4)] for _ in range(60)]

    def make_row():
        return {
            "session_id": rng.choice(["hot", f"s{rng.randrange(20)}"]),
            "user_id": rng.choice(["service", f"u{rng.randrange(5)}"]),
            "ts": timestamp_at(days=66, minutes=30 * rng.randrange(200)),
            "message": rng.choice(
                ["", " padded ", "{{episodic_trace}}", f"text {rng.randrange(99)}"]
            ),
            "embedding": rng.choice(
                [None, [0.0] * 4, vectors[0], rng.choice(vectors), rng.choice(vectors)]
            ),
        }

    requests = [
        {**make_row(), "request_id": i, "steps": [make_step("coder"), None][: i % 3]}
        for i in range(200)
    ]
    write_rows(
        input_dir / "chat_requests.parquet",
        CHAT_REQUESTS_SCHEMA,
        requests + requests[:20],
    )
    write_rows(
        input_dir / "memories.parquet",
        MEMORIES_SCHEMA,
        [
            {**make_row(), "id": i, **({} if i % 9 else {"ts": None})}
            for i in range(400)
        ],
    )
    events = [
        {
            **make_row(),
            "episode_id": i,
            "role": rng.choice(["user", "metaagent"]),
            "message": f"event {i}",
        }
        for i in range(400)
    ]
    write_rows(input_dir / "episodes.parquet", EPISODES_SCHEMA, events)
    return str(input_dir)


@pytest.mark.parametrize(
    "job",
    [
        memory.memory_save,
        memory.memory_retrieve,
        memory.memory_similarity_report,
        memory.chat_context,
        memory.chat_memory_replay,
    ],
)
def test_splitting_skewed_session_preserves_results(
    spark, lopsided_folder, tiny_tasks, job
):
    assert (
        assert_matches_sql(
            job(spark, lopsided_folder), load_job_sql(job), lopsided_folder
        )
        > 0
    )
