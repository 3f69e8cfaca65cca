"""Activity segmentation by the hysteresis rule."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from repopulse.operators.segments import segment_activity
from repopulse.streaming import jobs


def test_worked_example(spark):
    flags = [0, 0, 1, 1, 0, 1, 1, 0, 0, 1, 0, 0, 1, 1, 1]
    rows = [(1, i, bool(f)) for i, f in enumerate(flags)]
    rows.append((1, 3, True))
    frames = spark.createDataFrame(rows, "session_id long, seq long, active boolean")
    got = [tuple(r) for r in segment_activity(frames, window=4, ratio=0.5).orderBy("segment_no").collect()]
    assert got == [(1, 1, 2, 10, 9, True), (1, 2, 11, 14, 4, False)]


def test_gaps_and_order_do_not_matter(spark):
    flags = [1] * 13 + [0] * 13
    rows = [(7, 10 * i, bool(f)) for i, f in enumerate(flags)]
    frames = spark.createDataFrame(list(reversed(rows)), "session_id long, seq long, active boolean")
    got = [tuple(r) for r in segment_activity(frames).collect()]
    assert got == [(7, 1, 0, 240, 25, True)]


def test_stream_of_late_frames_gives_the_batch_segments(spark, sf0001, scratch):
    frames = spark.read.parquet(f"{sf0001}/voice_frames.parquet")
    for part in (1, 0, 2):
        frames.where(F.pmod(F.xxhash64("session_id", "seq"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(frames.schema).parquet(f"{scratch}/in")
        jobs.start_segment_job(source, f"{scratch}/out").awaitTermination()
    assert spark_rows(jobs.read_segments(spark, f"{scratch}/out")) == spark_rows(segment_activity(frames))


def _by_the_rule(events, window, ratio):
    """Segments of one key, event by event."""
    memory, found, is_open = [], [], False
    for seq, active in events:
        memory = [*memory, (seq, active)][-window:]
        if is_open:
            found[-1][1:3] = [seq, found[-1][2] + 1]
        if sum(a != is_open for _, a in memory) > ratio * window:
            if is_open:
                found[-1][3] = True
            else:
                found.append([memory[0][0], seq, len(memory), False])
            is_open, memory = not is_open, []
    return [tuple(f) for f in found]


@pytest.mark.parametrize("window, ratio", [(15, 0.75), (4, 0.5), (1, 0.5), (6, 1.0)])
def test_stretches_of_any_length_give_the_same_segments(spark, window, ratio):
    rng, sessions = random.Random(window), {}
    for session in range(25):
        seq, voice, events = 0, False, []
        for _ in range(rng.choice((1, 40, 300))):
            seq += rng.choice((1, 1, 1, 30))
            voice ^= rng.random() < 0.1
            events.append((seq, voice ^ (rng.random() < 0.1)))
        sessions[session] = events
    want = {(s, k, *found) for s, events in sessions.items() for k, found in enumerate(_by_the_rule(events, window, ratio), 1)}
    frames = spark.createDataFrame([(s, *e) for s, events in sessions.items() for e in events], "session_id long, seq long, active boolean")
    for stretch in (3, 50, 10_000):
        assert {tuple(r) for r in segment_activity(frames, window=window, ratio=ratio, stretch=stretch).collect()} == want
