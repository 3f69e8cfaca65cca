"""Split keyed, ordered, flagged events into bursts of activity by a hysteresis rule.

Within each key, events are taken in sequence order. A memory holds the last
``window`` events and is emptied at every change of state:

* Idle: the event is remembered; once more than ``ratio * window`` remembered
  events are active, a segment opens holding every remembered event.
* Open: the event joins the segment and is remembered; once more than
  ``ratio * window`` remembered events are inactive, the segment closes with
  this event.

The end of the input leaves a segment open (``closed`` is false).

What the rule does next depends on the state and on how many events it remembers, of which
there are few combinations. So a key is cut into stretches. Each stretch is first run from
every combination, all stretches at once; these outcomes are then chained along the key, which
tells how each stretch really starts, and a second run gives its segments. No task ever holds
more of a key than one stretch, and a row for each of the others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's functions with the tasks, so Python workers need not have
# the package installed wherever the driver was started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_SCHEMA = "session_id long, segment_no int, first_seq long, last_seq long, frames long, closed boolean"

# The defaults: 15 frames of 20 ms (300 ms) and a 75% majority.
WINDOW = 15
RATIO = 0.75
#: Sequence numbers in a stretch.
STRETCH = 100_000


class Stretch:
    """A stretch of one key's events, after the last events before it, which may still be remembered."""

    def __init__(self, before: np.ndarray, active: np.ndarray, window: int, ratio: float):
        flags = np.concatenate([before, active]).astype(bool)
        self.start, self.end, self.window, self.limit = len(before), len(flags), window, ratio * window
        # Active events up to each place count while idle, inactive ones while open.
        self.counts = [np.concatenate([[0], np.cumsum(f)]) for f in (flags, ~flags)]
        self.full = [np.flatnonzero(c[window:] - c[:-window] > self.limit) + window if len(c) > window else c[:0] for c in self.counts]

    def next_change(self, is_open: bool, since: int, now: int) -> int | None:
        """The place after the event that next changes the state, which remembers events from ``since`` on."""
        counts, full = self.counts[is_open], self.full[is_open]
        few = np.flatnonzero(counts[now + 1 : since + self.window] - counts[since] > self.limit)
        if len(few):
            return now + 1 + int(few[0])
        k = np.searchsorted(full, max(since + self.window, now + 1))
        return int(full[k]) if k < len(full) else None

    def segments(self, is_open: bool, remembered: int) -> tuple[list[list[int | None]], bool, int]:
        """Segments as places of their first event and after their last, None where outside; and the state at the end."""
        since = now = self.start
        since -= remembered
        found: list[list[int | None]] = [[None, None]] if is_open else []
        while (change := self.next_change(is_open, since, now)) is not None:
            if is_open:
                found[-1][1] = change
            else:
                found.append([max(since, change - self.window), None])
            is_open, since, now = not is_open, change, change
        return found, is_open, min(self.end - since, self.window)


#: Of a stretch run from one state: still open, events remembered, segments opened, and where the last of these starts.
_ENDS = 5


def _outcomes(stretches: Iterable[pd.DataFrame], window: int, ratio: float) -> Iterator[pd.DataFrame]:
    """How each stretch ends from every state in which it might start."""
    for rows in stretches:
        out = []
        for r in rows.itertuples():
            run, ends = Stretch(r.flags_before, r.flags, window, ratio), []
            for is_open in (False, True):
                for remembered in range(min(window, run.start) + 1):
                    found, still_open, keeps = run.segments(is_open, remembered)
                    opened = len(found) - is_open
                    first = found[-1][0] - run.start if opened else 0
                    first_seq = (r.seqs[first] if first >= 0 else r.seqs_before[first]) if opened else 0
                    ends += [still_open, keeps, opened, first, first_seq]
                ends += [0] * _ENDS * (window - min(window, run.start))
            out.append((r.session_id, r.stretch, len(r.flags), np.array(ends, np.int64)))
        yield pd.DataFrame(out, columns=["session_id", "stretch", "events", "ends"])


def _chain(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """The state in which each stretch of a key starts, with all that later segments need of earlier events."""
    rows = rows.sort_values("stretch", ignore_index=True)
    is_open = remembered = events = opened = first = first_seq = 0
    out = []
    for r in rows.itertuples():
        out.append((r.session_id, r.stretch, bool(is_open), remembered, events, opened, first, first_seq, r.Index == len(rows) - 1))
        at = _ENDS * (is_open * (window + 1) + remembered)
        is_open, remembered, more, start, seq = r.ends[at : at + _ENDS].tolist()
        if more:
            first, first_seq = events + start, seq
        events, opened = events + r.events, opened + more
    return pd.DataFrame(out, columns=["session_id", "stretch", "is_open", "remembered", "earlier", "opened", "first", "first_seq", "is_last"])


_START_SCHEMA = "session_id long, stretch long, is_open boolean, remembered int, earlier long, opened long, first long, first_seq long, is_last boolean"


def _segments(stretches: Iterable[pd.DataFrame], window: int, ratio: float) -> Iterator[pd.DataFrame]:
    """The segments that close in each stretch, and those that the key's last stretch leaves open."""
    for rows in stretches:
        out = []
        for r in rows.itertuples():
            run = Stretch(r.flags_before, r.flags, window, ratio)
            found, _, _ = run.segments(r.is_open, r.remembered)
            for number, (start, end) in enumerate(found, r.opened + (not r.is_open)):
                closed = end is not None
                if not closed and not r.is_last:
                    continue
                last = (end if closed else run.end) - run.start
                first, first_seq = r.first, r.first_seq
                if start is not None:
                    first = start - run.start
                    first_seq, first = (r.seqs[first] if first >= 0 else r.seqs_before[first]), r.earlier + first
                out.append((r.session_id, number, first_seq, r.seqs[last - 1], r.earlier + last - first, closed))
        yield pd.DataFrame(out, columns=["session_id", "segment_no", "first_seq", "last_seq", "frames", "closed"])


def segment_activity(
    frames: DataFrame,
    key: str = "session_id",
    seq: str = "seq",
    flag: str = "active",
    window: int = WINDOW,
    ratio: float = RATIO,
    stretch: int = STRETCH,
) -> DataFrame:
    """One row per segment: key, segment_no, first_seq, last_seq, frames, closed.

    Repeated events (same key and sequence number) count once. A stretch spans ``stretch``
    sequence numbers.
    """
    own = ["session_id", "stretch"]
    events = frames.select(F.col(key).alias("session_id"), F.floor(F.col(seq) / stretch).alias("stretch"), F.struct(F.col(seq).alias("seq"), F.col(flag).alias("active")).alias("event"))
    events = events.groupBy(*own).agg(F.sort_array(F.collect_list("event")).alias("events"))
    events = events.withColumn("events", F.expr("filter(events, (e, i) -> i = 0 OR e.seq != events[i - 1].seq)"))
    stretches = events.select(*own, F.col("events.seq").alias("seqs"), F.col("events.active").alias("flags")).checkpoint()

    def last_of(column: str) -> Column:
        return F.slice(column, F.greatest(F.size(column) - window + 1, F.lit(1)), window)

    # A stretch that exists has an event or more, so this many of them hold all that may be remembered.
    earlier = Window.partitionBy("session_id").orderBy("stretch").rowsBetween(-window, -1)
    ends = stretches.select(*own, last_of("seqs").alias("seqs"), last_of("flags").alias("flags"))
    before = ends.select(*own, *[F.flatten(F.collect_list(c).over(earlier)).alias(f"{c}_before") for c in ("seqs", "flags")])
    whole = stretches.join(before.select(*own, *[last_of(f"{c}_before").alias(f"{c}_before") for c in ("seqs", "flags")]), own)

    outcomes = whole.mapInPandas(lambda rows: _outcomes(rows, window, ratio), "session_id long, stretch long, events long, ends array<long>")
    starts = outcomes.groupBy("session_id").applyInPandas(lambda rows: _chain(rows, window), _START_SCHEMA)
    return whole.join(starts, own).mapInPandas(lambda rows: _segments(rows, window, ratio), SEGMENT_SCHEMA)
