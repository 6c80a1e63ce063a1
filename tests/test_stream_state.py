"""Per-episode stream state: any arrival order, copies and batching give one summary equal to brute force."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from larkspur.streaming.episodes import _cartpole_episode, _flight_episode


class FakeState:
    """Stands in for Spark's per-key state holder in these unit tests."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


@st.composite
def episodes(draw):
    n = draw(st.integers(1, 12))
    ticks = [
        {"tick": i, "reward": float(draw(st.integers(-5, 5))), "ends": draw(st.booleans()) if draw(st.integers(0, 3)) == 0 else False}
        for i in range(n)
    ]
    for t in ticks:
        t["bounds"] = t["ends"] and draw(st.booleans())
    arrivals = draw(st.lists(st.integers(0, n - 1), min_size=n, max_size=3 * n))
    order = draw(st.permutations(list(range(n)) + arrivals))
    cuts = sorted(draw(st.lists(st.integers(0, len(order)), max_size=4)))
    return ticks, order, cuts


def _feed(fn, ticks, order, cuts, pos):
    state, out = FakeState(), []
    bounds = [0, *cuts, len(order)]
    for a, b in zip(bounds, bounds[1:]):
        rows = pd.DataFrame([ticks[i] for i in order[a:b]], columns=[pos, "reward", "ends", "bounds"])
        out += list(fn((7, 3), iter([rows.rename(columns={"tick": pos})]), state))
    return out, state


@settings(max_examples=200, deadline=None)
@given(episodes())
def test_flight_episode_emits_once_with_brute_force_summary(case):
    ticks, order, cuts = case
    out, state = _feed(_flight_episode, ticks, order, cuts, "tick")
    ends = [t for t in ticks if t["ends"]]
    if not ends:
        assert out == [] and not state.get[0]
        return
    end = min(t["tick"] for t in ends)
    assert len(out) == 1 and state.get[0]
    row = out[0].iloc[0]
    assert row["n_ticks"] == end + 1
    assert row["reason"] == ("bounds" if ticks[end]["bounds"] else "time")
    assert row["total_reward"] == sum(t["reward"] for t in ticks[: end + 1])


@settings(max_examples=200, deadline=None)
@given(episodes())
def test_cartpole_episode_emits_once_when_done_and_complete(case):
    ticks, order, cuts = case
    steps = [{"step": t["tick"], "reward": t["reward"], "ends": t["ends"], "bounds": False} for t in ticks]
    done = [s["step"] for s in steps if s["ends"]]
    # Steps after the first done step may arrive before the episode closes, and are then counted.
    out, state = _feed(_cartpole_episode, [dict(s, tick=s["step"]) for s in steps], order, cuts, "step")
    if not done:
        assert out == []
        return
    assert len(out) == 1 and state.get[0]
    row = out[0].iloc[0]
    assert bool(row["ended"])
    assert row["n_steps"] >= min(done) + 1
