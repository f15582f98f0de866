"""The items of a group share one call and one state."""

import pandas as pd

from rillet.streaming.keyed import view_activity


class State:
    """What the function uses of a stream's group state."""

    def __init__(self):
        self.exists, self.hasTimedOut, self.watermark, self.timer = False, False, 0, None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutTimestamp(self, timer):
        assert timer > self.watermark
        self.timer = timer

    def remove(self):
        self.exists = False


def called(state, watermark, rows=None):
    state.watermark, state.hasTimedOut = watermark * 1000, rows is None
    frame = pd.DataFrame(rows or [], columns=["item_id", "event_time", "views"])
    frame["event_time"] = pd.to_datetime(frame["event_time"], unit="s")
    out = pd.concat(view_activity((5,), iter([frame] if rows else []), state))
    return sorted((r.item_id, r.views, int(r.last_view.timestamp()), r.status) for r in out.itertuples())


def test_items_of_a_group_count_and_go_idle_on_their_own():
    state = State()
    assert called(state, 0, [(1, 100, 2), (2, 5000, 1), (1, 50, 1)]) == [(1, 3, 100, "active"), (2, 1, 5000, "active")]
    assert state.timer == 3_700_000
    assert called(state, 5000, [(2, 5100, 4)]) == [(1, 3, 100, "idle"), (2, 5, 5100, "active")]
    assert called(state, 8700) == []
    assert called(state, 8701) == [(2, 5, 5100, "idle")]
    assert not state.exists
