"""Refreshing the zone map of a running job."""

from __future__ import annotations

import threading
from types import SimpleNamespace

from slotpulse.streaming.jobs import refresh_while_active


def test_a_failed_refresh_is_tried_again():
    query, done, calls = SimpleNamespace(isActive=True), threading.Event(), []

    def refresh(view):
        calls.append(view)
        if len(calls) == 1:
            raise OSError("made up for the test: the storage is away")
        query.isActive = False
        done.set()

    refresh_while_active(query, SimpleNamespace(catalog=SimpleNamespace(refreshTable=refresh)), "zones", 0.01)
    assert done.wait(10) and calls == ["zones", "zones"]
