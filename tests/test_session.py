"""Materialised rows go when nothing refers to them any more."""

from __future__ import annotations

import gc
import os
import time

from chatpulse.sources.store import detach


def _checkpoints(folder: str) -> set[str]:
    return {name for path, names, _ in os.walk(folder) for name in names if name.startswith("rdd-")}


def test_checkpoints_are_cleaned(spark):
    rows = detach(spark.range(10))
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    mine = max(_checkpoints(folder), key=lambda name: int(name.removeprefix("rdd-")))
    assert rows.count() == 10
    del rows
    for _ in range(60):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        if mine not in _checkpoints(folder):
            return
        time.sleep(0.5)
    raise AssertionError(f"{mine} is still there")
