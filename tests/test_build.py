"""Layers of the whole build that don't need each other are made at the same time."""

from __future__ import annotations

import threading

from ledgerline.plans import build


def test_work_of_one_step_runs_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=30)  # breaks unless both wait at once

    def work(name: str) -> int:
        both.wait()
        return spark.range(len(name)).count()

    assert build.side_by_side(spark, work, ("ab", "abc")) == {"ab": 2, "abc": 3}


def test_steps_write_every_layer_once():
    assert sorted(name for step in build.STEPS for name in step) == sorted(name for _, name in build.LAYERS)
