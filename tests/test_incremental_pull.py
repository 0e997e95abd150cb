"""The pull of new records, against a pull that reads one made-up line after the other."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from ledgerline.sources.pull_files import read_files
from ledgerline.streaming.incremental_pull import Pull, records, with_cursor


def _customer(created, **more) -> str:
    return json.dumps({"id": f"cus_{created}", "object": "customer", "created": created, **more})


def _event(created, kind="customer.subscription.updated") -> str:
    return json.dumps({"id": f"evt_{created}", "type": kind, "created": created})


# Made-up pull files; the two on the last day came together.
FILES = {
    "customers/20240101T000000Z_inc_s000.jsonl": [_customer(5), "", _customer(7), _customer(7), _customer(9, id="wrong_9")],
    "customers/20240102T000000Z_inc_s000.jsonl": [_customer(6), _customer(8), '{"id": "cus_cut', _customer(None), "[1, 2]"],
    "customers/20240103T000000Z_inc_s000.jsonl": [_customer(8), _customer("10"), _customer(12, object="invoice"), _customer(11)],
    "events/20240102T000000Z_inc_s000.jsonl": [_event(3), _event(4, "invoice.paid"), _event(None), "not json"],
    "events/20240103T000000Z_inc_s000.jsonl": ["  \t", _event(3), _event(4), _event(None, "invoice.paid")],
}
#: Of each object: rows appended, rows quarantined, cursor.
WITHOUT_CHECKS = {"customers": (6, 0, 12), "events": (2, 0, 4)}
CHECKED = {"customers": (5, 6, 11), "events": (2, 2, 4)}


def _write(root: Path, files: list[str]) -> None:
    for name in files:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("".join(line + "\n" for line in FILES[name]))


def _found(job: Pull) -> dict[str, tuple[int, int, int]]:
    return {r.object: tuple(r)[1:] for r in job.summary().collect() if r.cursor}


@pytest.mark.parametrize("max_files", [1, 2, 100])
def test_every_size_of_batch_pulls_the_same(spark, tmp_path, max_files):
    # Written newest first, as a copy of the files might be.
    _write(tmp_path / "raw", list(FILES)[::-1])
    job = Pull(spark, str(tmp_path / "raw"), str(tmp_path / "out"), str(tmp_path / "state"), validate=True)
    job.run(max_files)
    assert _found(job) == CHECKED
    held_back = {(r.source_file[20:22], r.line_no): r.rules for r in job.quarantined().filter("object = 'customers'").collect()}
    assert held_back == {
        ("01", 5): ["id_prefix"],
        ("02", 3): ["unparseable"],
        ("02", 4): ["required_integer"],
        ("02", 5): ["unparseable"],
        ("03", 2): ["required_integer"],
        ("03", 3): ["object_literal"],
    }


def test_a_stopped_pull_goes_on_and_names_late_files(spark, tmp_path):
    names = sorted(FILES, key=lambda n: n.split("/")[1])
    place = str(tmp_path / "raw"), str(tmp_path / "out"), str(tmp_path / "state")
    _write(tmp_path / "raw", names[:2])
    Pull(spark, *place).run()
    _write(tmp_path / "raw", names[2:])
    for _ in range(2):
        job = Pull(spark, *place)
        job.run()
        assert _found(job) == WITHOUT_CHECKS
    assert sorted(r.payload for r in job.raw_table("events").collect()) == sorted([_event(3), _event(4)])
    assert job.late_files() == []
    late = tmp_path / "raw/customers/20240101T120000Z_inc_s000.jsonl"
    late.write_text(_customer(99) + "\n")
    job.run()
    assert _found(job) == WITHOUT_CHECKS
    assert job.late_files() == [str(late)]


def test_a_strict_pull_changes_nothing_when_a_record_is_bad(spark, tmp_path):
    place = str(tmp_path / "raw"), str(tmp_path / "out"), str(tmp_path / "state")
    _write(tmp_path / "raw", list(FILES)[:1])
    job = Pull(spark, *place, strict=True)
    with pytest.raises(Exception, match="wrong_9|id_prefix"):
        job.run()
    assert _found(job) == {}
    mended = tmp_path / "raw" / list(FILES)[0]
    mended.write_text(_customer(5) + "\n")
    job.run()
    assert _found(job) == {"customers": (1, 0, 5)}


def test_records_stay_in_place_while_lines_are_numbered_and_cursors_found(spark, tmp_path):
    _write(tmp_path, list(FILES))
    cursors = spark.createDataFrame([("customers", 0), ("events", 0)], "object string, cursor bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        lines = read_files(spark, [str(tmp_path / name) for name in FILES])
        found = with_cursor(records(lines, F.array().cast("array<string>")), cursors)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "payload" in line]
    top = plan[: plan.index("Scan text")]
    assert "BroadcastHashJoin" in top and "SortMergeJoin" not in top and not moved


def test_lines_are_parsed_once_although_records_are_chosen_by_what_they_hold(spark, tmp_path):
    _write(tmp_path, ["events/20240103T000000Z_inc_s000.jsonl"])
    found = records(read_files(spark, [str(p) for p in tmp_path.glob("*/*.jsonl")]), F.array().cast("array<string>"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
