"""Tables of which a batch replaces only the buckets that it touches."""

from __future__ import annotations

import json
from pathlib import Path

from ledgerline.streaming.buckets import BucketedTable
from ledgerline.sources.raw import RAW_OBJECTS
from ledgerline.streaming.current_objects import CurrentObjects
from ledgerline.streaming.history_stream import HistoryStream


def _files(table: BucketedTable) -> dict[int, list[str]]:
    return {b: sorted(p.name for f in folders for p in Path(table.root, "data", f).iterdir()) for b, folders in table.folders().items()}


def test_only_touched_buckets_are_written_and_replaced_ones_deleted(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "name string, n int", ["name"], 8)
    names = [f"made up {i}" for i in range(40)] + [None]
    table.write(spark.createDataFrame([(n, 0) for n in names], "name string, n int"), 0, replaced=())
    before, places = _files(table), table.folders()
    one = spark.createDataFrame([(names[0], 1)], "name string, n int")
    for gen in (1, 1, 2):  # the first one twice, as after a failure
        touched = table.touched(one)
        stored = table.read(touched, before=gen)
        table.write(stored.filter(stored["name"] != names[0]).union(one), gen, touched)
    assert len(touched) == 1
    after = _files(table)
    assert {b for b in range(8) if before.get(b) != after.get(b)} == set(touched)
    assert {r.name: r.n for r in table.read().collect()} == {n: int(n == names[0]) for n in names if n} | {None: 0}
    assert not Path(table.root, "data", *places[touched[0]]).exists()
    table.write(one, 3, replaced=())
    assert [r.n for r in table.read(touched).collect() if r.name == names[0]] == [1, 1]
    table.write(one.limit(0), 4, touched)
    assert table.read(touched).collect() == []


def test_a_new_file_rewrites_only_the_buckets_of_its_objects(spark, tmp_path):
    def write(day: int, *ids: int, name: str = "given") -> None:
        folder = tmp_path / "raw/customers"
        folder.mkdir(parents=True, exist_ok=True)
        # Made-up records.
        lines = [json.dumps({"id": f"cus_{i}", "name": name}) for i in ids]
        (folder / f"202401{day:02d}T000000Z_inc_s000.jsonl").write_text("\n".join([*lines, "", "{"]) + "\n")

    write(5, *range(50))
    CurrentObjects(spark, str(tmp_path / "raw"), str(tmp_path / "state"), buckets=16).run()
    job = CurrentObjects(spark, str(tmp_path / "raw"), str(tmp_path / "state"), buckets=16)
    before = _files(job.table)
    write(6, 7, name="newer")
    write(4, 8, name="older")
    job.run()
    changed = {b for b, files in _files(job.table).items() if files != before[b]}
    assert len(before) > 10 and len(changed) <= 2
    names = {r.id: json.loads(r.payload)["name"] for r in job.result().collect()}
    assert names == {f"cus_{i}": "newer" if i == 7 else "given" for i in range(50)}
    assert job.skipped_lines().first().asDict() == {"object": "customers", "blank_lines": 3, "malformed_lines": 3}


def test_a_run_of_many_batches_merges_its_objects_once(spark, tmp_path):
    folder = tmp_path / "raw/customers"
    folder.mkdir(parents=True)
    for day in range(1, 5):  # made-up records
        lines = [json.dumps({"id": f"cus_{i}", "name": f"day {day}"}) for i in (0, day)]
        (folder / f"202401{day:02d}T000000Z_inc_s000.jsonl").write_text("\n".join(lines) + "\n")
    job = CurrentObjects(spark, str(tmp_path / "raw"), str(tmp_path / "state"), buckets=4)
    job.run(max_files=1)
    assert len(job.table.index.complete()) == 1
    assert {r.id: json.loads(r.payload)["name"] for r in job.result().collect()} == {"cus_0": "day 4", **{f"cus_{d}": f"day {d}" for d in range(1, 5)}}
    assert job.arrived.after(None) == []


def _event(day: int, seats: int) -> str:
    """A made-up change of one subscription."""
    subscription = {"id": "sub_1", "customer": "cus_1", "status": "active", "items": {"data": [{"quantity": seats}]}}
    return json.dumps({"id": f"evt_{day}", "type": "customer.subscription.updated", "created": 86_400 * day, "data": {"object": subscription}})


def test_history_takes_in_all_batches_at_once_also_those_of_a_stopped_run(spark, tmp_path):
    folder = tmp_path / "raw/events"
    folder.mkdir(parents=True)
    raw = {o: spark.createDataFrame([], "payload string, source_file string, line_no int") for o in RAW_OBJECTS}

    class Stopped(HistoryStream):
        def _apply(self) -> None:
            raise InterruptedError

    for kind, days in ((Stopped, (1, 3)), (HistoryStream, (2, 4))):
        for day in days:
            (folder / f"202401{day:02d}T000000Z_inc_s000.jsonl").write_text(_event(day, day) + "\n")
        job = kind(spark, str(tmp_path / "raw"), raw, str(tmp_path / "state"), buckets=4)
        try:
            job.run(max_files=1)
        except InterruptedError:
            assert job.result().count() == 0
    assert len(job.history.index.complete()) == 2  # the one without events, and this
    found = job.result().orderBy("valid_from").select("event_id", "quantity", "is_current").collect()
    assert [tuple(r) for r in found] == [(f"evt_{d}", d, d == 4) for d in range(1, 5)]
