"""Raw tables that are loaded again while a session is open."""

from __future__ import annotations

from ledgerline import jobs
from ledgerline.sources.raw import read_raw_tables
from tests.conftest import data_dir


def test_jobs_answer_from_reloaded_tables_after_release(spark, scratch_dir):
    tables = read_raw_tables(spark, data_dir("sf0.001"))
    for obj, raw in tables.items():
        raw.limit(0).write.parquet(f"{scratch_dir}/raw_{obj}.parquet")
    assert jobs.stg_customers(spark, scratch_dir).count() == 0
    kept = jobs.warehouse(spark, scratch_dir).stg_customers
    assert kept.is_cached
    tables["customers"].write.mode("append").parquet(f"{scratch_dir}/raw_customers.parquet")
    jobs.release(spark, scratch_dir)
    assert not kept.is_cached
    assert jobs.stg_customers(spark, scratch_dir).count() > 0
    jobs.release(spark, scratch_dir)
