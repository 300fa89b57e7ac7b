"""Daily loads, sinks and repairs: reruns change nothing, partial runs are repaired."""

import datetime as dt
import threading

from pyspark.sql import functions as F

from stratus.jobs import common as C
from stratus.jobs import loads
from stratus.operators import silver
from stratus.operators.relational import keep_new
from stratus.plans import daily
from stratus.sources import tables as TB


def _plain(row):
    """Means to twelve digits: their last bits depend on the order in which partial sums meet."""
    return tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)


def _contents(spark, lake):
    return {t: sorted(map(_plain, TB.read(spark, lake, t).collect()), key=repr) for t in TB.REPORT_ORDER}


def test_rerun_changes_no_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lake = loads.seeded_lakehouse(spark, folder, "test-rerun")
    lines = loads.day_lines(spark, folder, "2026-10-01")
    daily.load_lines(spark, lake, lines)
    first = _contents(spark, lake)
    daily.load_lines(spark, lake, lines)
    assert _contents(spark, lake) == first


def test_tables_that_need_nothing_of_each_other_are_written_at_the_same_time(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    lake = loads.seeded_lakehouse(spark, folder, "test-together")
    both, append = threading.Barrier(2, timeout=60), TB.append

    def meet(df, lake, table):
        if table in (TB.REJECTS, TB.CITY_DIM):
            both.wait()  # fails unless the other table is being written too
        append(df, lake, table)

    monkeypatch.setattr(TB, "append", meet)
    daily.load_lines(spark, lake, loads.day_lines(spark, folder, "2026-10-01"))
    assert TB.count_rows(spark, lake, TB.FACT) > 0


def test_partial_run_is_repaired_by_rerun(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    clean = loads.seeded_lakehouse(spark, folder, "test-clean")
    lines = loads.day_lines(spark, folder, "2026-10-02")
    daily.load_lines(spark, clean, lines)

    broken = loads.seeded_lakehouse(spark, folder, "test-broken")
    TB.create_tables(spark, broken)
    # A first run that stopped after writing silver.
    batch = silver.silver_batch(lines)
    TB.append(keep_new(batch, TB.read(spark, broken, TB.SILVER), silver.READING_KEY), broken, TB.SILVER)
    daily.load_lines(spark, broken, lines)
    assert _contents(spark, broken) == _contents(spark, clean)


def test_backfill_equals_one_load_of_the_range(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    steps = loads.backfill_days(spark, folder, "2026-10-01", "2026-10-04").collect()
    last = {r.table_name: r.rows_after for r in steps if r.day == dt.date(2026, 10, 4)}
    lake = loads.seeded_lakehouse(spark, folder, "test-range")
    lines = C.bronze_lines(spark, folder).where(
        F.col("path").between("ingest_date=2026-10-01/", "ingest_date=2026-10-04/~")
    )
    report = daily.load_lines(spark, lake, lines.select("path", "line_no", "value"), count=True)
    assert last == report.after


def test_repairs_leave_one_row_per_key_and_are_stable(spark, data_dir):
    folder = f"{data_dir}/odd"
    lake = loads.seeded_lakehouse(spark, folder, "test-repair")
    for table, key in ((TB.CITY_DIM, "city_key"), (TB.DATE_DIM, "date_key")):
        before = TB.read(spark, lake, table)
        rows, keys = before.count(), before.select(key).distinct().count()
        removed = daily.repair_dimension(spark, lake, table, key)
        assert TB.read(spark, lake, table).count() == keys
        assert removed == rows - keys
        again = daily.repair_dimension(spark, lake, table, key)
        assert again == 0
