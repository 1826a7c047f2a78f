"""Streaming and incremental jobs: same result as the batch jobs, resumable, idempotent."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obligo.jobs import incremental, prepare
from obligo.plans import prepare as P
from obligo.session import checkpoint_dir, output_root
from obligo.sources.tables import SCHEMAS
from obligo.streaming import keyed_table, payments
from obligo.streaming.keyed_table import KeyedTable
from obligo.streaming.snapshots import customer_table, merge_load
from tests.compare import rows_of_spark


def _payment(src_seq, nit, obl, fecha, due, paid, pct=100.0, load_month=1):
    return (src_seq, nit, obl, fecha, due, paid, pct, "NO", "x", None, None, "IGUAL", "S", "A",
            dt.datetime(2023, load_month, 1, 12, 0, 0))


def _files(spark, folder, batches):
    """Land each batch of rows as one more file in the folder."""
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["payment_months"]).coalesce(1).write.mode(
            "append").parquet(folder)
    return folder


def _sorted(df, cols):
    return sorted(rows_of_spark(df.select(*cols)), key=repr)


def test_cadence_stream_matches_batch_and_resumes(spark, tmp_path):
    # Made-up payment rows: a monthly obligation, a late row that breaks a
    # reported cadence, an inactive month, a restatement and a repeated row.
    first = [_payment(1, 1, 10, 20230131, 5.0, 5.0), _payment(2, 1, 10, 20230228, 5.0, 5.0),
             _payment(3, 2, 20, 20230131, 5.0, 5.0), _payment(4, 2, 20, 20230331, 5.0, 5.0)]
    second = [_payment(5, 1, 10, 20230331, 5.0, 6.0, load_month=4),
              _payment(6, 2, 20, 20230228, 0.0, 0.0, load_month=4),
              _payment(7, 2, 20, 20230430, 5.0, None, load_month=4)]
    third = [_payment(8, 1, 10, 20230331, 5.0, 7.0, load_month=5),
             _payment(9, 2, 20, 20230115, 5.0, 5.0, load_month=5),
             _payment(10, 2, 20, 20230115, 5.0, 5.0, load_month=5)]
    src = str(tmp_path / "src")
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    _files(spark, src, [first, second])
    payments.cadence_stream(spark, src, target, ck)
    _files(spark, src, [third])
    got = payments.cadence_stream(spark, src, target, ck)
    every = spark.read.parquet(src)
    expected = P.obligation_cadence(P.active_payments(every))
    cols = ["nit_enmascarado", "num_oblig_enmascarado", "fechas", "n_fechas", "frecuencia_meses"]
    assert _sorted(got, cols) == _sorted(expected, cols)
    assert {r.nit_enmascarado: r.frecuencia_meses for r in got.collect()} == {1: "1", 2: "Variable"}


def test_latest_payment_stream_keeps_first_row_of_newest_cut_off(spark, tmp_path):
    # Made-up rows: a restatement loaded later must not replace the first
    # row of its cut-off, and a late older cut-off never wins.
    batches = [[_payment(1, 1, 10, 20230228, 5.0, 5.0), _payment(2, 1, 10, 20230131, 5.0, 5.0)],
               [_payment(3, 1, 10, 20230228, 5.0, 9.0, load_month=3),
                _payment(4, 1, 10, 20221231, 5.0, 5.0, load_month=3),
                _payment(5, 3, 30, 20230131, 0.0, 0.0, load_month=3)]]
    src = _files(spark, str(tmp_path / "src"), batches)
    got = payments.latest_payment_stream(spark, src, str(tmp_path / "t"), str(tmp_path / "ck"))
    rows = got.collect()
    assert [(r.nit_enmascarado, r.src_seq, r.pago_total) for r in rows] == [(1, 1, 5.0)]


def test_keyed_table_replay_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "k"), ["k"])
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(2, "c"), (3, None)], "k int, v string")
    for rows, version in ((first, 0), (second, 1), (second, 1), (first, 0)):
        table.upsert(rows, version)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "c"), (3, None)]


def test_full_copies_replace_many_small_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FULL_COPY_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path / "k"), ["k"])
    for n in range(7):
        table.upsert(spark.createDataFrame([(n % 3, n)], "k int, v int"), n)
        written = spark.read.parquet(f"{table.path}/v={n}")
        assert written.count() == 1
    assert len(table.pieces("full")) == 2
    assert sorted(table.read().collect()) == [(0, 6), (1, 4), (2, 5)]


def test_stream_stopped_between_write_and_commit_resumes(spark, tmp_path, monkeypatch):
    # Made-up payments; the stop is forced right after the second batch reached the table.
    batches = [[_payment(1, 1, 10, 20230131, 5.0, 5.0)], [_payment(2, 1, 10, 20230228, 5.0, 5.0)]]
    src = _files(spark, str(tmp_path / "src"), batches)
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    upsert = KeyedTable.upsert

    def stopped(self, updates, version):
        upsert(self, updates, version)
        if version == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "upsert", stopped)
    with pytest.raises(Exception, match="stopped"):
        payments.cadence_stream(spark, src, target, ck)
    monkeypatch.setattr(KeyedTable, "upsert", upsert)
    _files(spark, src, [[_payment(3, 1, 10, 20230331, 5.0, 5.0)]])
    row, = payments.cadence_stream(spark, src, target, ck).collect()
    assert row.fechas == [20230131, 20230228, 20230331] and row.frecuencia_meses == "1"


def test_sessions_with_equal_settings_share_outputs(spark):
    before, inner = output_root(spark), checkpoint_dir(spark)
    # Setting the folder again gives Spark's next session folder below it.
    spark.sparkContext.setCheckpointDir(inner.rpartition("/")[0])
    assert checkpoint_dir(spark) != inner and output_root(spark) == before


def test_snapshot_merge_equals_latest_snapshot_and_is_idempotent(spark, odd, tmp_path):
    got = incremental.customer_snapshot_merge(spark, odd, str(tmp_path / "cur"))
    expected = prepare.latest_customer_snapshot(spark, odd)
    assert _sorted(got, expected.columns) == _sorted(expected, expected.columns)
    table = customer_table(spark, str(tmp_path / "cur"))
    loads = spark.read.parquet(f"{odd}/customer_loads.parquet")
    oldest = loads.filter((F.col("year") == 2022) & (F.col("month") == 12))
    merge_load(table, oldest)
    assert _sorted(table.read(), expected.columns) == _sorted(expected, expected.columns)
