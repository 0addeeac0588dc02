"""Stream batch handlers: a batch replayed with the same id is counted once."""

from __future__ import annotations

from lineforge.operators.schema import pad_to_columns
from lineforge.plans import billing, words
from lineforge.sources import committed
from lineforge.sources.files import read_table
from lineforge.streaming import billing as billing_stream
from lineforge.streaming import words as word_stream
from tests.compare import canon

STAMPS = ("InvoiceProductionDate", "InvoiceScheduledDate")


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(canon(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def test_replayed_billing_batch_counts_once(spark, tables, scratch):
    folder = f"{tables}/sf0.001"
    files = read_table(spark, folder, "bill_files")
    lines = read_table(spark, folder, "bill_lines")
    handler = billing_stream._ingest_batch(lines, f"{scratch}/state")
    first, second = files.limit(5), files.subtract(files.limit(5))
    handler(first, 0)
    handler(first, 0)
    handler(second, 1)
    got = billing_stream.streamed_adjustments(spark, f"{scratch}/state")
    want = billing.billing_adjustments(lines)
    assert _rows(got, STAMPS) == _rows(want, STAMPS)
    assert _rows(billing_stream.streamed_rejects(spark, f"{scratch}/state")) == _rows(
        billing.adjustment_rejects(lines)
    )


def _land(spark, folder, name, rows):
    table = spark.createDataFrame(rows, word_stream.TEXT_DDL)
    table.coalesce(1).write.parquet(f"{folder}/{name}")


def test_word_count_resumes_within_a_document(spark, scratch):
    # Made-up documents; b arrives in three parts, some of its lines again and again.
    landed, state = f"{scratch}/lines", f"{scratch}/state"
    parts = [
        [("a", 1, "x y"), ("a", 1, "x y"), ("b", 1, "x"), ("b", 2, "z z")],
        [("b", 2, "z z"), ("b", 3, ""), ("b", 1, "x")],
        [("b", 3, ""), ("b", 4, "y"), ("c", 1, "x"), ("c", 1, "x")],
    ]
    held = []
    for i, rows in enumerate(parts):
        _land(spark, landed, f"part{i}", rows)
        word_stream.start_word_count_stream(spark, landed, state).awaitTermination()
        held.append(sorted(map(tuple, word_stream.open_lines(spark, state).collect())))
    assert held == [[("b", 1), ("b", 2)], [("b", 1), ("b", 2), ("b", 3)], [("c", 1)]]
    everything = spark.createDataFrame([r for rows in parts for r in rows], word_stream.TEXT_DDL)
    assert _rows(word_stream.current_counts(spark, state)) == _rows(words.word_count(everything))


def test_replayed_word_batch_counts_once(spark, scratch):
    # Made-up lines.
    count = word_stream._count_batch(f"{scratch}/state")
    first = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x y")], word_stream.TEXT_DDL)
    for batch, batch_id in ((first, 0), (first, 0), (first.limit(0), 1), (first, 1)):
        count(batch, batch_id)
    assert _rows(word_stream.current_counts(spark, f"{scratch}/state")) == [("x", 2), ("y", 1)]


def test_many_runs_are_read_from_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(committed, "FAN_IN", 3)
    log, other = f"{scratch}/log", f"{scratch}/other"
    tables = {log: "n bigint", other: "n bigint"}
    for run in range(14):
        attempt = committed.new_attempt()
        for table in tables:
            committed.write_attempt(spark.range(run, run + 1).toDF("n"), table, run, attempt)
        assert committed.commit(spark, log, run, attempt)
        assert not committed.commit(spark, log, run, committed.new_attempt())
        committed.compact(spark, log, tables)
    attempts = committed.committed_attempts(spark, log)
    assert [(a.run_id, a.level) for a in attempts] == [(8, 2), (11, 1), (12, 0), (13, 0)]
    for table in tables:
        rows = committed.read_attempts(spark, table, "n bigint", committed.committed_runs(spark, log))
        assert sorted(r.n for r in rows.collect()) == list(range(14))


def test_pad_to_columns_adds_typed_nulls(spark):
    df = spark.createDataFrame([("x", "y")], "RecordType string, AdjustementCategory string")
    padded = pad_to_columns(df, ["RecordType", "TariffName", "AdjustementCategory"])
    assert padded.columns == ["RecordType", "TariffName", "AdjustementCategory"]
    assert padded.first() == ("x", None, "y")
    assert dict(padded.dtypes)["TariffName"] == "string"
