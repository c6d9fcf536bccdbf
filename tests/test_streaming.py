"""Streaming jobs: the result after all input equals the batch job, across a restart."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows
from tidymart.operators.sessions import purchase_sessions
from tidymart.plans.cleaning import clean_web_events
from tidymart.sources.schemas import WEB_EVENTS
from tidymart.sources.tables import load_postal_lookup, load_table, table_path
from tidymart.operators.repair import parse_utc_timestamps
from tidymart.streaming.clean_events import start_clean_events
from tidymart.streaming.purchase_sessions import read_purchase_sessions, start_purchase_sessions


def _arrival_files(small_dir: str, parts: int = 6) -> list[pa.Table]:
    """The event table cut into arrival batches in a scrambled order, with some rows sent
    twice, so late rows and repeated rows both occur."""
    table = pq.read_table(os.path.join(small_dir, "web_events.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    chunks = [order[k::parts] for k in range(parts)]
    chunks[-1] = chunks[-1] + chunks[0][:50]
    return [table.take(pa.array(c)) for c in chunks]


def _drop(folder: str, tables: list[pa.Table], start: int) -> None:
    for i, t in enumerate(tables, start):
        path = os.path.join(folder, f"events-{i:03d}.parquet")
        pq.write_table(t, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def stream_dirs():
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    return base, src


def test_clean_events_stream_resumes_without_loss(spark, small_dir, stream_dirs):
    base, src = stream_dirs
    files = _arrival_files(small_dir)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    lookup_path = table_path(small_dir, "postal_lookup")
    _drop(src, files[:3], 0)
    start_clean_events(spark, src, lookup_path, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _drop(src, files[3:], 3)
    start_clean_events(spark, src, lookup_path, out, ckpt, max_files_per_trigger=2).awaitTermination()
    start_clean_events(spark, src, lookup_path, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    every = spark.read.schema(WEB_EVENTS).parquet(src)
    lookup = load_postal_lookup(spark, lookup_path, named=False)
    expected = clean_web_events(every, lookup)
    assert got.count() == sum(t.num_rows for t in files)
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_purchase_sessions_stream_matches_batch(spark, small_dir, stream_dirs):
    base, src = stream_dirs
    files = _arrival_files(small_dir)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _drop(src, files[:2], 0)
    start_purchase_sessions(spark, src, out, ckpt, max_files_per_trigger=1, compact_every=3).awaitTermination()
    first = read_purchase_sessions(spark, out).count()
    _drop(src, files[2:], 2)
    start_purchase_sessions(spark, src, out, ckpt, max_files_per_trigger=1, compact_every=3).awaitTermination()
    start_purchase_sessions(spark, src, out, ckpt, compact_every=3).awaitTermination()
    assert os.path.isdir(os.path.join(out, "snapshots"))
    got = read_purchase_sessions(spark, out)
    batch = purchase_sessions(parse_utc_timestamps(load_table(spark, small_dir, "web_events"), ["created_at"]))
    assert first <= batch.count()
    assert_same_rows(got.collect(), batch.collect())
