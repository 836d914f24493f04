"""Streams that run as one job."""

import os
import time

import pytest

from tickerlake.streaming.supervision import run_together


def _numbers(spark, sink, checkpoint, trigger):
    return (spark.readStream.format("rate").option("rowsPerSecond", 5).load().writeStream
            .foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(**trigger).start())


def test_a_failed_stream_stops_the_others_and_is_reported(spark, scratch_dir):
    def refuse(batch, batch_id):
        if batch_id == 1:
            raise ValueError("the made-up store is full")

    every_second = {"processingTime": "1 second"}
    healthy = _numbers(spark, lambda batch, _id: batch.count(),
                       os.path.join(scratch_dir, "healthy"), every_second)
    failing = _numbers(spark, refuse, os.path.join(scratch_dir, "failing"), every_second)
    bystander = _numbers(spark, lambda batch, _id: None,
                         os.path.join(scratch_dir, "bystander"), every_second)
    start = time.monotonic()
    try:
        with pytest.raises(Exception, match="the made-up store is full"):
            run_together(spark, healthy, failing, look_again=600)
        assert time.monotonic() - start < 60
        assert not healthy.isActive and healthy.exception() is None
        assert bystander.isActive
    finally:
        bystander.stop()


def test_streams_that_end_by_themselves_are_waited_for(spark, scratch_dir):
    seen = []
    queries = [_numbers(spark, lambda batch, _id, name=name: seen.append(name),
                        os.path.join(scratch_dir, name), {"once": True}) for name in ("a", "b")]
    run_together(spark, *queries, look_again=600)
    assert not any(query.isActive for query in queries)
    run_together(spark, *queries)  # already ended
    assert set(seen) == {"a", "b"}
