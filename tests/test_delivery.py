"""Deliveries appear whole or not at all, once each, whatever fails on the way."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from quarry.sources.delivery import DeliveryWriter, SentFile, deliver, open_target, read_deliveries
from quarry.sources.tables import new_folder
from tests.oracle import normalized_rows


@pytest.fixture
def rows(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "push_events.parquet")).repartition(4)


def files(target):
    _, root = open_target(target)
    return sorted(f for _, _, names in os.walk(root) for f in names)


def test_failed_task_leaves_nothing_and_a_repeat_adds_nothing(spark, rows):
    target = new_folder(spark, "delivery")

    def fail_in_one_task(batches):
        yield from batches
        if TaskContext.get().partitionId() == 2:
            raise RuntimeError("made up for the test")

    assert read_deliveries(spark, target) is None
    with pytest.raises(PySparkException):
        deliver(rows.mapInArrow(fail_in_one_task, rows.schema), target, "day 1/2")
    assert read_deliveries(spark, target) is None
    for made in (True, False):
        assert deliver(rows, target, "day 1/2") is made
        found = read_deliveries(spark, target)
        assert found.schema == rows.schema
        assert normalized_rows(found.collect()) == normalized_rows(rows.collect())
    assert deliver(rows.limit(5), target, "day 2")
    assert read_deliveries(spark, target).count() == rows.count() + 5


def test_files_of_a_task_that_ran_twice_are_not_read(spark):
    target = new_folder(spark, "delivery")
    schema = spark.range(1).schema
    writer = DeliveryWriter(target, "ids", schema)
    first, again = (writer.write(iter([pa.record_batch({"id": [1, 2, 3]})])) for _ in range(2))
    assert read_deliveries(spark, target) is None
    writer.commit([again, SentFile(None, 0), None])
    assert Counter(r.id for r in read_deliveries(spark, target).collect()) == {1: 1, 2: 1, 3: 1}
    writer.commit([first])  # a second run of the same delivery that ends later
    assert read_deliveries(spark, target).count() == 3 and len(files(target)) == 2


def test_empty_delivery(spark, rows):
    target = new_folder(spark, "delivery")
    assert deliver(rows.limit(0), target, "none")
    assert read_deliveries(spark, target).count() == 0 and read_deliveries(spark, target).schema == rows.schema
