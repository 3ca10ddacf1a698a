"""Deliveries to a folder outside the catalog that appear as a whole or not at all.

Tasks write their rows to files of their own under ``data/``.  When all have
succeeded, a list of those files is moved into ``deliveries/`` in one step, and
readers only ever open files that are listed there.  So a failed delivery, a
task that ran twice or a lost executor leaves nothing that a reader could find.
Each delivery has a name, and one that is already listed is not made again.

The target may be any storage that Arrow's file systems reach (local or mounted
folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


def open_target(target: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``target`` and its path there."""
    if target.startswith("file:"):
        target = "/" + target.removeprefix("file:").lstrip("/")
    storage, path = fs.FileSystem.from_uri(target)
    return storage, path.rstrip("/")


def listing(path: str, name: str) -> str:
    return f"{path}/deliveries/{quote(name, safe='')}.json"


@dataclass
class SentFile(WriterCommitMessage):
    path: str | None
    rows: int


class DeliveryWriter(DataSourceArrowWriter):
    def __init__(self, target: str, name: str, schema: StructType):
        self.target, self.name, self.schema = target, name, schema.json()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> SentFile:
        storage, root = open_target(self.target)
        path, rows, out = f"{root}/data/{uuid.uuid4().hex}.parquet", 0, None
        try:
            for batch in iterator:
                if out is None:
                    storage.create_dir(f"{root}/data", recursive=True)
                    stream = storage.open_output_stream(path)
                    out = pq.ParquetWriter(stream, batch.schema)
                out.write_batch(batch)
                rows += batch.num_rows
            if out:
                out.close()
                stream.close()
        except BaseException:
            if out:
                stream.close()
                storage.delete_file(path)
            raise
        return SentFile(path if out else None, rows)

    def commit(self, messages: list[SentFile | None]) -> None:
        storage, root = open_target(self.target)
        sent = [m for m in messages if m and m.path]
        if storage.get_file_info(listing(root, self.name)).type != fs.FileType.NotFound:
            return self.abort(messages)  # another run has made this delivery meanwhile
        content = {"schema": self.schema, "rows": sum(m.rows for m in sent), "files": [m.path for m in sent]}
        draft = f"{root}/data/{uuid.uuid4().hex}.json"
        for folder in ("data", "deliveries"):
            storage.create_dir(f"{root}/{folder}", recursive=True)
        with storage.open_output_stream(draft) as out:
            out.write(json.dumps(content).encode())
        storage.move(draft, listing(root, self.name))

    def abort(self, messages: list[SentFile | None]) -> None:
        storage, _ = open_target(self.target)
        for m in messages:
            if m and m.path:
                storage.delete_file(m.path)


class DeliverySource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "delivery"

    def writer(self, schema: StructType, overwrite: bool) -> DeliveryWriter:
        return DeliveryWriter(self.options["path"], self.options["delivery"], schema)


def deliver(df: DataFrame, target: str, name: str) -> bool:
    """Make the delivery ``name`` of all rows of ``df``; false if the target already has it."""
    storage, root = open_target(target)
    if storage.get_file_info(listing(root, name)).type != fs.FileType.NotFound:
        return False
    df.sparkSession.dataSource.register(DeliverySource)
    df.write.format("delivery").mode("append").option("delivery", name).save(target)
    return True


def read_deliveries(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of all complete deliveries, or None while there is none."""
    storage, root = open_target(target)
    found = storage.get_file_info(fs.FileSelector(f"{root}/deliveries", allow_not_found=True))
    lists = [json.loads(storage.open_input_stream(f.path).read()) for f in found]
    if not lists:
        return None
    schema = StructType.fromJson(json.loads(lists[0]["schema"]))
    base = target.rstrip("/")
    files = [base + f.removeprefix(root) for one in lists for f in one["files"]]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
