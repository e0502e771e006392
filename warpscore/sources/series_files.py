"""Hourly datasets as published text files: a Spark data source for reading and writing them.

A line is ``yyyy-MM-dd HH<TAB>v1, v2, ...``.  Tables have the columns
``dataset``, ``hour`` and ``numbers``, the values as printed, so writing what
was read gives the same lines::

    series_files.register(spark)
    spark.read.format("series_files").load(folder)

``publish`` writes a table, and ``values`` gives numbers by position.

Each task writes files of its own, one for each dataset it meets, and only the
commit makes them count: it adds one small listing that names them in hour
order.  A dataset is read from the latest listing that names it, so publishing
it again replaces its lines at once, and a failed job changes nothing.  Files
that no longer count stay until the owner of the folder removes them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from io import TextIOWrapper
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from warpscore.functions.parse import finite_number

SCHEMA = "dataset string, hour timestamp_ntz, numbers array<string>"
_ARROW = pa.schema([("dataset", pa.string()), ("hour", pa.timestamp("us")), ("numbers", pa.list_(pa.string()))])
_LISTINGS = "_published"
_BATCH_LINES = 20_000


@dataclass
class SeriesFile(InputPartition, WriterCommitMessage):
    """One text file, with the first and last hour in it."""

    dataset: str
    name: str
    first: str
    last: str


@dataclass
class TaskFiles(WriterCommitMessage):
    files: list[SeriesFile]


class SeriesReader(DataSourceReader):
    def __init__(self, path: str, datasets: set[str]):
        self.path, self.datasets = path, datasets

    def partitions(self) -> list[InputPartition]:
        system, root = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(f"{root}/{_LISTINGS}", allow_not_found=True))
        current: dict[str, list] = {}
        for info in sorted(found, key=lambda info: info.base_name):
            if info.extension == "json":
                with system.open_input_stream(info.path) as file:
                    current.update(json.loads(file.read()))
        return [SeriesFile(name, *file) for name, files in current.items() if not self.datasets or name in self.datasets for file in files]

    def read(self, partition: SeriesFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        system, root = fs.FileSystem.from_uri(self.path)
        with TextIOWrapper(system.open_input_stream(f"{root}/{partition.name}"), "utf-8", newline="\n") as file:
            while lines := [line.rstrip("\n") for line in islice(file, _BATCH_LINES)]:
                keys, _, numbers = zip(*(line.partition("\t") for line in lines))
                hours = np.array([key.replace(" ", "T") for key in keys], "datetime64[h]").astype("datetime64[us]")
                columns = [[partition.dataset] * len(lines), hours, [text.split(", ") if text else [] for text in numbers]]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


class SeriesWriter(DataSourceArrowWriter):
    def __init__(self, path: str, datasets: set[str]):
        self.path, self.datasets, self.run = path, datasets, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFiles:
        """Write rows that come by dataset and hour, one file for each dataset."""
        system, root = fs.FileSystem.from_uri(self.path)
        files: list[SeriesFile] = []
        out = None
        try:
            for batch in iterator:
                hours = np.datetime_as_string(batch["hour"].to_numpy(zero_copy_only=False).astype("datetime64[h]"))
                for dataset, hour, numbers in zip(batch["dataset"].to_pylist(), hours, batch["numbers"].to_pylist()):
                    if dataset is None or hour == "NaT":
                        raise ValueError("every row needs a dataset and an hour")
                    if not files or files[-1].dataset != dataset:
                        if out:
                            out.close()
                        folder = quote(dataset, safe="")
                        system.create_dir(f"{root}/{folder}", recursive=True)
                        files.append(SeriesFile(dataset, f"{folder}/{self.run}-{uuid.uuid4().hex}.txt", str(hour), ""))
                        out = system.open_output_stream(f"{root}/{files[-1].name}")
                    elif hour <= files[-1].last:
                        raise ValueError(f"{dataset}: {hour} comes after {files[-1].last}")
                    files[-1].last = str(hour)
                    out.write(f"{hour.replace('T', ' ')}\t{', '.join(n or '' for n in numbers or [])}\n".encode())
            if out:
                out.close()
        except BaseException:
            self.abort([TaskFiles(files)])
            raise
        return TaskFiles(files)

    def commit(self, messages: list[TaskFiles | None]) -> None:
        listing: dict[str, list[SeriesFile]] = {name: [] for name in self.datasets}
        for file in sorted((f for m in messages if m for f in m.files), key=lambda f: f.first):
            own = listing.setdefault(file.dataset, [])
            if own and own[-1].last >= file.first:
                raise ValueError(f"{file.dataset}: two tasks wrote lines around {file.first}")
            own.append(file)
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{root}/{_LISTINGS}", recursive=True)
        target = f"{root}/{_LISTINGS}/{time.time_ns():020d}-{self.run}"
        with system.open_output_stream(f"{target}.part") as out:
            out.write(json.dumps({name: [(f.name, f.first, f.last) for f in files] for name, files in listing.items()}).encode())
        system.move(f"{target}.part", f"{target}.json")

    def abort(self, messages: list[TaskFiles | None]) -> None:
        """Remove the files that this run wrote."""
        system, root = fs.FileSystem.from_uri(self.path)
        for file in (f for m in messages if m for f in m.files):
            if system.get_file_info(f"{root}/{file.name}").type == fs.FileType.File:
                system.delete_file(f"{root}/{file.name}")


class SeriesFiles(DataSource):
    """Options: ``path``, and ``datasets``, a JSON list of names.

    When reading, only these are read; when writing, those without rows are published as empty.
    """

    @classmethod
    def name(cls) -> str:
        return "series_files"

    def schema(self) -> str:
        return SCHEMA

    def _chosen(self) -> tuple[str, set[str]]:
        return self.options["path"], set(json.loads(self.options.get("datasets", "[]")))

    def reader(self, schema) -> SeriesReader:
        return SeriesReader(*self._chosen())

    def writer(self, schema, overwrite: bool) -> SeriesWriter:
        if not overwrite:
            raise ValueError("use mode overwrite: a dataset that is written replaces its earlier lines")
        return SeriesWriter(*self._chosen())


def register(spark: SparkSession) -> None:
    """Make the format known to the session."""
    spark.dataSource.register(SeriesFiles)


def publish(table: DataFrame, folder: str, datasets: list[str] | None = None) -> None:
    """Write ``dataset``, ``hour`` and ``numbers`` as text, each dataset ordered by hour; other datasets there stay."""
    register(table.sparkSession)
    rows = table.select("dataset", "hour", "numbers").repartitionByRange("dataset", "hour").sortWithinPartitions("dataset", "hour")
    rows.write.format("series_files").option("datasets", json.dumps(datasets or [])).mode("overwrite").save(folder)


def read_published(spark: SparkSession, folder: str, datasets: list[str] | None = None) -> DataFrame:
    """The published lines of all datasets in a folder, or of some."""
    register(spark)
    return spark.read.format("series_files").option("datasets", json.dumps(datasets or [])).load(folder)


def values(table: DataFrame) -> DataFrame:
    """One row per number: ``dataset``, ``hour``, ``position`` from 0, ``value``; texts that are no number are left out."""
    each = table.select("dataset", "hour", F.posexplode("numbers").alias("position", "text"))
    return each.select("dataset", "hour", "position", finite_number(F.col("text")).alias("value")).where("value is not null")
