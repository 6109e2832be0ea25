"""A fake external warehouse, implemented as a password-protected Spark data source."""

import json
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType


def make_authenticated_source(password):
    """Return the ``guarded`` data source class, which stores each ``table`` under ``url``.

    The classes are defined locally so that they are pickled by value for Spark workers.
    """

    @dataclass
    class FileCommitMessage(WriterCommitMessage):
        files: list

    class Writer(DataSourceArrowWriter):
        def __init__(self, manifest_path, schema):
            self.entry, self.schema = manifest_path, schema

        def write(self, iterator):
            files = []
            for batch in iterator:
                files.append(f"{self.entry}-{uuid4().hex}")
                pq.write_table(pa.table(batch), files[-1])
            return FileCommitMessage(files)

        def commit(self, messages):
            files = [file for message in messages for file in message.files]
            self.entry.write_text(
                json.dumps({"schema": self.schema.jsonValue(), "files": files})
            )

    class Reader(DataSourceReader):
        def __init__(self, files):
            self.files = files

        def read(self, partition):
            for file in self.files:
                yield from pq.ParquetFile(file).iter_batches()

    class AuthenticatedDataSource(DataSource):
        @classmethod
        def name(cls):
            return "guarded"

        def schema(self):
            return StructType.fromJson(json.loads(self.entry().read_text())["schema"])

        def reader(self, schema):
            return Reader(json.loads(self.entry().read_text())["files"])

        def writer(self, schema, overwrite):
            assert overwrite
            return Writer(self.entry(), schema)

        def entry(self):
            if self.options.get("password") != password:
                raise PermissionError("Access denied")
            return Path(self.options["url"], self.options["table"])

    return AuthenticatedDataSource
