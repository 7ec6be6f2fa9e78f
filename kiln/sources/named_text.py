"""A sink that writes each row's text as a file of its own, named by the row's key."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# The writer runs in Python workers; ship this module's code with it so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FilesWritten(WriterCommitMessage):
    """How many files a task wrote."""

    count: int


class NamedTextWriter(DataSourceArrowWriter):
    """Writes ``<path>/<key>.txt`` for each (key, text) row, with the text's bytes and nothing else.

    A task that runs again writes the same files with the same content. ``_SUCCESS`` is written
    once all tasks are done.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    def _folder(self) -> tuple:
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.path) if ":" in self.path else (fs.LocalFileSystem(), self.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FilesWritten:
        """Write the files of one partition."""
        store, folder = self._folder()
        store.create_dir(folder, recursive=True)
        count = 0
        for batch in iterator:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
                with store.open_output_stream(f"{folder}/{key}.txt") as file:
                    file.write(text)
                count += 1
        return FilesWritten(count)

    def commit(self, messages: list[FilesWritten | None]) -> None:
        """Mark the folder as complete."""
        store, folder = self._folder()
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/_SUCCESS"):
            pass


class NamedTextSource(DataSource):
    """``df.write.format("named_text")`` for a DataFrame of a key and a text column."""

    @classmethod
    def name(cls) -> str:
        """The format's name."""
        return "named_text"

    def writer(self, schema: StructType, overwrite: bool) -> NamedTextWriter:
        """A writer into the folder given to ``save``."""
        if overwrite:
            raise ValueError("named_text only adds files; write to a new folder instead of overwriting one")
        return NamedTextWriter(self.options["path"])
