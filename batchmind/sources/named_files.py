"""A Spark sink that writes one file per row, all of them or none.

``write_named_files(df, folder)`` writes each row's ``content`` as a file called
``name``. Tasks write into a hidden folder of the job and report what they wrote;
once all have succeeded, the files are moved into place, each in one step and over
an older file of that name. What failed, repeated or speculative tasks have
written is never moved, and the hidden folder is removed whether the job succeeds
or fails. So readers never see part of a file, and an aborted job leaves none.

``folder`` may be any that PyArrow can write: a path or URI of a mounted folder,
HDFS or an object store.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from batchmind.session import ship_package

FORMAT = "named_files"
#: Files moved at the same time; on object stores a move is a request of its own.
MOVES = 16
#: How often the hidden folder is removed anew when tasks write into it meanwhile.
CLEANINGS = 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the folder's path there."""
    local = folder.removeprefix("file:")
    if local != folder or "://" not in folder:
        return fs.LocalFileSystem(), posixpath.normpath("/" + local.lstrip("/") if local != folder else local)
    return fs.FileSystem.from_uri(folder)


@dataclass
class Written(WriterCommitMessage):
    """The folder of one task attempt and the names of the files in it."""

    folder: str
    names: list[str]


class NamedFilesWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder
        self.staging = f"_staging-{uuid.uuid4().hex}"
        store, root = open_folder(folder)
        store.create_dir(posixpath.join(root, self.staging))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = open_folder(self.folder)
        attempt = posixpath.join(root, self.staging, uuid.uuid4().hex)
        names = []
        for batch in iterator:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
                if not name or "/" in name or name.startswith((".", "_")):
                    raise ValueError(f"not a file name: {name!r}")
                if not names:
                    # Fails once the job is over, so that a task that is still being stopped leaves nothing.
                    store.create_dir(attempt, recursive=False)
                with store.open_output_stream(posixpath.join(attempt, name)) as out:
                    out.write(content.as_buffer() or b"")
                names.append(name)
        return Written(attempt, names)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = open_folder(self.folder)
        store.create_dir(root)
        moves = ((posixpath.join(m.folder, name), posixpath.join(root, name)) for m in messages if m for name in m.names)
        with ThreadPoolExecutor(MOVES) as pool:
            for _ in pool.map(lambda move: store.move(*move), moves):
                pass
        self._clean(store, root)

    def abort(self, messages: list[Written | None]) -> None:
        self._clean(*open_folder(self.folder))

    def _clean(self, store: fs.FileSystem, root: str) -> None:
        staging = posixpath.join(root, self.staging)
        for left in reversed(range(CLEANINGS)):
            if store.get_file_info(staging).type != fs.FileType.Directory:
                break
            try:
                store.delete_dir(staging)
            except OSError:  # a task that is still being stopped has just written there
                if not left:
                    raise


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> NamedFilesWriter:
        if overwrite or [f.simpleString() for f in schema] != ["name:string", "content:binary"]:
            raise ValueError("files are appended from the columns name (string) and content (binary)")
        return NamedFilesWriter(self.options["path"])


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write ``content`` of each row to a file ``name`` in ``folder``; names are distinct."""
    ship_package(files.sparkSession)
    files.sparkSession.dataSource.register(NamedFiles)
    files.select("name", "content").write.format(FORMAT).mode("append").save(folder)
