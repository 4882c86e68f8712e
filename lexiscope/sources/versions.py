"""Numbered versions of a stored table, each published whole or not at all.

A version is a small JSON file that says which folders hold its rows.  It is
written under a temporary name and then renamed, which is a single step on the
file system.  Folders that a version names are never changed afterwards, so a
writer that stops at any point leaves all published versions as they were.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Versions:
    """The versions 1, 2, 3 ... of the table stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._jvm = spark._jvm
        self._new_array = spark.sparkContext._gateway.new_array
        self.folder = f"{root.rstrip('/')}/versions"
        path = self._hadoop.Path(self.folder)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = path.getFileSystem(conf)
        self._context = self._hadoop.FileContext.getFileContext(path.toUri(), conf)

    def _path(self, version: int):
        return self._hadoop.Path(f"{self.folder}/{version}.json")

    def latest(self) -> int:
        """The highest version; 0 if there is none yet."""
        folder = self._hadoop.Path(self.folder)
        if not self._files.exists(folder):
            return 0
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return max((int(n[:-5]) for n in names if n[:-5].isdecimal() and n.endswith(".json")), default=0)

    def facts(self, version: int) -> dict[str, Any]:
        """What was published as ``version``; an unknown one is an error."""
        if version < 1 or not self._files.exists(self._path(version)):
            raise ValueError(f"no version {version} in {self.folder}; the latest is {self.latest()}")
        stream = self._files.open(self._path(version))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, version: int, facts: dict[str, Any]) -> None:
        """Makes ``facts`` readable as ``version``; an error if another writer was first."""
        draft = self._hadoop.Path(f"{self.folder}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        try:
            stream.write(bytearray(json.dumps(facts).encode()))
        finally:
            stream.close()
        no_overwrite = self._new_array(self._hadoop.Options.Rename, 0)
        self._context.rename(draft, self._path(version), no_overwrite)

    def discard(self, path: str) -> None:
        """Removes a folder that the caller has just written and no version names."""
        self._files.delete(self._hadoop.Path(path), True)
