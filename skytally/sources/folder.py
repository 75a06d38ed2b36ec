"""Directory listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

import os
import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On these file systems a rename fails if its target exists.
_ATOMIC_RENAME_SCHEMES = ("hdfs", "webhdfs", "abfs", "abfss")


class Folder:
    """A directory on a Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists, or the directory itself if no name is given."""
        return self._files.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._locate(name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not len(paths):
            return []
        # Fetch the listing as a single `{path,path,...}` string to avoid three Py4J calls per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        _, *entries = f",{listing[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and mark it as owned by this instance, so `discard` can delete it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_text_if_present(self, name: str) -> str | None:
        """Read a small text file, or return None if it is missing or was deleted concurrently."""
        try:
            return self.read_text(name)
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._locate(name), False)) as stream:
            stream.write(text.encode())

    def is_writable(self) -> bool:
        """Return whether a file can be created in this directory."""
        probe = self.new_name("_probe")
        try:
            self.write_text(probe, "")
        except Py4JJavaError:
            return False
        self.discard(probe)
        return True

    def has_exclusive_names(self) -> bool:
        """Return whether the file system guarantees that only one concurrent writer can publish a given name."""
        return self._files.getUri().getScheme() in ("file", *_ATOMIC_RENAME_SCHEMES)

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        tmp_name = self.new_name("_draft")
        self.write_text(tmp_name, text)
        published = (
            self._link(tmp_name, name)
            if self._files.getUri().getScheme() == "file"
            else self.move(tmp_name, name)
        )
        self.discard(tmp_name)
        if published:
            self._own.add(name)
        return published

    def move(self, name: str, target: str) -> bool:
        """Rename an entry. Return False if the target exists or another job has already moved the entry."""
        self._files.mkdirs(self._locate(target).getParent())
        try:
            moved = not self.exists(target) and self._files.rename(
                self._locate(name), self._locate(target)
            )
        except Py4JJavaError:
            if self.exists(name):
                raise
            return False
        if not moved and self.exists(name) and not self.exists(target):
            raise OSError(f"cannot move {self.child(name)} to {self.child(target)}")
        return moved

    def discard(self, name: str) -> bool:
        """Delete an entry only if this instance created it, and return whether it was deleted."""
        if name not in self._own:
            return False
        self._files.delete(self._locate(name), True)
        self._own = {
            entry for entry in self._own if not f"{entry}/".startswith(f"{name}/")
        }
        return True

    def _link(self, name: str, target: str) -> bool:
        """Hard-link a local file, or return False if the target exists. A local rename would overwrite it."""
        source, destination = (
            self._files.makeQualified(self._locate(entry)).toUri().getPath()
            for entry in (name, target)
        )
        os.makedirs(os.path.dirname(destination), exist_ok=True)
        try:
            os.link(source, destination)
        except FileExistsError:
            return False
        return True

    def _locate(self, name: str):
        return self._as_path(self.child(name))
