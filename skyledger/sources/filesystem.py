"""File and directory operations on any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessible from every executor."""

    spark: SparkSession
    uri: str

    def __post_init__(self) -> None:
        if not self.uri:
            raise ValueError("a path is required")

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def fresh_child(self, prefix: str) -> "SharedPath":
        """Return a unique child path without creating it."""
        return self / f"{prefix}{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether the path is an empty directory or does not exist."""
        return not (self.exists() and self._fs.listStatusIterator(self._path).hasNext())

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def publish_as(self, target: "SharedPath") -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.uri}; is another writer running?"
            )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = SharedPath(self.spark, self.uri.rpartition("/")[0]).fresh_child(
            "_staged-"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.publish_as(self)


class OwnedFolders:
    """Allocates unique directory paths and restricts cleanup to the paths it allocated."""

    def __init__(self) -> None:
        self._made: dict[str, SharedPath] = {}

    def new(self, parent: SharedPath, prefix: str) -> SharedPath:
        folder = parent.fresh_child(prefix)
        self._made[folder.uri] = folder
        return folder

    def release_child(self, folder: SharedPath, name: str) -> bool:
        """Delete a child of ``folder`` if this instance owns it. Return whether it was deleted."""
        return folder.uri in self._made and folder._fs.delete(
            (folder / name)._path, True
        )

    def release(self, keep: frozenset[str] = frozenset()) -> None:
        """Delete all allocated directories except those whose URI is in ``keep``."""
        for uri in self._made.keys() - keep:
            folder = self._made.pop(uri)
            folder._fs.delete(folder._path, True)
