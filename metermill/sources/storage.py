"""Directory listings and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

# Readers rely on the _SUCCESS marker, so enable it even on clusters that disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class HadoopLocation:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopLocation:
        return HadoopLocation(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def suffix(self) -> str:
        """The file extension without the leading dot, such as ``csv``."""
        return PurePosixPath(self.path).suffix.removeprefix(".")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def completed(self) -> HadoopLocation:
        """Return this location, or raise ``FileNotFoundError`` if it is missing or partially written."""
        if not self.is_complete():
            raise FileNotFoundError(
                f"{self.path} is missing or unfinished; run its job first"
            )
        return self

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        file_system, path = self._resolve()
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when files under this path are added, removed or replaced."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        modified_time = file_system.getFileStatus(path).getModificationTime()
        return f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_time}"

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_temporary_folder(self, name: str) -> TemporaryFolder:
        """Create a subdirectory that is deleted when the application exits."""
        folder = TemporaryFolder(self.spark, (self / name).path)
        if folder.exists():
            raise FileExistsError(folder.path)
        file_system, path = folder._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return folder

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(HadoopLocation):
    """A temporary directory that this application owns and can safely delete."""

    def remove(self) -> None:
        """Recursively delete the directory immediately."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
