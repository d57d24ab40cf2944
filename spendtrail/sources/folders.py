"""Directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Lists a directory and writes small files to it. Writes are atomic, so the files can serve as commit markers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return (self / name).exists()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file, creating the directory if needed."""
        self._files.createNewFile((self / name)._path)

    def write_text(self, name: str, text: str) -> None:
        """Create a text file by writing and renaming a temporary file, so readers never see a partial write."""
        temp_file = self / f"{name}.draft"
        target_file = self / name
        with closing(self._files.create(temp_file._path, True)) as stream:
            stream.write(text.encode())
        if target_file.exists() or not self._files.rename(
            temp_file._path, target_file._path
        ):
            raise FileExistsError(
                f"{target_file.path} could not be committed. Is a second writer running?"
            )

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class Revisions:
    """A small versioned text value, stored as one numbered file per revision."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def newest(self) -> tuple[int, str | None]:
        """Return the number and text of the latest revision, or ``(-1, None)`` if there is none."""
        revision = max(
            (int(entry) for entry in self._folder.names() if entry.isdigit()),
            default=-1,
        )
        return revision, (
            self._folder.read_text(str(revision)) if revision >= 0 else None
        )

    def revise(self, text: str) -> None:
        """Write ``text`` as a new revision unless it matches the latest one."""
        revision, latest_text = self.newest()
        if text != latest_text:
            self._folder.write_text(str(revision + 1), text)
