"""File system utilities for local, HDFS and object store paths."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Files:
    """Wrapper around the session's Hadoop file systems for listings, renames and control files."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the absolute path, resolving a relative one against the working directory."""
        fs, hadoop_path = self._locate(path)
        return (
            path
            if hadoop_path.isAbsolute()
            else fs.makeQualified(hadoop_path).toString()
        )

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def first_match(self, folder: str, pattern: str) -> str | None:
        """Return the first glob match, or ``None``. The pattern and the result are relative to ``folder``."""
        fs, _ = self._locate(folder)
        matches = fs.globStatus(
            self._path(join(re.sub(r"[][{}*?\\]", r"\\\g<0>", folder), pattern))
        )
        return (
            "/".join(
                matches[0].getPath().toString().split("/")[-1 - pattern.count("/") :]
            )
            if matches
            else None
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target's parent must exist and the target itself must not."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, temp_path: str) -> None:
        """Recursively delete a temporary file or folder. Callers must only pass paths they generated themselves."""
        fs, hadoop_path = self._locate(temp_path)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode("utf-8")

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a UTF-8 file. The file must not exist yet."""
        self.create_bytes(path, text.encode("utf-8"))

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a file. The file must not exist yet."""
        temp_path = self._write_draft(path, content)
        try:
            self.move(temp_path, path)
        except OSError:
            self.remove(temp_path)
            raise

    def replace_text(self, path: str, text: str) -> None:
        """Atomically overwrite a UTF-8 file, so readers see either the old or the new content."""
        temp_path = self._write_draft(path, text.encode("utf-8"))
        fs, hadoop_path = self._locate(path)
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(self._path(temp_path), hadoop_path, options)

    def _write_draft(self, path: str, content: bytes) -> str:
        temp_path = join(posixpath.dirname(path), unique_name("_draft"))
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path
