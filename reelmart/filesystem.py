"""File operations on any file system accessible from the Spark session."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark.sql import SparkSession

MOVE_THREADS = 16


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class FileSystem:
    """Hadoop FileSystem wrapper for `location`. Only for paths and small metadata files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, excluding hidden ones as Spark does."""
        path = self._path(directory)
        statuses = self._fs.listStatus(path) if self._fs.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def data_files(self, directory: str) -> list[str]:
        """List relative paths of Parquet files in a directory and its partition directories."""
        root = self.qualified(directory)
        patterns = (
            f"{escape_pattern(root)}/{subdir}[^_.]*.parquet" for subdir in ("", "*=*/")
        )
        return sorted(
            path[len(root) + 1 :] for glob in patterns for path in self._matching(glob)
        )

    def parquet_files(self, directory: str) -> list[str]:
        """Recursively list relative `*.parquet` paths, excluding non-empty directories."""
        root, parquet_paths = self.qualified(directory), set()
        for depth in count(1):
            entries = self._matching(escape_pattern(root) + "/*" * depth)
            if not entries:
                return sorted(path[len(root) + 1 :] for path in parquet_paths)
            parquet_paths -= set(map(posixpath.dirname, entries))
            parquet_paths |= {path for path in entries if path.endswith(".parquet")}

    def hidden_paths(self, directory: str) -> Iterator[str]:
        """Recursively yield the hidden files and directories that Spark ignores."""
        root = escape_pattern(self.qualified(directory))
        for depth in count():
            pattern = root + "/*" * depth
            if not self._fs.globStatus(self._path(f"{pattern}/*")):
                return
            for path in self._matching(f"{pattern}/[_.]*"):
                if not re.fullmatch("_.*=.*", posixpath.basename(path)):
                    yield path

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def modified(self, path: str) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the file is missing."""
        if not self.exists(path):
            return None
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def _matching(self, pattern: str) -> list[str]:
        """Fetch glob matches in bulk, avoiding one JVM call per file on large tables."""
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def move_all(self, renames: Mapping[str, str], source: str, target: str) -> None:
        """Move files from `source` to `target`. `renames` maps old to new relative paths."""

        def move(name: str) -> None:
            self.move(f"{source}/{name}", f"{target}/{renames[name]}")

        # Run in parallel: each move blocks on I/O, and a large commit has thousands of them.
        with ThreadPoolExecutor(
            min(MOVE_THREADS, 1 + len(renames) // MOVE_THREADS)
        ) as pool:
            list(pool.map(move, sorted(renames)))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory; fail if the target exists."""
        path = self._path(target)
        if self._fs.exists(path):
            raise FileExistsError(target)
        if not self._fs.exists(path.getParent()):
            self._fs.mkdirs(path.getParent())
        if not self._fs.rename(self._path(source), path):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically; fail if it exists."""
        temp_path = f"{posixpath.dirname(path)}/{unique_name('.draft')}"
        self._write(self._fs, temp_path, content)
        self.move(temp_path, path)

    def put(self, path: str, content: bytes) -> None:
        """Create or overwrite a file atomically.

        Object store writes are already atomic. On file systems that expose partial writes,
        write a temporary file and rename it over the target.
        """
        scheme = self._fs.getUri().getScheme()
        temp_path = f"{posixpath.dirname(path)}/{unique_name('.draft')}"
        if scheme == "file":
            # Skip checksum files: a file and its checksum cannot be replaced atomically together.
            raw_fs = self._fs.getRawFileSystem()
            self._write(raw_fs, temp_path, content)
            if not raw_fs.rename(self._path(temp_path), self._path(path)):
                raise OSError(f"Could not replace {path}")
        elif scheme in ("hdfs", "viewfs"):
            self._write(self._fs, temp_path, content)
            hadoop = self._jvm.org.apache.hadoop.fs
            context = hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            rename_options = self._gateway.new_array(hadoop.Options.Rename, 1)
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            context.rename(self._path(temp_path), self._path(path), rename_options)
        else:
            self._write(self._fs, path, content)

    def _write(self, fs, path: str, content: bytes) -> None:
        stream = fs.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()


class ManagedDirectory(FileSystem):
    """A new, uniquely named directory. This library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{unique_name(prefix)}"

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def remove_part(self, child_path: str) -> None:
        """Delete a file or subdirectory inside this directory."""
        if not self.qualified(child_path).startswith(f"{self.qualified(self.path)}/"):
            raise ValueError(f"{child_path} does not lie in {self.path}")
        self._fs.delete(self._path(child_path), True)
