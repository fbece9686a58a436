"""Small-file access on whatever file system Spark is configured for (HDFS, S3, local, ...)."""

import hashlib
import json
import re
from collections.abc import Container, Mapping, Sequence
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Maps each path to its [size, modification time].
FileStats = dict[str, list[int]]


def path_of_uri(uri: str) -> str:
    """Convert a file URI reported by a scan to the path format that `Folder` uses."""
    return unquote(uri).replace(":///", ":/", 1)


def as_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def root_of(path: str) -> str:
    """Return the file system root of a fully qualified path."""
    return re.match("[^/]*(//[^/]*)?/", path)[0]


def build_glob_pattern(paths: Sequence[str]) -> str:
    """Build one glob pattern matching exactly these paths, which must share a file system."""
    (root,) = set(map(root_of, paths))
    alternatives = ",".join(as_pattern(path.removeprefix(root)) for path in paths)
    return root + (f"{{{alternatives}}}" if len(paths) > 1 else alternatives)


def parent_of(path: str) -> str:
    return path.rpartition("/")[0]


def find_containing_path(file_path: str, listed_paths: Container[str]) -> str:
    """Return the file itself if it is in `listed_paths`, otherwise its nearest listed ancestor."""
    path = file_path
    while path not in listed_paths:
        if not (path := parent_of(path)):
            raise ValueError(f"{file_path} is in none of the listed paths")
    return path


def get_tracking_path(file_path: str, listed_paths: Container[str]) -> str:
    """Return the path a file is tracked by: its own, or its listed folder if it is in a subfolder.

    Subfolder names encode partition values, so a folder with subfolders is tracked as a whole.
    """
    containing_path = find_containing_path(file_path, listed_paths)
    return file_path if containing_path == parent_of(file_path) else containing_path


def list_files(
    spark: SparkSession, path_groups: Mapping[str, Sequence[str]]
) -> dict[str, FileStats]:
    """List each group's data files on the cluster, aggregating stats by `get_tracking_path`."""
    group_by_path = {
        path: name for name, paths in path_groups.items() for path in paths
    }
    stats_by_group = {name: {} for name in path_groups}
    if not group_by_path:
        return stats_by_group
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(list(map(as_pattern, group_by_path)))
    stats_df = files_df.selectExpr("path", "length", "unix_millis(modificationTime)")
    for file_path, size, mtime in stats_df.coalesce(
        spark.sparkContext.defaultParallelism
    ).collect():
        group_stats = stats_by_group[
            group_by_path[find_containing_path(file_path, group_by_path)]
        ]
        stats = group_stats.setdefault(
            get_tracking_path(file_path, group_by_path), [0, mtime]
        )
        stats[:] = stats[0] + size, max(stats[1], mtime)
    return stats_by_group


def fingerprint(file_stats: FileStats) -> str:
    """Return a digest that changes when any file is added, removed or modified."""
    return hashlib.sha256(json.dumps(file_stats, sort_keys=True).encode()).hexdigest()


class Folder:
    """A folder that may not exist yet. Its methods never overwrite or delete a file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.resolve(name))

    def resolve(self, name: str) -> str:
        """Return the full path of `name`, which may be relative to this folder or absolute."""
        return name if ":/" in name else self._new_path(self._root, name).toString()

    def relative(self, path: str) -> str:
        """Make a path inside this folder relative, so it survives a move. The inverse of `resolve`."""
        return path.removeprefix(f"{self.path}/")

    def create(self) -> "Folder":
        self._files.mkdirs(self._root)
        return self

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total number of bytes stored at or below the path."""
        return self._files.getContentSummary(self._root).getLength()

    def read_json(self, name: str) -> Any:
        """Return the parsed content of a JSON file, or None if the file does not exist."""
        path = self._new_path(self._root, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content, indent=2).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it into place."""
        target_path = self._new_path(self._root, name)
        temp_path = self._new_path(self._root, f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def claim(self, name: str, run_record: Any) -> None:
        """Reserve an empty folder for the run that `run_record` describes, or resume that run.

        Any other content is an error, so a job never resumes from another job's partial output.
        """
        existing_record = self.read_json(name)
        if existing_record is None and all(
            entry.startswith(name) for entry in self.names()
        ):
            self.write_json(name, run_record)
        elif existing_record != run_record:
            raise FileExistsError(
                f"{self.path} holds other files, or the output of another job or input; "
                "choose a new output folder"
            )
