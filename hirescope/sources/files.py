"""Directory listing and JSON metadata file utilities for any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API using the session's credentials. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession):
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def folders(self, path: str) -> list[str]:
        """Return the sorted names of the non-hidden directories directly under ``path``."""
        fs, hadoop_path = self._resolve(path)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, path: str, content: Any) -> None:
        """Atomically write ``content`` to ``path`` as JSON. Fails if the file already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, destination: str) -> None:
        fs, destination_path = self._resolve(destination)
        if fs.exists(destination_path):
            raise FileExistsError(destination)
        if not fs.rename(self._path(source), destination_path):
            raise OSError(f"could not move {source} to {destination}")

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
