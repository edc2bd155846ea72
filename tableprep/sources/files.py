"""Read and write small metadata files on any Spark-accessible storage via the Hadoop FileSystem API."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def last_match(self) -> "Location | None":
        """Treat the path as a glob pattern and return the last match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._path)
        return (
            Location(self._spark, matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def read_json(self) -> Any:
        """Read and parse the JSON file at this path."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._text)
