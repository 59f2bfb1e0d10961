"""Small-file I/O and directory listings on any file system Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession

from kickstand.runtime import hadoop_path


class SharedFolder:
    """A directory on local disk, HDFS or an object store. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files, root_path = hadoop_path(spark, root)
        self.root = root_path.toString()

    def _path(self, path: str):
        return self._path_class(f"{self.root}/{path}")

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, folder: str = "") -> list[str]:
        """List a directory, excluding Spark's hidden files. Return an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def folders_below(self, folder: str, depth: int) -> list[str]:
        """List the directories ``depth`` levels below ``folder``. Depth 0 is ``folder`` itself."""
        if depth == 0:
            return [folder]
        children = (f"{folder}/{name}" for name in self.names_in(folder))
        return [
            path for child in children for path in self.folders_below(child, depth - 1)
        ]

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically publish text at a new path. Return False if the path was already taken.

        The text is stored inside a directory because a rename can overwrite a file but not a
        directory. If two jobs race for a path, the loser's directory ends up inside the winner's.
        """
        temp_name = f"draft-{uuid.uuid4().hex}"
        temp_path = f"{path.rpartition('/')[0]}/{temp_name}"
        stream = self._files.create(self._path(f"{temp_path}/content"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"cannot publish {self.root}/{path}")
        return not self.exists(f"{path}/{temp_name}")

    def published_text(self, path: str) -> str:
        stream = self._files.open(self._path(f"{path}/content"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory. Raise if the destination already exists."""
        if self.exists(dst) or not self._files.rename(self._path(src), self._path(dst)):
            raise FileExistsError(f"{self.root}/{dst}")
