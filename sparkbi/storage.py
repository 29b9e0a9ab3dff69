"""File and directory operations on any Hadoop file system, using the Spark session's credentials."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path wrapper for small file operations that Spark's readers and writers don't cover."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = self._hadoop("Path")(path)
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(hadoop_path)
        # Include the scheme so that tasks can't mistake the URI for an executor-local path.
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def last_child(self, pattern: str) -> "Location | None":
        """Return the lexicographically last child matching a glob pattern, or None if nothing matches."""
        matches = self._store.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file atomically, using a temporary file and a rename."""
        temp_file = Location(
            self._spark, f"{self.uri.rpartition('/')[0]}/.{uuid4().hex}"
        )
        stream = self._store.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, destination: "Location") -> None:
        """Move this file to ``destination``, overwriting any existing file."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop("FileUtil").rename(
            self._store, self._path, destination._path, options
        )

    def _hadoop(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only type of location that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._store.delete(self._path, True)
