"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A directory whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and host that non-Spark readers need."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._system.exists(self._path) and self._system.listStatus(
            self._path
        )
        if not entries:
            return []
        # Fetch all paths as one "{path,path}" string: thousands of Py4J calls would take seconds.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def touch(self, name: str) -> None:
        """Create an empty file in the directory, failing if the file already exists."""
        self._system.create(self._path.suffix(f"/{name}"), False).close()

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._system.delete(self._path, True)

    def usage(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under the path."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()
