"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop file system, so they work with any location that Spark can read.
"""

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *segments: str) -> str:
    """Append path segments to `folder`, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob, or `[]` if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    glob_filter = _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(path, glob_filter)
    )


def input_file_count(df: DataFrame) -> int:
    """Count `df.inputFiles()` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources, before any filter or aggregation.

    File sources report their file size. Spark assumes a source of unknown size is very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute path, without scheme or host."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location with its scheme and host, independent of the working directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the `qualify_path` result as a percent-encoded URI, as non-Spark readers expect."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def create_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path) or not file_system.mkdirs(path):
        raise OSError(f"cannot create a new folder at {location}")
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
