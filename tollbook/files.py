"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import re

from pyspark.sql import SparkSession

# Always write the _SUCCESS marker for `list_committed_folders`, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def list_committed_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of matching subfolders that contain a _SUCCESS marker."""
    return [
        path.split("/")[0]
        for path in list_matching_paths(spark, folder, f"{pattern}/_SUCCESS")
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, marker_path = _get_fs_and_path(spark, path)
    fs.createNewFile(marker_path)


def set_mtimes_in_write_order(spark: SparkSession, folder: str) -> None:
    """Set modification times on committed part files so that a stream reads them in write order."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    commit_time = fs.getFileStatus(marker_path).getModificationTime()

    def parse_task_and_file_ids(name: str) -> list[int]:
        return [
            int(number) for number in re.match(r"part-(\d+)-.*-c(\d+)\.", name).groups()
        ]

    names = sorted(
        list_matching_paths(spark, folder, "part-*"), key=parse_task_and_file_ids
    )
    for mtime, name in enumerate(names, commit_time):
        _, file_path = _get_fs_and_path(spark, f"{folder}/{name}")
        fs.setTimes(file_path, mtime, -1)
        if fs.getFileStatus(file_path).getModificationTime() != mtime:
            raise OSError(
                f"The store of {folder} cannot date files, so it cannot order batches."
            )


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and wrote in this run."""
    fs, folder_path = _get_fs_and_path(spark, folder)
    fs.delete(folder_path, True)
