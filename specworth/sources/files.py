"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def draft(self, target: str) -> Iterator[str]:
        """Yield a new hidden staging path next to ``target`` and clean it up on exit."""
        staging_dir = self._path(
            self._path(target).getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(staging_dir)
        try:
            yield f"{staging_dir.toString()}/content"
        finally:
            self._system.delete(staging_dir, True)

    def publish(self, staging_path: str, target: str, replace: bool = False) -> None:
        """Publish staged output to ``target`` in a single rename. Only files can be replaced."""
        source = self._path(staging_path)
        destination = self._path(target)
        target_exists = self._system.exists(destination)
        if target_exists and not (
            replace and self._system.getFileStatus(destination).isFile()
        ):
            raise FileExistsError(target)
        if self._system.rename(source, destination):
            return
        if not target_exists:
            raise OSError(f"could not rename {staging_path} to {target}")
        # On HDFS, renaming over an existing file requires the FileContext API.
        hadoop_fs = self._gateway.jvm.org.apache.hadoop.fs
        overwrite = self._array(
            hadoop_fs.Options.Rename, [hadoop_fs.Options.Rename.OVERWRITE]
        )
        context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(source, destination, overwrite)

    def join_parts(self, staging_dir: str) -> str:
        """Concatenate part files in name order into a new file in ``staging_dir``; return its path.

        HDFS relinks the blocks. Other file systems copy the bytes through a small buffer.
        """
        paths = (
            self._path(f"{staging_dir}/{name}") for name in self.names(staging_dir)
        )
        parts = [
            part for part in paths if self._system.getFileStatus(part).getLen() > 0
        ]
        merged_path = self._path(f"{staging_dir}/joined")
        if parts and self._system.hasPathCapability(
            merged_path, "fs.capability.paths.concat"
        ):
            self._system.create(merged_path, False).close()
            self._system.concat(merged_path, self._array(self._path, parts))
        else:
            with closing(self._system.create(merged_path, False)) as output:
                for part in parts:
                    with closing(self._system.open(part)) as source:
                        source.transferTo(output)
        return merged_path.toString()

    def _array(self, element_type: JavaClass, items: list[JavaObject]) -> JavaObject:
        array = self._gateway.new_array(element_type, len(items))
        array[:] = items
        return array
