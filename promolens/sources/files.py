"""Helpers for small metadata files and directory listings on any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def first_line(spark: SparkSession, location: str) -> str | None:
    """Return the text before the first LF of a possibly compressed file, or None if the file is empty."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = hadoop.fs.Path(location)
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    try:
        reader = hadoop.util.LineReader(
            codec.createInputStream(stream) if codec else stream, b"\n"
        )
        line = hadoop.io.Text()
        return line.toString() if reader.readLine(line) else None
    finally:
        stream.close()


def parquet_columns(df: DataFrame) -> list[str] | None:
    """Return the columns in the first Parquet file's footer, or None if ``df`` has no files. Runs no Spark job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    apache = spark.sparkContext._jvm.org.apache
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    file = apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        apache.hadoop.fs.Path(unquote(files[0])), conf
    )
    with closing(apache.parquet.hadoop.ParquetFileReader.open(file)) as reader:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        ]


class Folder:
    """A directory on a local file system, HDFS or an object store. This class never deletes anything."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._to_path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Return the full path of the entry ``name``."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._files.exists(self._to_path(self.path(name)))

    def names_in(self, name: str) -> list[str]:
        """List the sorted entries of the subdirectory ``name``, excluding those that Spark treats as hidden."""
        if not self.has(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._to_path(self.path(name)))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the small file ``name`` as UTF-8 text."""
        stream = self._files.open(self._to_path(self.path(name)))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create the file ``name``, which must not already exist."""
        target_path = self._to_path(self.path(name))
        temp_path = self._to_path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))
