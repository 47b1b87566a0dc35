"""Readers for UTF-8 text files in a directory tree."""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.folders import FileSystem


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files under ``folder`` whose names match ``pattern`` into a ``line`` column.

    Lines end with LF or CRLF. Large files are split across tasks. Spark skips files and folders whose names start
    with an underscore or a dot, so a matching hidden file raises an error to prevent silent data loss.
    """
    for hidden_path in FileSystem(spark, folder).hidden_files(folder):
        if fnmatchcase(
            hidden_path.rpartition("/")[2], pattern
        ) and not hidden_path.endswith(("/_SUCCESS", ".crc")):
            raise ValueError(
                f"Spark would skip {hidden_path}; give it a name without a leading underscore or dot."
            )
    lines = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return lines.selectExpr(
        "if(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line"
    )


def split_file_lines(files: DataFrame, prefix: str, suffix: str = "") -> DataFrame:
    """Split ``content`` into one row per ``line`` for files whose ``path_name`` has the given prefix and suffix."""
    matching_files = files.filter(
        F.startswith("path_name", F.lit(prefix))
        & F.endswith("path_name", F.lit(suffix))
    )
    return matching_files.selectExpr(r"explode(split(content, r'\r?\n')) AS line")
