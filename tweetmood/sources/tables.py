"""Readers for the input tables.

Every reader declares its schema; nothing is inferred.  A table is
``<name>.parquet`` in the data set's folder or, where that is missing, the raw
input: headerless six-column CSV files for labeled tweets (``<name>.csv``),
plain text for stop words and coordinates (``<name>.txt``), and a folder
``tweet_lines`` holding the ``city/genre/movie-file`` tree.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tweetmood.store import hadoop_path_exists, run_id, work_dir

LABELED_SCHEMA = StructType(
    [
        StructField("polarity", IntegerType()),
        StructField("id", LongType()),
        StructField("date", StringType()),
        StructField("query", StringType()),
        StructField("user", StringType()),
        StructField("text", StringType()),
    ]
)

#: What the CSV reader is told to read nothing as: no text, so that an empty text stays one.
NO_VALUE = "\x00null\x00"

STOPWORDS_SCHEMA = StructType([StructField("word", StringType())])
GEO_LINES_SCHEMA = StructType([StructField("line_no", LongType()), StructField("line", StringType())])
TWEET_LINES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("modified", TimestampNTZType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_labeled_tweets(spark: SparkSession, path: str) -> DataFrame:
    """Labeled tweets under the declared six-column schema.

    ``.csv`` paths are read as headerless CSV; anything else as Parquet.  In
    CSV, quotes inside a value are doubled, a quoted value may hold line
    breaks, ``""`` is an empty text and nothing between two commas is null.
    Since only the quotes tell where such a record ends, a file is read by
    one task; large tables come as folders of many files.  Values that do not fit the
    schema become null and are set aside later by
    :func:`tweetmood.operators.labeled.with_reject_reason`.
    """
    if path.endswith(".csv"):
        return spark.read.schema(LABELED_SCHEMA).csv(
            path, header=False, escape='"', mode="PERMISSIVE", multiLine=True, lineSep="\n", nullValue=NO_VALUE, emptyValue=""
        )
    return spark.read.schema(LABELED_SCHEMA).parquet(path)


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the stop-word file, with no trimming or case folding."""
    if path.endswith(".parquet"):
        return spark.read.schema(STOPWORDS_SCHEMA).parquet(path)
    return spark.read.text(path).select(F.col("value").alias("word"))


def read_geo_lines(spark: SparkSession, path: str) -> DataFrame:
    """The geo file as ``(line_no, line)``; text files are numbered in file order."""
    if path.endswith(".parquet"):
        return spark.read.schema(GEO_LINES_SCHEMA).parquet(path)
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def read_tweet_lines(spark: SparkSession, path: str) -> DataFrame:
    """The corpus as one row per line: ``(path, line_no, line, modified)``."""
    return spark.read.schema(TWEET_LINES_SCHEMA).parquet(path)


def _hidden(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Hidden files below ``root``, relative to it, and hidden folders; Spark's readers pass over both."""
    files, folders = [], []
    for depth in range(3):
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root + "/*" * depth + "/[_.]*")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for found in fs.globStatus(pattern) or []:
            path = found.getPath().toUri().getPath()
            if found.isDirectory():
                folders.append(found.getPath().toString())
            else:
                files.append("/".join(path.split("/")[-depth - 1 :]))
    return files, folders


def hidden_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of each file, up to three levels below ``root``, whose name begins with ``_`` or ``.``."""
    return spark.createDataFrame([(path,) for path in _hidden(spark, root)[0]], "path string")


def read_corpus_folder(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all files below ``root`` as ``(path, line, modified)``, whatever their depth.

    Only ``\\n`` ends a line.  Paths are relative to ``root`` and as written,
    never percent-encoded.  Large files are read in splits, and nothing is
    copied.  Hidden files are left out (:func:`hidden_files` names them); files
    in hidden folders are read.
    """
    hroot = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    qualified = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hroot)
    above = len(qualified.toUri().getPath().rstrip("/")) + 1
    # File names come percent-encoded, but for "+", which decoding would make a blank.
    encoded = F.regexp_replace(F.col("_metadata.file_path"), r"^[^/]*:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    modified = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    return spark.read.option("recursiveFileLookup", True).text([root, *_hidden(spark, root)[1]], lineSep="\n").select(
        F.substring(decoded, above + 1, 1 << 30).alias("path"), F.col("value").alias("line"), modified.alias("modified"), F.col("_metadata.file_block_start").alias("split")
    )


def read_corpus_tree(spark: SparkSession, root: str) -> DataFrame:
    """The lines of :func:`read_corpus_folder` with their ``line_no``.

    The lines are first written to the work folder with an ascending number
    within each split; line numbers then need only the count of lines in a
    file's earlier splits, so no file has to pass through one task.  Jobs
    that need no numbers read the folder itself.
    """
    read = read_corpus_folder(spark, root).withColumn("at", F.monotonically_increasing_id())
    folder = f"{work_dir(spark)}/corpus_tree/{run_id()}"
    read.write.parquet(folder)
    lines = spark.read.schema(read.schema).parquet(folder)
    splits = lines.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["path", "split"]).select("path", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line", "modified")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer partitions than the cluster has cores.

    Cleaning and parsing tweets is CPU-bound per row, so a small input read
    as one or two splits would leave most cores idle.  Large inputs already
    have at least as many splits as cores and are returned unchanged, with
    no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Tables:
    """The input tables of one data set, by name, from its folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")
        self._read: dict[str, DataFrame] = {}

    def path(self, name: str, raw: str) -> str:
        """The Parquet table ``name`` or, where there is none, the raw input beside it."""
        table = table_path(self.dir, name)
        return table if hadoop_path_exists(self.spark, table) else f"{self.dir}/{raw}"

    def _labeled(self, name: str) -> DataFrame:
        """A labeled table; CSV files are parsed once and kept as Parquet in the work folder."""
        if name not in self._read:
            path = self.path(name, f"{name}.csv")
            table = read_labeled_tweets(self.spark, path)
            if path.endswith(".csv"):
                copy = f"{work_dir(self.spark)}/labeled/{run_id()}"
                table.write.parquet(copy)
                table = read_labeled_tweets(self.spark, copy)
            self._read[name] = table
        return spread(self._read[name])

    def train_tweets(self) -> DataFrame:
        return self._labeled("train_tweets")

    def test_tweets(self) -> DataFrame:
        return self._labeled("test_tweets")

    def stopwords(self) -> DataFrame:
        return read_stopwords(self.spark, self.path("stopwords", "stopwords.txt"))

    def geo_lines(self) -> DataFrame:
        return read_geo_lines(self.spark, self.path("geo_lines", "geo_lines.txt"))

    @cached_property
    def _tweet_lines(self) -> DataFrame:
        path = self.path("tweet_lines", "tweet_lines")
        return read_tweet_lines(self.spark, path) if path.endswith(".parquet") else read_corpus_tree(self.spark, path)

    def tweet_lines(self) -> DataFrame:
        return spread(self._tweet_lines)

    def unnumbered_lines(self) -> DataFrame:
        """The corpus for jobs that need no line numbers; a folder of files is then read without a copy.

        Hidden files of a folder are there as one row without a line.
        """
        path = self.path("tweet_lines", "tweet_lines")
        if path.endswith(".parquet"):
            return self.tweet_lines()
        hidden = hidden_files(self.spark, path)
        return read_corpus_folder(self.spark, path).drop("split").unionByName(hidden, allowMissingColumns=True)
