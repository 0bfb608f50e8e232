"""Writers for scored documents: a search index, or newline-delimited JSON files.

A document has six string fields: cityname, genre, moviename, sentiment,
location and time.  It carries no id, so appending the same documents twice
indexes them twice; pass ``es.mapping.id`` through ``options`` to key them.
The search-index writer needs the Elasticsearch Spark connector on the
classpath; the bulk-file writer needs nothing and produces files that a bulk
loader can index offline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DOCUMENT_FIELDS = ("cityname", "genre", "moviename", "sentiment", "location", "time")
SEARCH_INDEX_FORMAT = "org.elasticsearch.spark.sql"


def write_search_index(
    documents: DataFrame, resource: str, options: dict[str, str] | None = None, source: str = SEARCH_INDEX_FORMAT
) -> None:
    """Append documents to an index (``index`` or the older ``index/type`` form).

    ``source`` is the data source that writes to the index, normally the
    Elasticsearch connector.
    """
    (
        documents.write.format(source)
        .options(**(options or {}))
        .mode("append")
        .save(resource)
    )


def bulk_lines(documents: DataFrame) -> DataFrame:
    """One JSON object per document, null times written as JSON null."""
    return documents.select(
        F.to_json(F.struct(*documents.columns), {"ignoreNullFields": "false"}).alias("value")
    )


def write_bulk_files(documents: DataFrame, folder: str) -> None:
    """Write newline-delimited JSON, UTF-8, one object per document, to a new folder."""
    bulk_lines(documents).write.mode("errorifexists").text(folder)


def read_bulk_files(spark: SparkSession, folder: str, fields: Sequence[str] = DOCUMENT_FIELDS) -> DataFrame:
    return spark.read.schema(StructType([StructField(name, StringType()) for name in fields])).json(folder)
