"""Reports over the geo file and the coordinates given to each corpus city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.operators import geo
from tweetmood.operators.corpus import accepted_lines, corpus_files
from tweetmood.plans.common import Inputs


def city_geo_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup table: trimmed lower-case city key and its trimmed location."""
    return geo.city_geo_map(Inputs(spark, tables_dir).tables.geo_lines())


def geo_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo lines that do not define the final map, with the reason."""
    return geo.geo_lines_dropped(Inputs(spark, tables_dir).tables.geo_lines())


def geo_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City keys defined more than once, every value in file order and the winner."""
    return geo.geo_key_conflicts(Inputs(spark, tables_dir).tables.geo_lines())


def city_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable corpus city directory with its coordinates and accepted line count."""
    tables = Inputs(spark, tables_dir).tables
    lines = tables.tweet_lines()
    cities = (
        corpus_files(lines)
        .where(F.col("reject_reason").isNull())
        .select(F.col("city").alias("cityname"))
        .distinct()
    )
    counts = accepted_lines(lines).groupBy("cityname").agg(F.count(F.lit(1)).alias("n_lines"))
    with_counts = cities.join(counts, "cityname", "left").withColumn(
        "n_lines", F.coalesce("n_lines", F.lit(0)).cast("long")
    )
    located = geo.with_location(with_counts, "cityname", geo.city_geo_map(tables.geo_lines()), is_default="is_default")
    return located.select(
        "cityname", geo.city_key_of(F.col("cityname")).alias("city_key"), "location", "is_default", "n_lines"
    )
