"""Each query with reference SQL returns the same multiset of rows as DuckDB."""

import os

import duckdb
import pytest

from tweetmood.compare import differences
from tweetmood.plans import corpus_reports, geo_reports, labeled_reports, nb_jobs
from tweetmood.plans.reference_sql import reference_sql

TABLES = ("train_tweets", "test_tweets", "stopwords", "geo_lines", "tweet_lines")
MODULES = (labeled_reports, corpus_reports, geo_reports, nb_jobs)
SQL = reference_sql()


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def reference_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = [tuple(r) for r in query(name)(spark, path).collect()]
    expected = reference_rows(path, SQL[name])
    assert differences(got, expected) == []
