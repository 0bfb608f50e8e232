"""Jobs on raw inputs: CSV and text files and a folder tree of tweet files."""

import json
import os
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tweetmood.plans import corpus_reports, scoring, svm_jobs, training
from tweetmood.plans.common import Inputs
from tweetmood.sources import sinks
from tweetmood.sources.tables import Tables, read_corpus_tree, read_labeled_tweets
from tweetmood.store import work_dir

# Tweets made up for the test.
LINES = ['{"text": "good film", "datetime": "2026-03-01 10:00:00"}', "", "not json", '{"text": "bad film", "datetime": null}\r']
FILES = {
    "New York/Sci-Fi/Iron_Sky_near-1-2": LINES,
    "São+Paulo 100%/Action/Die_#Hard_near-1-2": LINES * 3,
    "shallow/file_near-1-2": LINES[:1],
    "New York/Sci-Fi/_hidden_near-1-2": LINES[:1],
    "_new/Drama/In_a hidden folder_near-1-2": LINES[:1],
}
HIDDEN = "New York/Sci-Fi/_hidden_near-1-2"


@pytest.fixture(scope="module")
def raw_dir(spark, small_dir, tmp_path_factory):
    """The smallest labeled tables as CSV, the word and geo files as text, and a small tree."""
    root = tmp_path_factory.mktemp("raw data")
    tables = Tables(spark, small_dir)
    for name in ("train_tweets", "test_tweets"):
        with open(root / f"{name}.csv", "w", newline="", encoding="utf-8") as out:
            for row in getattr(tables, name)().collect():
                out.write(",".join("" if v is None else '"' + str(v).replace('"', '""') + '"' for v in row) + "\n")
    (root / "stopwords.txt").write_text("the\na\n", encoding="utf-8")
    (root / "geo_lines.txt").write_text("new york=40.7,-74.0\ndefault=1,2\n", encoding="utf-8")
    for path, lines in FILES.items():
        file = root / "tweet_lines" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("".join(f"{line}\n" for line in lines).encode())
        os.utime(file, (1_775_000_000, 1_775_000_000))
    return str(root)


def test_tree_gives_each_line_its_number(spark, raw_dir):
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")  # several splits in each file
    try:
        rows = read_corpus_tree(spark, f"{raw_dir}/tweet_lines").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sorted((r.path, r.line_no, r.line) for r in rows) == sorted((p, i + 1, line) for p, lines in FILES.items() if p != HIDDEN for i, line in enumerate(lines))
    assert {str(r.modified) for r in rows} == {"2026-03-31 23:33:20"}


def test_raw_inputs_are_scored_like_tables(spark, raw_dir, tmp_path):
    tables = Tables(spark, raw_dir)
    for name in ("train_tweets", "test_tweets", "stopwords", "geo_lines", "tweet_lines"):
        getattr(tables, name)().write.parquet(str(tmp_path / f"{name}.parquet"))
    from_raw = sorted(map(str, scoring.score_corpus(spark, raw_dir).collect()))
    assert from_raw == sorted(map(str, scoring.score_corpus(spark, str(tmp_path)).collect()))
    assert len(from_raw) == 9


def test_csv_gives_every_value_back(spark, raw_dir, small_dir):
    raw, tables = Tables(spark, raw_dir), Tables(spark, small_dir)
    for name in ("test_tweets", "train_tweets"):
        want = Counter(map(tuple, getattr(tables, name)().collect()))
        assert Counter(map(tuple, getattr(raw, name)().collect())) == want
    assert any("\n" in (row[5] or "") for row in want)  # the case that needs quotes to find a record's end


def test_empty_and_missing_texts_are_told_apart(spark, tmp_path):
    # Made up for the test: line breaks, quotes, an empty text, no text, and Windows line ends.
    (tmp_path / "a.csv").write_bytes(b'"4","1","d","q","u","two\r\nlines, ""quoted"""\n"0","2","d","q","u",""\n"0","3","d","q","u",\n,"4","","q","u"," x "\r\n')
    got = read_labeled_tweets(spark, f"{tmp_path}/a.csv").collect()
    assert [tuple(r) for r in got] == [(4, 1, "d", "q", "u", 'two\r\nlines, "quoted"'), (0, 2, "d", "q", "u", ""), (0, 3, "d", "q", "u", None), (None, 4, "", "q", "u", " x ")]


def test_models_from_files_are_those_of_the_tables(spark, raw_dir, small_dir, tmp_path):
    (tmp_path / "models").mkdir()
    for _ in range(2):  # the second run overwrites the first one's models
        got = {r.kind: r for r in training.train_models(spark, raw_dir, f"{tmp_path}/models", max_iter=3).collect()}
    inputs = Inputs(spark, raw_dir)
    rejected = Inputs(spark, small_dir).tables.train_tweets().count() - inputs.valid_train().count()
    assert [got[kind].rejected for kind in ("svm", "nb")] == [rejected] * 2
    assert (got["svm"].n_train, got["nb"].n_train) == (inputs.binary_train().count(), inputs.valid_train().count())
    assert got["svm"].total == inputs.valid_test().where("polarity != 2").count() and got["nb"].total == inputs.valid_test().count()
    assert got["nb"].accuracy > 50 and got["svm"].accuracy == pytest.approx(100 * got["svm"].correct / got["svm"].total, abs=0.006)


def test_a_folder_is_scored_without_its_rejects(spark, raw_dir, tmp_path):
    docs = scoring.score_corpus_folder(spark, raw_dir, target=f"{tmp_path}/docs").collect()
    assert Counter(d.path for d in docs) == {"New York/Sci-Fi/Iron_Sky_near-1-2": 2, "São+Paulo 100%/Action/Die_#Hard_near-1-2": 6, "_new/Drama/In_a hidden folder_near-1-2": 1}
    assert {d.location for d in docs if d.cityname == "New York"} == {"40.7,-74.0"}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        scoring.score_corpus_folder(spark, raw_dir, target=f"{tmp_path}/docs")
    inputs = Inputs(spark, raw_dir)
    run = scoring.score_once(inputs, inputs.tables.unnumbered_lines(), scoring.with_svm_sentiment(inputs))
    rejected = Counter((r.path, r.level, r.reason) for r in run.rejected.collect())
    assert rejected[HIDDEN, "file", "hidden"] == rejected["shallow/file_near-1-2", "file", "depth"] == 1
    assert rejected["São+Paulo 100%/Action/Die_#Hard_near-1-2", "line", "not_json"] == 3
    assert run.counts == {"lines": run.documents.count() + sum(rejected.values()), "accepted": len(docs)}


def quarantined(spark, name):
    pattern = f"{work_dir(spark)}/quarantine/run=*/{name}"
    return spark.read.parquet(pattern)


def test_rejected_rows_are_set_aside(spark, raw_dir, odd_dir):
    rejected = corpus_reports.rejected_lines(spark, raw_dir)
    assert sorted({r.reason for r in rejected.collect()}) == ["blank", "not_json"]
    assert "/quarantine/" in rejected.inputFiles()[0]
    svm_jobs.train_svm_model(spark, odd_dir, max_iter=2)
    reasons = {r[0] for r in quarantined(spark, "train_tweets").select("reject_reason").distinct().collect()}
    assert reasons and reasons <= {"null_polarity", "bad_polarity", "null_text"}


def test_a_named_index_without_its_connector_fails(spark, raw_dir):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        scoring.score_corpus(spark, raw_dir, index="tweets")


class RecordingIndex(DataSource):
    """Stands in for a search index: keeps what each committed task sends, in files of the folder ``path``."""

    @classmethod
    def name(cls):
        return "recording_index"

    def writer(self, schema, overwrite):
        assert not overwrite, "documents are appended"
        return RecordingWriter(dict(self.options), schema.names)


class RecordingWriter(DataSourceWriter):
    def __init__(self, options, names):
        self.options, self.names = options, names

    def write(self, rows):
        import json
        import os
        import uuid

        from pyspark import TaskContext

        sent = [row.asDict() for row in rows]
        if TaskContext.get().partitionId() == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the connection is lost after the first try")
        name = os.path.join(self.options["path"], uuid.uuid4().hex)
        with open(name, "w") as out:
            json.dump(sent, out)
        return WriterCommitMessage()

    def commit(self, messages):
        import json
        import os

        with open(os.path.join(self.options["path"], "options"), "w") as out:
            json.dump([len(messages), self.options], out)


def test_an_index_gets_each_document_once_though_a_task_fails(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # the workers can't import this file
    spark.dataSource.register(RecordingIndex)
    rows = [(f"city {i}", "Drama", "Film", "pos", "1,2", None if i % 2 else "2026-03-01 10:00:00") for i in range(20)]
    docs = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in sinks.DOCUMENT_FIELDS)).repartition(3)
    sinks.write_search_index(docs, str(tmp_path), {"es.nodes": "one,two"}, source="recording_index")
    tasks, options = json.loads((tmp_path / "options").read_text())
    assert tasks == 3 and options["es.nodes"] == "one,two" and options["path"] == str(tmp_path)
    sent = [tuple(doc[name] for name in sinks.DOCUMENT_FIELDS) for file in tmp_path.iterdir() if file.name != "options" for doc in json.loads(file.read_text())]
    assert Counter(sent) == Counter(rows)
