"""What the text queries return, from the libraries or plain Python, over one small set of tables made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tweetmood.llm import bpe, decontaminate, licenses, quality, secrets, shingle_join, token_counts, token_files
from tweetmood.llm.ragged import text_bytes

PARTS = ["the", "The", " ", "  ", "\n", "\t", "Ärger", " ", "ing", "'s", "'S", "12", ".", ",", "..", "中", "\U0001f600", "́", "İ", "İ.", "Σ.", "ΑΣ", "ſ", "\r", "<s>",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "\x1c", "_", "Thing.", "Thing,", "a1.", " a", "-", "\x00", "ﬁ", "­", "​"]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_words_get_the_ids_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        words = token_files.WordTokenizer(file.read())
    tokenizer, r = library("word_bpe_49k.json"), random.Random(8)
    for _ in range(60):  # in blocks, so that later ones meet known words
        texts = [None, "", *("".join(r.choices(PARTS, k=r.randrange(1, 20))) for _ in range(60))]
        data, offsets = text_bytes(pa.array(texts))
        ids, sizes = words.encode(data, offsets, 1)
        for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
            assert own.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], repr(text)


#: Made up for the test, as are the secrets in it.
BENCHMARK = "what is the boiling point of water at the top of the highest mountain known to the people of the valley below it"
KEY = "AKIA" + "Q7" * 9


def sentence(r, n=60):
    return " ".join("".join(r.choice("abcdefghijklmnoprstuvw") for _ in range(r.randrange(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    r, folder = random.Random(9), str(tmp_path_factory.mktemp("tables"))
    good = {i: sentence(r) for i in range(300)}
    texts = good | {300 + i: f"{good[i]} more" for i in range(10)} | {400: f"{sentence(r)} {BENCHMARK} {sentence(r)}", 401: f"{sentence(r)} password = {'ab12' * 4} {KEY}",
            402: f"{sentence(r)} GNU General Public License, cc by", 403: None, 404: ""} | {500 + i: "!! BUY !! NOW !! " * 20 + "!" * i for i in range(100)}
    rows = [(i, text, "en", "x", len(text or ""), "kept") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 500), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests(spark, tables):
    folder, texts = tables
    tokenizer = library("byte_bpe_50k.json")
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    want = {i: (len(own), sha(",".join(map(str, own))), sha(texts[i] or "")) for i, own in ids.items()}
    assert {r[0]: tuple(r)[1:] for r in bpe.token_digests(spark, folder).collect()} == want


def test_token_budget_and_files(spark, tables):
    folder, texts = tables
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {i: (len((t or "").encode()), n := len(pieces.encode(t or "")), n > 4096) for i, t in texts.items()}
    assert {r[0]: tuple(r)[1:] for r in token_counts.token_budget_report(spark, folder).collect()} == want
    tokenizer, start, files = library("word_bpe_49k.json"), 0, {}
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        files[i], start = (start, len(ids), zlib.crc32(ids.tobytes())), start + len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_files.token_file_report(spark, folder).collect()} == files


def test_reports_on_copies_passages_licenses_and_secrets(spark, tables):
    folder, texts = tables
    groups = {r.doc_id: r.component_id for r in shingle_join.near_duplicate_report(spark, folder).collect()}
    assert groups.keys() == texts.keys() and all(groups[300 + i] == groups[i] == i for i in range(10)) and groups[403] == 403
    assert {r.doc_id for r in decontaminate.contamination_report(spark, folder).collect()} == {400}
    found = {r.doc_id: r for r in licenses.license_report(spark, folder).collect()}
    assert (found[402].base_labels, found[402].n_base, found[1].n_base, found[403].n_words) == ("cc-by,gpl", 2, 0, 0)
    row = next(r for r in secrets.secret_report(spark, folder).collect() if r.doc_id == 401)
    at = [m.span() for m in re.finditer(f"password = {'ab12' * 4}|{'ab12' * 4}|{KEY}", texts[401])]
    inner = texts[401].index("ab12")
    base = ",".join([f"assign:{at[0][0]}:{at[0][1]}", f"hex:{inner}:{inner + 16}", f"access:{at[1][0]}:{at[1][1]}"])
    assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (1, 1, 1, sha(base))


def test_classes_without_an_id_keep_their_links(spark):
    words = [f"w{i}" for i in range(60)]
    edited = lambda *places: " ".join("other" if i in places else w for i, w in enumerate(words))
    rows = [(5, edited()), (None, edited(0)), (9, edited(0, 59))]  # the first and the last are linked through the second only
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=95).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(5, 5), (None, 5), (9, 5)}


def test_the_pipeline_keeps_one_clean_copy_of_each_good_text(spark, tables):
    folder, texts = tables
    result = corpus_pipeline.run(spark, folder)
    tokenizer = library("byte_bpe_50k.json")
    kept = {r.doc_id: tokenizer.decode(r.ids, skip_special_tokens=False) for r in result.collect()}
    assert not {i for i in kept if i >= 500} and 400 not in kept
    assert all((i in kept) != (300 + i in kept) for i in range(10)) and set(range(10, 300)) <= kept.keys()
    assert KEY in texts[401] and KEY not in kept[401] and "[secret]" in kept[401]
    assert all(kept[i] == texts[i] for i in range(10, 300))


def test_stages_keep_other_columns_and_take_no_rows(spark, tables, tmp_path):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked.columns == docs.columns and {(r.secrets, r.n_chars == len(r.text or "")) for r in masked.collect()} == {("kept", True)}
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0 == quality.quality_report(spark, str(tmp_path)).count()
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, docs.select("doc_id", F.lit(None).alias("quality")))).collect()} == {0.5}


def test_many_repeated_phrases_take_linear_time(spark):
    text = "mit license SPDX-License-Identifier: MIT " * 50_000
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.names) == 50_000 and row.names[-1].start == row.n_words - 6 and row.labels == ["mit"]
