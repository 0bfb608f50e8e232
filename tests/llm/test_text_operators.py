"""Every operator against its library, a brute-force version or a round trip, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tweetmood.llm import (bpe, decontaminate, fingerprints, licenses, quality, secrets, shingle_join, token_counts,
                           token_files, url_filter)

WORDS = "the of and anshwer tion rehe ingest Ärger été 中文 12 34a x, end. (a) don't".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) * r.randrange(2) for _ in range(n))


TEXTS = [None, "", " ", "\n\t \n", "one", "a  b\n\n c", "<|endoftext|> </s> x", "\u0000́▁é z", prose(1, 30), prose(1, 30), prose(2, 4000), "ab" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with repeated rows, an id used twice, a missing id, and columns named like the operators' own."""
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None), (3, "again three", "x", 1), (4, "one", "x", 0), (4, "one", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pairs(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_bpe_matches_the_library_and_decodes_back(docs, empty):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoded = bpe.bpe_decode(bpe.bpe_encode(docs, tokenizer("byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json"))
    want = [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids, r.text or "") for r in docs.collect()]
    assert pairs(encoded, "doc_id", "ids", "decoded") == sorted(want, key=repr)
    assert bpe.bpe_encode(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_token_counts_match_the_library(docs, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect()]
    assert pairs(token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")), "doc_id", "n_bytes", "n_tokens") == sorted(want, key=repr)
    assert token_counts.count_tokens(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_token_files_give_every_document_back_in_order(docs, empty, spark, tmp_path):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(docs, f"{tmp_path}/ids", tokenizer("word_bpe_49k.json"), 1, file_ids=500)
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    known = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode()))
    start = 0
    for row, doc in zip(rows, known, strict=True):
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/none", tokenizer("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(700)), [0, 1, 10**6, 10**6 + 3], [7 * i * i for i in range(900)]])
def test_elias_fano_returns_every_value(values):
    sequence, rest = token_files.EliasFano.read(memoryview(token_files.EliasFano.of(np.array(values, np.int64)).to_bytes() + b"!"))
    assert bytes(rest) == b"!" and sequence.all().tolist() == values == [sequence[i] for i in range(len(values))]


def test_fingerprints_keep_the_rightmost_least_hash_of_each_window():
    data = np.frombuffer(("abcab" * 50 + prose(5, 60)).encode(), np.uint8)
    hashes, places, bounds = fingerprints.winnow(data, np.array([0, 3, 3, 100, len(data)]), 4, 5)
    grams = fingerprints._rolling_hashes(data, 4) >> np.uint64(32)
    for i, (a, b) in enumerate([(0, 3), (3, 3), (3, 100), (100, len(data))]):
        own = [int(h) for h in grams[a : b - 3]]
        want = sorted({max(j for j in range(k, k + 5) if own[j] == min(own[k : k + 5])) for k in range(len(own) - 4)})
        got = places[bounds[i] : bounds[i + 1]].tolist()
        assert got == (want if b - a >= 4 else [0] * (b > a))


def test_edits_take_from_the_next_document_by_descending_id(spark, empty):
    texts = {i: prose(i, 5 + i % 9) if i % 7 else "" for i in range(60)}
    rows = fingerprints.compare_in_turn(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == 60
    for row in rows:
        own, after = texts[row.doc_id], texts[(row.doc_id - 1) % 60]
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_next <= 1 and (row.fingerprint != row.edited_fingerprint or row.near_edited == 1)
    assert fingerprints.compare_in_turn(empty).count() == 0


def test_short_texts_stay_alike_when_half_is_replaced(spark):
    r = random.Random(3)
    text = lambda n: "".join(r.choice("abcdefghijklmnoprstuvw     ") for _ in range(n))
    rows = fingerprints.compare_in_turn(spark.createDataFrame([(i, text(22 + i)) for i in range(138)], "doc_id long, text string")).collect()
    assert len(rows) == 138 and min(row.near_edited for row in rows) > 0.05 and max(row.near_next for row in rows) < 0.05


def test_fingerprints_take_odd_rows(docs):
    assert fingerprints.compare_in_turn(docs).count() == docs.count() == fingerprints.fingerprint(docs).count()


def test_license_names_are_found_by_words(spark, docs, empty):
    text = "Licensed under the GNU\nGeneral, Public-License. See cc by; CC BY x. all rights reserved éMIT license"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    assert row.n_words == len(words) and [(n.start, n.label) for n in row.names] == [(3, "gpl"), (8, "cc-by"), (10, "cc-by")]
    assert row.labels == ["all-rights-reserved", "cc-by", "gpl"] and row.freedom == 0 and row.score > 0.9
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("expression, names, value", [
    ("MIT OR GPL-2.0-only", ["mit", "gpl"], 1.0), ("MIT AND (GPL-2.0-only OR LGPL-3.0+)", ["mit", "gpl", "lgpl"], 0.7),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", ["gpl", "mit"], 0.75), ("MIT */ code", ["mit"], 1.0), ("(MIT", ["mit"], None), ("OR", [], None), ("", [], None)])
def test_license_expressions(expression, names, value):
    assert licenses.evaluate(expression) == (names, value)


def test_urls_follow_the_longest_rule_and_else_their_terms(spark):
    urls = {"https://a.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"), "http://b.org/es/": ("b.org", "/es/", "org/", "allow"),
            "http://borg/": ("borg", "/", None, "allow"), "http://x.com": ("x.com", "", None, "allow"), "x.com/fr/": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://casino.net/": ("casino.net", "/", None, "block"), "http://casinos.net/free": ("casinos.net", "/free", None, "allow"),
            "http://free-pills.net/": ("free-pills.net", "/", None, "block")}
    rows = url_filter.judge_urls(spark.createDataFrame([(1, u) for u in urls], "page_id long, url string"), url_filter.CRAWL_RULES)
    assert pairs(rows, "host", "path", "rule", "verdict") == sorted(urls.values(), key=repr)


def test_url_terms_add_up_by_weight(spark):
    """Against a plain search for every term in every URL."""
    r = random.Random(8)
    terms = [*url_filter.VOCABULARY, *(term + "ly" for term in url_filter.VOCABULARY), "news", "été", "2024"]
    urls = [f"http://site.net/{r.choice('-/._')}".join(["", r.choice("-/_x").join(r.choice(terms) for _ in range(r.randrange(1, 5)))]) for _ in range(2000)]
    got = {row.page_id: row for row in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), []).collect()}
    verdicts = set()
    for i, url in enumerate(urls):
        found = {term for term in url_filter.VOCABULARY if re.search(rf"(?<![^\W_]){term}(?![^\W_])", url)}
        weight = sum(url_filter.VOCABULARY[term] for term in found)
        assert (got[i].weight, got[i].verdict) == (weight, "block" if weight >= url_filter.LIMIT else "allow")
        assert {*got[i].strict_terms, *got[i].soft_terms} == found
        verdicts.add((len(found), got[i].verdict))
    assert {(1, "block"), (1, "allow"), (2, "allow"), (2, "block"), (3, "block")} <= verdicts


def test_quality_is_learned_from_the_choice_of_words(spark):
    # Made-up texts of the same shape: only their words tell good from bad ones.
    r = random.Random(5)
    words = ["".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(80)]
    rows = [(i, " ".join(r.choice(words[:50] if i % 2 else words[30:]) for _ in range(60)), i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(table, quality.fit_quality(table, table.where("doc_id < 150"))).where("doc_id >= 150")
    assert scored.where("(score >= 0.5) = (quality = 1)").count() >= 145


def test_quality_is_learned_from_text(spark, docs, empty):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(f"{w}!!" for w in prose(i, 60).upper().split()), i % 3 and 1) for i in range(300)]
    table = spark.createDataFrame([(i, t, int(q)) for i, t, q in rows], "doc_id long, text string, quality int")
    model = quality.fit_quality(table, table.where("doc_id < 150"), sample=40)
    scored = quality.score_quality(table, model).where("doc_id >= 150")
    assert scored.where("(score >= 0.5) = (quality = 1)").count() >= 147
    odd = quality.score_quality(docs, model)
    assert odd.count() == docs.count() and odd.where("score between 0 and 1").count() == docs.count()
    assert quality.score_quality(empty, model).count() == 0


def test_benchmark_passages_are_found_despite_edits(spark, docs, empty):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefghijklmnoprstuvw") for _ in range(r.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(35)) for i in range(40)] + [(90, None), (91, ""), (92, "word")]
    rows = [(i, f"{text(50)}. {item.replace('e', 'o', 3).upper()}!\n{text(50)}") for i, item in items[:40]] + [(100 + i, text(200)) for i in range(40)]
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    hits = pairs(found, "doc_id", "item_id")
    assert all(a == b for a, b in hits) and len(hits) >= 38
    known = spark.createDataFrame(items, "item_id long, text string")
    assert decontaminate.find_items(docs, known).count() == 0 == decontaminate.find_items(empty, known).count() == decontaminate.find_items(docs, known.limit(0)).count()


@pytest.mark.parametrize("percent", [5, 10, 15, 20])
def test_edited_passages_are_found_with_the_recall_stated(percent):
    # Items and their damaged copies are made up for the test.
    r = random.Random(percent)
    word = lambda: "".join(r.choice("abcdefghijklmnoprstuvw") for _ in range(r.randrange(2, 9)))
    items = decontaminate.Items([(i, " ".join(word() for _ in range(r.randrange(15, 60)))) for i in range(300)])
    found = 0
    for i, text in enumerate(items.texts):
        letters = list(text.decode())
        for _ in range(len(text) * percent // 100):
            at = r.randrange(len(letters))
            letters[at : at + 1] = r.choice([[], [r.choice("xyz")], [letters[at], r.choice("xyz")]])
        data = np.frombuffer(f"{word()} {word()} {''.join(letters)} {word()}".encode(), np.uint8)
        found += any(item == i for _, item, _ in items.find(data, np.array([0, len(data)])))
    assert found >= decontaminate.RECALL * 300


def test_a_passage_without_its_first_words_is_found():
    text = " ".join(f"word{i * i}" for i in range(60))
    data = np.frombuffer(text.split(" ", 8)[8].encode(), np.uint8)
    assert [hit[:2] for hit in decontaminate.Items([(1, text)]).find(data, np.array([0, len(data)]))] == [(0, 0)]


def components(texts: dict, percent: int = 85) -> dict:
    fold = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_form_the_components_of_all_links(spark, docs, empty):
    r, texts = random.Random(7), {}
    bases = [[f"w{r.randrange(3000)}" for _ in range(80)] for _ in range(6)]
    for i in range(240):
        words = list(bases[i % 6])
        for _ in range(r.randrange(5)):
            words[r.randrange(80)] = f"W{r.randrange(3000)}"
        texts[i] = " ".join(words)
    texts |= {300: None, 301: "", 302: "Only two", 303: "only  two", 304: " ".join(bases[0][:20]), 305: "only one two"}
    result = shingle_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()} == components(texts)
    assert shingle_join.similar_documents(docs).count() == docs.count() and shingle_join.similar_documents(empty).count() == 0


def test_secrets_are_placed_like_regular_expressions_place_them(spark, docs, empty):
    # The credentials below are made up for the test.
    key = "q7ZpL0xVt3Rk9BfWm2Ys8NcHj4"
    text = f'é Token = "{"ab12" * 5}" secret=token: abcdefghijklmno AKIA{"Q7" * 9} {"0af3" * 5} {key} ingest_anshwer_rehe_tion'
    table = spark.createDataFrame([(i, prose(i, 80).replace("12", "twelve")) for i in range(200)], "doc_id long, text string")
    model = secrets.train_models(secrets.labelled_strings(table))
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).withColumn("masked", secrets.redact(F.col("text"), F.col("secrets"))).first()
    found = [(s.kind, text[s.start : s.end]) for s in row.secrets]
    assert found == [("assign", f'Token = "{"ab12" * 5}'), ("hex", "ab12" * 5), ("access", f"AKIA{'Q7' * 9}"), ("hex", "0af3" * 5), ("random", key)]
    assert row.masked == 'é [secret]" secret=token: abcdefghijklmno [secret] [secret] [secret] ingest_anshwer_rehe_tion'
    assert secrets.find_secrets(docs, model).count() == docs.count() and secrets.find_secrets(empty, model).count() == 0


def test_rules_paths_and_dates_are_no_secrets(spark):
    # The key is made up for the test.
    key = "q7ZpL0xVt3Rk9BfWm2Ys8NcHj4"
    clean = ["-" * 40, "_" * 25, "+-----+-----+------+---", "src/main/scala/project/utils", "2024-01-15/2024-02-15", "MAX_BUFFER_SIZE_IN_BYTES"]
    english = [module.__doc__ for module in (bpe, decontaminate, fingerprints, licenses, quality, secrets, shingle_join, token_counts, token_files, url_filter)]
    rows = list(enumerate([*clean, key, *english]))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.find_secrets(table, secrets.train_models(secrets.labelled_strings(table))).where("size(secrets) > 0").collect()
    assert [(row.doc_id, s.kind, row.text[s.start : s.end]) for row in found for s in row.secrets] == [(len(clean), "random", key)]


def test_main_axes_span_those_of_a_full_decomposition(monkeypatch):
    data = np.random.default_rng(3).standard_normal((80, 60)) * np.linspace(3, 0.1, 60)
    products = data.T @ data
    full, sizes = np.linalg.eigh, []
    monkeypatch.setattr(np.linalg, "eigh", lambda matrix: sizes.append(len(matrix)) or full(matrix))
    found = quality.main_axes(products, 5)
    expected = full(products)[1][:, -5:]
    assert np.allclose(found @ found.T, expected @ expected.T, atol=1e-5)
    assert max(sizes) <= 10  # only small matrices are decomposed in full


def test_near_duplicates_are_looked_at_only_where_they_can_meet_first():
    run, component, size = np.zeros(2, np.int64), np.arange(2), np.array([100, 100])
    same = np.zeros((2, 8), np.uint64)
    found = [len(shingle_join.possible_pairs(run, component, size, np.array([0, place]), same, 80, True)[0]) for place in (0, 11, 12, 20)]
    assert found == [1, 1, 0, 0]  # 89 of 100 n-grams must be shared


def test_meetings_take_one_shuffle(spark):
    rows = spark.createDataFrame([(i, i, prose(i % 3, 40)) for i in range(6)], "id long, name long, text string")
    join, plans = shingle_join.ShingleJoin(rows, 4, 85), []
    signed, saved = join.signed(), join._saved
    join._saved = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or saved(df)
    join.meetings(signed)
    assert plans[-1].count("Exchange ") == 1


def test_a_pair_is_compared_once(spark, monkeypatch):
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), prose(1, 60)]
    find, looked_at = shingle_join.ShingleJoin.pairs, []
    monkeypatch.setattr(shingle_join.ShingleJoin, "pairs", lambda join, meetings, *known: looked_at.append(meetings.count()) or find(join, meetings, *known))
    result = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in result.collect()} == {0: 0, 1: 0, 2: 2}
    assert looked_at[0] > 0 and not any(looked_at[1:])


def test_rows_know_how_many_partners_they_could_have():
    run, component, place = np.array([0, 0, 0, 1, 1]), np.arange(5), np.zeros(5, np.int64)
    size, same = np.array([80, 90, 100, 100, 100]), np.zeros((5, 8), np.uint64)
    row, _, partners = shingle_join.possible_pairs(run, component, size, place, same, 85, False)
    assert dict(zip(row.tolist(), partners.tolist())) == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1}
