"""Token alignment against both libraries and a plain comparison of all token pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tweetmood.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Made up for the test: white space in a row, controls, special tokens' strings, unknown and joined characters.
TEXTS = [None, "", " ", "  ", "\n\t \n", "one", "a  b\n\n c", " lead", "trail ", "<|endoftext|> </s> <unk> x", "\u0000́ é z", "with ▁ mark",
         "中文 \U0001f600\U0001f600 12345", "line sep   x　 y", "don't I'll", "one", "ab" * 3000]


def random_texts(n):
    r = random.Random(5)
    parts = ["the", " ", "  ", "\n", "\t", "Ärger", " ", "ing", "'s", "12", ".", "中", "\U0001f600", "́", "İ", "\r", "<s>", "\x1c", "_", "Thing", " a"]
    return ["".join(r.choices(parts, k=r.randrange(1, 25))) for _ in range(n)]


def plain_alignment(texts):
    """What each text must give, worked out from the libraries' own tokens."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    found = []
    for text in texts:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spelt = [[bytes(alphabet[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]]
        if not text or any(b"".join(side) != f" {text}".encode() for side in spelt):
            a, b, spelt = [], [], [[], []]
        spans = []
        for side in spelt:
            at, own = 0, []
            for piece in side:
                own.append((at, at := at + len(piece)))
            spans.append(own)
        cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        inside = lambda ids, own, low, high: ",".join(str(i) for i, (_, end) in zip(ids, own) if low < end <= high)
        groups = [f"{inside(a, spans[0], low, high)}|{inside(b, spans[1], low, high)}" for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (t, f) in zip(b, spans[1]) if s < f and t < e]
        found.append((len(a), len(b), ";".join(groups), len(groups), links))
    return found


def test_both_sides_match_their_libraries(spark):
    texts = TEXTS + random_texts(1500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in alignment.align_tokens(docs, *FILES).collect()}
    size = alignment.pair_size(FILES[1])
    short = {i: t for i, t in enumerate(texts) if len(t or "") < 1000}
    for (i, text), (n_a, n_b, groups, n_groups, links) in zip(short.items(), plain_alignment(short.values())):
        row = got[i]
        assert (row.n_a, row.n_b, row.groups, row.n_groups, row.n_links) == (n_a, n_b, groups, n_groups, len(links)), repr(text)
        assert dict(zip(row.pairs, row.times)) == Counter(a * size + b for a, b in links), repr(text)


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_support_counts_links_of_the_whole_table(spark, tmp_path, frequent):
    texts = ["the thing", "the thing", None, "things the", "another Thing entirely", ""]
    expected = plain_alignment(texts)
    counts = Counter(link for row in expected for link in row[4])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    alignment.align_tokens(docs, *FILES, id_col="row").write.parquet(f"{tmp_path}/texts")
    aligned = spark.read.parquet(f"{tmp_path}/texts")
    alignment.pair_counts(aligned, alignment.pair_size(FILES[1])).write.parquet(f"{tmp_path}/pairs")
    scored = alignment.with_support(aligned, spark.read.parquet(f"{tmp_path}/pairs"), frequent).collect()
    want = {i: (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for i, (*_, links) in enumerate(expected)}
    assert {r.row: (r.n_best, r.count_sum) for r in scored} == want


def test_report_and_empty_table(spark, tmp_path):
    rows = [(1, "the thing", "x"), (2, None, "y"), (2, None, "y")]
    spark.createDataFrame(rows, "doc_id long, text string, pairs string").write.parquet(f"{tmp_path}/some/documents.parquet")
    got = sorted(tuple(r) for r in alignment.alignment_report(spark, f"{tmp_path}/some").collect())
    (n_a, n_b, groups, n_groups, links), *_ = plain_alignment(["the thing"])
    assert got == [(1, n_a, n_b, n_groups, len(links), len(links), len(links), hashlib.sha256(groups.encode()).hexdigest()), *2 * [(2, 0, 0, 0, 0, 0, 0, "")]]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert alignment.alignment_report(spark, f"{tmp_path}/none").count() == 0


def test_both_sides_forget_words_together(monkeypatch):
    with open(FILES[0], "rb") as a, open(FILES[1], "rb") as b:
        pair = alignment.TokenizerPair((a.read(), b.read()))
    texts = ["12345678 87654321"]  # more tokens on the second side
    expected = pair.align(texts)
    assert pair._known_a._bytes < pair._known_b._bytes
    monkeypatch.setattr(alignment.Remembered, "LIMIT", pair._known_a._bytes)  # only the second side is beyond it
    for _ in range(3):
        again = pair.align(texts)
        assert all((again[name] == expected[name]).all() for name in expected)
