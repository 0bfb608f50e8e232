"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import numpy as np
import pytest

from tweetmood.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def plain(rows, anchors, positives=5, negatives=3):
    """The same result from all pairs of rows."""
    whole = [(r[0], r[2], [math.floor(256 * x) for x in r[1]]) for r in rows
             if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    out = set()
    for anchor, label, vector in whole:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind) for i, kind, other in whole if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


def vectors(n, labels, seed=3):
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(8)] for _ in range(labels)]
    return [(i, [float(np.float32(c + r.gauss(0, 0.7))) for c in centres[i % labels]], i % labels, "x", 0) for i in range(n)]


#: Made up for the test: missing and unusable vectors, a vector of zeros, copies, and a short one.
ODD = [(900, None, 1, "x", 0), (901, [1.0, None], 1, "x", 0), (902, [float("nan")] * 8, 1, "x", 0), (903, [float("inf")] * 8, 0, None, None),
       (904, [0.5] * 8, None, "x", 0), (905, [0.0] * 8, 1, "x", 0), (906, [0.5] * 8, 0, "x", 0), (907, [0.5] * 8, 1, "x", 0), (908, [0.5] * 8, 1, "x", 0), (909, [], 2, "x", 0)]


@pytest.mark.parametrize("block", [16384, 7])
def test_equals_the_comparison_of_all_pairs(spark, block):
    rows = vectors(400, 4) + ODD
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = spark.createDataFrame([(i,) for i in [*range(0, 400, 20), 900, 905, 906, 909, 5000, None]], "vec_id long")
    found = hn.mine_hard_negatives(df, anchors, block=block).collect()
    assert {tuple(r) for r in found} == plain(rows, set(range(0, 400, 20)) | {905, 906, 909})
    assert len(found) == len(set(found)) > 100


def test_huge_vectors_are_scored_exactly(spark):
    rows = [(0, [1e7, 1.0], 0, "x", 0), (1, [1e7, 2.0], 0, "x", 0), (2, [7e6, 1.0], 1, "x", 0), (3, [7e6, 2.0], 1, "x", 0), (4, [7e6, 3.0], 1, "x", 0)]
    found = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(0,)], "vec_id long"))
    assert {tuple(r) for r in found.collect()} == plain(rows, {0})


def test_bounds_rule_rows_out_but_none_that_counts(spark):
    rows = spark.createDataFrame(vectors(300, 3), SCHEMA)
    some = hn.Rows(hn.with_angles(rows, "vec_id", "label", "embedding").toArrow())
    ruled_out = 0
    for k in range(0, 300, 10):
        least, largest = some.bounds(some, k)
        scores = some.vector @ some.vector[k]
        assert (least <= scores).all() and (scores <= largest).all()
        ruled_out += (largest < scores.max() / 2).sum()
    assert ruled_out > 3000


@pytest.mark.parametrize("by_label", [True, False])
def test_groups_of_rows_are_bounded_and_scored_at_once(spark, by_label):
    batch = hn.with_angles(spark.createDataFrame(vectors(2500, 3), SCHEMA), "vec_id", "label", "embedding").toArrow().combine_chunks().to_batches()[0]
    anchors, groups = hn.Rows(batch.slice(0, 50)), list(hn.groups(batch, by_label))
    assert [len(group.id) for group in groups] == [512, 512, 512, 512, 452]
    assert sorted(np.concatenate([group.id for group in groups])) == list(range(2500))
    for group in groups:
        least, largest = anchors.bounds(group)
        scores = anchors.scores(np.arange(50), group)
        assert (scores == anchors.vector @ group.vector.T).all()
        assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= largest).all()


def test_repeated_rows_count_each_time(spark):
    rows = vectors(90, 3) * 2
    found = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in range(0, 90, 9)], "vec_id long")).collect()
    assert {tuple(r) for r in found} == plain(rows, set(range(0, 90, 9)))
    assert len(found) > len(set(found)) > 20


def test_no_rows_and_no_anchors(spark):
    rows, none = spark.createDataFrame(vectors(5, 2), SCHEMA), spark.createDataFrame([], "vec_id long")
    assert hn.mine_hard_negatives(rows, none).count() == 0
    assert hn.mine_hard_negatives(rows.limit(0), rows.select("vec_id")).count() == 0
    alone = hn.mine_hard_negatives(rows.where("vec_id = 0"), rows.select("vec_id"))
    assert alone.count() == 0
