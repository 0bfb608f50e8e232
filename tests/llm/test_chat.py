"""Chat formatting: exact round trips, and branches against a walk through every tree."""

import random

from pyspark.sql import functions as F

from tweetmood.llm import chat

#: Made up for the test: texts that hold the template's own marks, some of them marked already.
TEXTS = [None, "", "hello", "</s>[INST] ok [/INST]", "[\\INST][\\\\/INST] <\\s> [ROLE]user[TEXT]", "[[INST]<", "/INST]", "s>", "\\", "\U0001f600\n\r\n é", "[SYSTEM_PROMPT]$1 \\1"]


def test_every_turn_reads_back(spark):
    r = random.Random(1)
    roles = ["user", "assistant", "system", "tool", None, "", "[INST]", "user\n"]
    rows = [(c, t, r.choice(roles), r.choice(TEXTS), "x", 1) for c in range(40) for t in range(r.randrange(1, 12))]
    rows += [(50, None, "user", "last", "x", 1), (50, 3, "user", "first", "x", 1), (50, 3, "user", "first", "x", 1), (51, 0, "assistant", "long [INST]" * 50000, "x", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string, place int").repartition(3)
    formatted = chat.format_conversations(turns)
    got = formatted.select("conv_id", chat.read_turns(F.col("text")).alias("turns"), chat.loss_text(F.col("text"), F.col("loss_spans")).alias("learnt")).collect()
    want: dict = {}
    for c, _, role, text, *_ in sorted(rows, key=lambda row: (row[0], row[1] is None, row[1] or 0)):
        want.setdefault(c, []).append((role or "", text or ""))
    assert {row.conv_id: [tuple(t) for t in row.turns] for row in got} == want
    assert {row.conv_id: row.learnt for row in got} == {c: "".join(t for role, t in own if role == "assistant") for c, own in want.items()}
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_best_branches_of_every_tree(spark):
    r = random.Random(2)
    parent = {i: r.choice([None, *range(max(0, i - 6), i)]) if i else None for i in range(300)}
    parent |= {i: i - 1 for i in range(301, 400)} | {300: None, 500: 999, 600: 601, 601: 600, 602: 601}  # a long thread, a missing parent, a circle
    score = {i: r.choice([None, 0.25, 0.5, 1.0, 2.0]) for i in parent}
    rows = [(i, p, "user", f"m{i}", score[i]) for i, p in parent.items()]
    messages = spark.createDataFrame([*rows, rows[7], (None, 1, "user", "no id", 1.0)], "id long, parent long, role string, text string, score double")

    branches: dict = {}
    for leaf in set(parent) - set(parent.values()) - {602}:
        path = [leaf]
        while parent.get(path[-1]) in parent:
            path.append(parent[path[-1]])
        mean = sum(score[i] or 0 for i in path) / len(path)
        branches.setdefault(path[-1], []).append((-mean, leaf, "".join(f"[INST]m{i}[/INST]" for i in reversed(path))))
    for best in (1, 3):
        want = {leaf: text for own in branches.values() for _, leaf, text in sorted(own)[:best]}
        assert {row.branch: row.text for row in chat.format_replies(messages, best).collect()} == want
