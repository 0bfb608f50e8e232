"""Conversations as training text, out of trees of replies.

Every message answers another one or begins a conversation, so messages form
trees, and each way from a root to a message without replies is a branch that
reads as one conversation.  Branches are found with self-joins that double in
reach: a message knows its parent, then its parent's parent, then the ancestor
four steps up, so a thread of a thousand messages takes ten joins.  The tables
of ancestors also give the messages of the chosen branches.  Only ids travel in
these joins; the texts join once, at the end.

In the text, a user's turn is ``[INST]...[/INST]``, a system prompt
``[SYSTEM_PROMPT]...[/SYSTEM_PROMPT]``, an assistant's turn ends in ``</s>`` and
any other role's turn is ``[ROLE]name[TEXT]...</s>``.  Where a message itself
holds one of these strings, a backslash behind its bracket tells them apart;
strings that have backslashes there already get one more, so every text can be
read back.  ``loss_spans`` are the bytes of the assistant's own words, the part
to learn from.

Defined results: a null text is an empty one, a null role has an empty name and
a null score counts as 0.  A message whose parent does not exist begins a
conversation.  Messages that answer each other in a circle have no beginning
and belong to none.  Of messages with the same id the least by parent, role and
text counts; messages without an id are left out.  A conversation is one text
and has to fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.store import run_id, work_dir

#: What opens and closes a turn of each role.
TURNS = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
OTHER_ROLE, OTHER_TEXT, END = "[ROLE]", "[TEXT]", "</s>"

_MARKS = r"(/?s>|/?INST\]|/?SYSTEM_PROMPT\]|ROLE\]|TEXT\])"
_TURN = r"(?s)(\[SYSTEM_PROMPT\]|\[INST\]|\[ROLE\]|)(?:(?<=\[ROLE\])(.*?)\[TEXT\])?(.*?)(?:\[/SYSTEM_PROMPT\]|\[/INST\]|</s>)"


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARKS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARKS, "$1$2$3")


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reply_branches(messages: DataFrame, folder: str, best: int = 1) -> DataFrame:
    """The ``best`` branches of each tree by mean ``score``, as ``branch`` (its last message), ``id`` and ``place`` (from 0).

    ``messages`` has one row for each ``id``, with ``parent`` and ``score``.  Equal scores are ordered by id.
    """
    ids = messages.select(F.col("id").alias("parent"), F.lit(True).alias("exists"))
    found = messages.select("id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")).join(ids, "parent", "left")
    # ``up`` is the ancestor so many steps up, null beyond the root; ``length`` and ``score`` cover the messages from here to below it.
    reach = _saved(found.select("id", F.when(F.col("exists"), F.col("parent")).alias("up"), F.col("id").alias("top"), F.lit(1).cast("long").alias("length"), "score"), f"{folder}/up=1")
    parents, in_all = reach.select(F.col("up").alias("id")).distinct(), reach.count()
    ended, levels = reach.where("up is null"), []
    while not (going := reach.where("up is not null")).isEmpty() and 1 << len(levels) <= in_all:
        levels.append(going.select("id", "up"))
        above = ended.unionByName(going).select(F.col("id").alias("up"), *(F.col(c).alias(f"_{c}") for c in ("up", "top", "length", "score")))
        more = lambda c: (F.col(c) + F.col(f"_{c}")).alias(c)
        joined = going.join(above, "up").select("id", F.col("_up").alias("up"), F.col("_top").alias("top"), more("length"), more("score"))
        reach = _saved(joined, f"{folder}/up={1 << len(levels)}")
        ended = ended.unionByName(reach.where("up is null"))

    ranked = Window.partitionBy("top").orderBy(F.desc(F.col("score") / F.col("length")), "id")
    leaves = ended.join(parents, "id", "left_anti")
    members = leaves.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best).select(F.col("id").alias("branch"), "id", (F.col("length") - 1).alias("place"))
    for i, level in reversed([*enumerate(levels)]):  # the longest steps first, so that rows multiply only at the end
        both = F.array(F.struct("id", "place"), F.struct(F.col("up").alias("id"), (F.col("place") - (1 << i)).alias("place")))
        members = members.join(level, "id", "left").select("branch", F.inline(both)).where("id is not null")
    return members


def format_branches(turns: DataFrame, key: str) -> DataFrame:
    """One ``text`` with its ``loss_spans`` (``start`` and ``end`` in bytes) for each ``key``, from ``place``, ``role`` and ``text``."""
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    opening, closing = F.concat(F.lit(OTHER_ROLE), escape(role), F.lit(OTHER_TEXT)), F.lit(END)
    for name, (first, last) in TURNS.items():
        opening, closing = F.when(role == name, F.lit(first)).otherwise(opening), F.when(role == name, F.lit(last)).otherwise(closing)
    pieces = turns.select(key, "place", (role == "assistant").alias("learn"), opening.alias("opening"), text.alias("text"), closing.alias("closing"))
    pieces = pieces.select(key, "place", "learn", F.octet_length("opening").alias("before"), F.octet_length("text").alias("size"), F.concat("opening", "text", "closing").alias("piece"))
    so_far = F.sum(F.octet_length("piece")).over(Window.partitionBy(key).orderBy("place")) - F.octet_length("piece")
    start = so_far + F.col("before")
    placed = pieces.select(key, F.struct("place", "piece", "learn", start.alias("start"), (start + F.col("size")).alias("end")).alias("turn"))
    ordered = placed.groupBy(key).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    learnt = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return ordered.select(key, F.array_join("turns.piece", "").alias("text"), learnt.alias("loss_spans"))


def format_replies(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` conversations of each tree of ``id``, ``parent``, ``role``, ``text`` and ``score``.

    Returns ``branch`` (the id of the last message), ``text`` and ``loss_spans``.
    """
    folder = f"{work_dir(messages.sparkSession)}/chat/{run_id()}"
    least = F.min(F.struct("parent", "role", "text", "score")).alias("message")
    unique = _saved(messages.where("id is not null").groupBy("id").agg(least).select("id", "message.*"), f"{folder}/messages")
    turns = reply_branches(unique, f"{folder}/ancestors", best).join(unique.select("id", "role", "text"), "id")
    return format_branches(turns, "branch")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``text`` and ``loss_spans`` of conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn answers the one before it; turns without a number come last, and equal ones follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    at = lambda n: F.struct("conv_id", n.alias("n"))
    replies = numbered.select(at(F.col("n")).alias("id"), F.when(F.col("n") > 1, at(F.col("n") - 1)).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
    return format_replies(replies).select("branch.conv_id", "text", "loss_spans")


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation."""
    opening, name, said = (F.regexp_extract_all(text, F.lit(_TURN), F.lit(group)) for group in (1, 2, 3))
    known = F.create_map(*(F.lit(x) for role, (first, _) in TURNS.items() for x in (first, role)))
    role = lambda turn: F.when(turn["opening"] == OTHER_ROLE, unescape(turn["name"])).otherwise(F.element_at(known, turn["opening"]))
    zipped = F.arrays_zip(opening.alias("opening"), name.alias("name"), said.alias("said"))
    return F.transform(zipped, lambda turn: F.struct(role(turn).alias("role"), unescape(turn["said"]).alias("text")))


def loss_text(text: Column, loss_spans: Column) -> Column:
    """What the spans cover, as it was before formatting."""
    data = text.cast("binary")
    piece = lambda span: unescape(F.substring(data, span["start"] + 1, span["end"] - span["start"]).cast("string"))
    return F.array_join(F.transform(loss_spans, piece), "")
