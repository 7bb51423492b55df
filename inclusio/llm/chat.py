"""Format reply trees as conversations, with DataFrame operations only.

Every message names its parent.  Self-joins double the distance to known
ancestors, so a tree of depth d takes about log2(d) joins.  Each leaf is one
conversation: the path from the root to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inclusio.llm.arrays import bound, excerpt, text_blocks
from inclusio.session import shared_dir


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: a backslash follows every
    ``<`` and ``[``, and backslashes are doubled."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"([<\[])", r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(F.regexp_replace(text, r"([<\[])\\", "$1"), r"\\\\", r"\\")


def paths(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf_id``, ``message_id`` and ``back`` (steps up from the
    leaf) for every message on every root-to-leaf path.

    ``messages`` has ``tree_id``, never null, ``message_id`` and ``parent_id``.  A message
    whose parent is null or missing is a root.  Messages in a circle lead to no
    root or leaf and are left out.  The rows equal the length of all paths.
    """
    shared_dir(messages.sparkSession)
    key = ["tree_id", "message_id"]
    nodes = messages.select(*key, "parent_id").where("message_id is not null").dropDuplicates(key)
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jump = nodes.join(parents, ["tree_id", "parent_id"]).select(*key, F.col("parent_id").alias("up")).checkpoint()
    leaves = nodes.join(jump.select("tree_id", F.col("up").alias("message_id")).distinct(), key, "left_anti")
    levels, limit = [jump], nodes.count()
    while 2 ** len(levels) <= limit:
        further = jump.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        jump = jump.join(further, ["tree_id", "up"]).select(*key, F.col("next").alias("up")).checkpoint()
        if jump.isEmpty():
            break
        levels.append(jump)
    found = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("back"))
    for k in range(len(levels) - 1, -1, -1):
        higher = found.join(levels[k], key).select("tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("back") + 2**k).alias("back"))
        found = found.unionAll(higher).checkpoint()
    return found


def conversations(messages: DataFrame, best: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """One row per chosen root-to-leaf path: ``tree_id``, ``leaf_id``,
    ``branch`` (rank by summed score, then by leaf), ``n_turns``, ``formatted``
    and ``loss_spans``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score`` (null: 0); null roles and texts are read as empty.
    ``best`` keeps that many branches of each tree, null all.  A turn reads
    ``<|role|>``, a new line, its text, ``<|end|>`` and a new line.
    ``loss_spans`` are the start and length, in code points, of the texts of
    role ``learn_from``: what a model is trained on.  Of messages that share a
    ``tree_id`` and ``message_id`` one is used; those without a ``message_id``
    are left out.  Messages without a ``tree_id`` form one tree.  Other columns
    are ignored.
    """
    # A struct is never null, so trees without an id are joined like any other.
    messages = messages.withColumn("tree_id", F.struct(F.col("tree_id").isNull().alias("no_id"), F.col("tree_id").alias("id")))
    key = ["tree_id", "message_id"]
    content = messages.select(*key, *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    content = content.groupBy(*key).agg(F.min(F.struct("role", "text", "score")).alias("m"))
    turns = paths(messages).join(content, key)
    score = turns.groupBy("tree_id", "leaf_id").agg(F.sum("m.score").alias("score"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    ranked = score.withColumn("branch", F.row_number().over(order))
    if best is not None:
        ranked = ranked.where(F.col("branch") <= best)
    head = F.concat(F.lit("<|"), F.regexp_replace(escaped(F.col("m.role")), r"\|", r"|\\"), F.lit("|>\n"))
    pieces = turns.join(ranked, ["tree_id", "leaf_id"]).select(
        "tree_id", "leaf_id", "branch", (-F.col("back")).alias("at"), head.alias("head"), escaped(F.col("m.text")).alias("text"), (F.col("m.role") == learn_from).alias("learn")
    )
    # Where a turn ends in the whole text: the lengths of all turns up to it.
    so_far = Window.partitionBy("tree_id", "leaf_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    tail, length = "<|end|>\n", F.length("text")
    end = F.sum(F.length("head") + length + len(tail)).over(so_far).cast("int")
    placed = pieces.withColumn("start", end - len(tail) - length)
    span = F.when(F.col("learn"), F.struct("start", length.alias("length")))
    joined = placed.groupBy("tree_id", "leaf_id", "branch").agg(
        F.sort_array(F.collect_list(F.struct("at", F.concat("head", "text", F.lit(tail)).alias("turn")))).alias("turns"), F.sort_array(F.collect_list(span)).alias("loss_spans")
    )
    return joined.select(
        F.col("tree_id.id").alias("tree_id"),
        "leaf_id",
        "branch",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.col("turns.turn"), "").alias("formatted"),
        "loss_spans",
    )


def turns_of(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda x: x != "")

    def turn(part: Column) -> Column:
        at = F.instr(part, "|>\n")
        role = F.regexp_replace(part.substr(F.lit(3), at - 3), r"\|\\", "|")
        return F.struct(unescaped(role).alias("role"), unescaped(part.substr(at + 3, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined with nothing between."""
    return bound(text_blocks(formatted), lambda b: F.array_join(F.transform(loss_spans, lambda s: unescaped(excerpt(b, s.start, s.start + s.length))), ""))


def reply_chains(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as a reply tree: each
    row answers the one before it.  Equal turns follow by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    numbered = rows.select(F.col("conv_id").alias("tree_id"), at.alias("message_id"), "role", "text")
    return numbered.select("tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))
