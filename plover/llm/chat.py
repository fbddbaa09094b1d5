"""Chat formatting of reply trees, in DataFrame operations only.

Messages point to the message they answer. Self-joins that double their reach in each round give
every message its ancestors at distances 1, 2, 4, ..., its depth and its branch's total score.
The best-scored leaves of each tree are chosen, and the same tables, taken from the furthest
reach down, list each chosen leaf's path to the root. A path is formatted as one conversation:

    <|im_start|>role<|im_sep|>text<|im_end|>

Inside roles and texts a ``~`` after ``<`` keeps control strings apart: ``<|`` becomes ``<~|``,
``<~|`` becomes ``<~~|``, and so on, which ``unescaped`` reverts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.session import checkpoint_dir

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", "<~$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", "<$1|")


def turn_chain(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Plain conversations as reply trees: each row answers the one before it.

    Rows with equal or null turns follow the order of role and text, nulls first; repeated rows stay.
    """
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    number = F.row_number().over(order).cast("long")
    return rows.select(F.col(conversation).alias("tree"), number.alias("message"), (number - 1).alias("answers"),
                       F.col(role).alias("role"), F.col(text).alias("text"), F.lit(0.0).alias("score"))


def _same(left: str, right: str, on: str) -> Column:
    return F.col(f"{left}.tree").eqNullSafe(F.col(f"{right}.tree")) & (F.col(f"{left}.{on}") == F.col(f"{right}.message"))


def chosen_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``(tree, leaf, back, message)``: the messages from each chosen leaf back to the root.

    ``branches`` leaves of each tree are chosen by the total score of their path, ties by leaf; all
    if it is None. A message that answers none of its tree's messages is a root.
    """
    checkpoint_dir(messages.sparkSession)
    nodes = messages.select("tree", "message", "answers", "score").checkpoint()
    known = nodes.select("tree", "message")
    step = (nodes.alias("n").join(known.alias("k"), _same("n", "k", "answers"), "left")
            .select("n.tree", "n.message", F.col("k.message").alias("up"), F.coalesce("n.score", F.lit(0.0)).alias("total")).checkpoint())
    parents = step.where("up is not null").select("tree", F.col("up").alias("message")).distinct()
    reach, count = [], nodes.count()
    while (rising := step.where("up is not null")).limit(1).count():
        if 1 << len(reach) > count:
            raise ValueError("some messages answer each other in a circle")
        reach.append(rising.select("tree", "message", "up"))
        further = (rising.alias("s").join(step.alias("u"), _same("s", "u", "up"))
                   .select("s.tree", "s.message", "u.up", (F.col("s.total") + F.col("u.total")).alias("total")))
        step = step.where("up is null").unionByName(further).checkpoint()
    leaves = (step.alias("s").join(parents.alias("p"), _same("s", "p", "message"), "left_anti"))
    if branches is not None:
        best = Window.partitionBy("tree").orderBy(F.desc("total"), "message")
        leaves = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    paths = leaves.select("tree", F.col("message").alias("leaf"), F.lit(0).cast("long").alias("back"), "message")
    for level in reversed(range(len(reach))):
        further = (paths.alias("p").join(reach[level].alias("r"), _same("p", "r", "message"))
                   .select("p.tree", "p.leaf", (F.col("p.back") + (1 << level)).alias("back"), F.col("r.up").alias("message")))
        paths = paths.unionByName(further).checkpoint()
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``(tree, leaf, formatted, learned)``: one conversation per chosen path.

    ``messages`` has ``tree, message, answers, role, text, score``; ``message`` is unique in its
    tree. Null roles and texts are empty. ``learned`` lists (start, length) in characters of the
    assistant's texts inside ``formatted``, the only places where a model should learn.
    """
    paths = chosen_paths(messages, branches)
    turns = paths.alias("p").join(messages.alias("m"), _same("p", "m", "message")).select(
        "p.tree", "p.leaf", "p.back", (F.col("m.role").eqNullSafe(LEARNED_ROLE)).alias("learn"),
        F.concat(F.lit(START), escaped(F.coalesce("m.role", F.lit(""))), F.lit(SEPARATOR)).alias("head"),
        escaped(F.coalesce("m.text", F.lit(""))).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    parts = F.sort_array(F.collect_list(F.struct(
        (-F.col("back")).alias("place"), "start", F.length("body").cast("long").alias("length"), "learn",
        F.concat("head", "body", F.lit(END)).alias("turn"))))
    return turns.groupBy("tree", "leaf").agg(parts.alias("parts")).select(
        "tree", "leaf", F.array_join("parts.turn", "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p.learn), lambda p: F.struct(p.start.alias("start"), p.length.alias("length"))).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    turns = F.split(formatted, r"<\|im_end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescaped(F.substring_index(t, SEPARATOR, 1).substr(F.lit(len(START) + 1), F.length(t))).alias("role"),
        unescaped(F.substring_index(t, SEPARATOR, -1)).alias("text")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations of (conv_id, turn, role, text) rows and report what can be read back from them."""
    found = format_conversations(turn_chain(rows))
    turns = read_turns(F.col("formatted"))
    learned = F.transform("learned", lambda s: unescaped(F.col("formatted").substr((s.start + 1).cast("int"), s.length.cast("int"))))
    found = found.select(F.col("tree").alias("conv_id"), "formatted", turns.alias("turns"), F.array_join(learned, "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
