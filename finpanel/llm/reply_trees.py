"""Reply trees: the best branches of threaded conversations, formatted as training text."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.storage import stored

TURN, END = "### ", "</turn>"
TURNS = "array<struct<role:string,text:string>>"
FORMATTED = "struct<formatted:string,loss_spans:array<struct<start:long,stop:long>>>"


def escape(text: str) -> str:
    """The text without any control string; `unescape` gives it back exactly."""
    return text.replace("\\", "\\\\").replace(TURN, "##\\# ").replace(END, "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: list[dict], trained: str = "assistant") -> dict:
    """`### role: text</turn>` a line for each turn, and the spans of the texts that a model is trained on."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = f"{TURN}{escape(turn['role'] or '').replace(':', chr(92) + ':')}: "
        text = escape(turn["text"] or "")
        if turn["role"] == trained:
            spans.append({"start": at + len(head), "stop": at + len(head) + len(text)})
        parts.append(f"{head}{text}{END}\n")
        at += len(parts[-1])
    return {"formatted": "".join(parts), "loss_spans": spans}


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    bodies = (part.removeprefix("\n").removeprefix(TURN) for part in formatted.split(END)[:-1])
    found = (re.match(r"((?:\\.|[^\\:])*): (.*)", body, re.S) for body in bodies)
    return [(unescape(m[1]), unescape(m[2])) for m in found]


def formatted(turns: Column, trained: str = "assistant") -> Column:
    @F.arrow_udf(FORMATTED)
    def run(conversations: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.array([format_turns(x, trained) for x in conversations.to_pylist()], pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(span))]))

    return run(turns.cast(TURNS))


def threaded(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages of plain conversations, each a reply to the one before it.

    Rows lie in the order of their turns, null first; ties by role, then text.
    """
    order = Window.partitionBy(conv_col).orderBy(turn_col, role_col, text_col)
    number = F.row_number().over(order)
    return rows.select(F.col(conv_col).alias("conv_id"), number.alias("message_id"), F.nullif(number - 1, F.lit(0)).alias("parent_id"), F.lit(0.0).alias("score"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))


def conversations(messages: DataFrame, most: int = 1, trained: str = "assistant") -> DataFrame:
    """The `most` best root-to-leaf paths of each conversation, each as one formatted text.

    `messages` has conv_id, message_id (unique in its conversation), parent_id, score, role
    and text. Paths are ranked by the sum of their messages' scores, a null score being 0;
    ties go to the smaller leaf. A message whose parent is missing is a root. Messages that
    reply to each other in a circle have no root and are in no path. Null texts and roles
    are empty.

    Self-joins double how far each message sees towards its root: after n of them it knows
    its ancestor 2**n steps up and the scores in between. The same steps, from the chosen
    leaves, then list their paths. No join gathers a conversation; only the formatted text,
    which is one value, does.

    Columns: conv_id, path (rank, from 1), n_turns, formatted, loss_spans (code points).
    """

    def node(column: str) -> Column:
        return F.to_json(F.struct("conv_id", F.col(column).alias("id")))

    nodes = messages.select("conv_id", node("message_id").alias("node"), F.when(F.col("parent_id").isNotNull(), node("parent_id")).alias("said_parent"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select(F.col("node").alias("up"))
    steps = [stored(nodes.join(known, F.col("said_parent") == F.col("up"), "left").select("conv_id", "node", "up", "score"), "reply-steps")]
    leaves = steps[0].join(steps[0].select(F.col("up").alias("node")), "node", "left_anti").select("node")
    reach, total = 1, steps[0].count()
    while reach < total and not steps[-1].where("up is not null").isEmpty():
        further = steps[-1].select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        steps.append(stored(steps[-1].join(further, "up", "left").select("conv_id", "node", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score")), "reply-steps"))
        reach *= 2

    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.length("node"), "node")
    ranked = steps[-1].where("up is null").join(leaves, "node").withColumn("path", F.row_number().over(best)).where(F.col("path") <= most)
    on_path = ranked.select("path", "node", F.lit(0).cast("long").alias("height"))
    for n, step in enumerate(steps[:-1]):
        higher = on_path.join(step.where("up is not null").select("node", "up"), "node").select("path", F.col("up").alias("node"), (F.col("height") + 2**n).alias("height"))
        on_path = stored(on_path.union(higher), "reply-paths")

    said = messages.select("conv_id", node("message_id").alias("node"), "role", "text").join(on_path, "node")
    turns = F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("depth"), "role", "text")))
    paths = said.groupBy("conv_id", "path").agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return paths.withColumn("output", formatted(F.col("turns"), trained)).select("conv_id", "path", F.size("turns").cast("long").alias("n_turns"), "output.*")
