"""Format reply trees of messages as conversations for training.

Messages name the one they reply to, so a thread is a tree: every path from its
first message to one without replies is a possible conversation. Paths are
found by self-joins that double their reach each time, so a thread of a
thousand replies takes ten joins. Branches rank by the scores along their path,
and the best ones of each tree are written out with a chat template.

No step gathers a tree or a long conversation in one task: a conversation
of more than ``TURNS`` messages goes on in further rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.sequence import with_neighbor
from cartwheel.session import checkpoint_root

#: Messages in one row of output.
TURNS = 1000
#: Separates a special string in a text, so that tokenizers don't take it for one.
JOINER = "\u2060"


@dataclass(frozen=True)
class Template:
    """How a turn is written: begin, role, middle, text, end.

    Texts and roles may hold these marks, or ``special`` strings of common chat
    formats. Such a string gets a word joiner after its first character, one
    more than it already has; taking one away restores the text. No mark may
    hold another one.
    """

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    special: tuple[str, ...] = ("<s>", "</s>", "<|endoftext|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        marks = {self.begin, self.middle, self.end, *self.special}
        if any(a[0] + b[1:] in a[1:] for a in marks for b in marks):
            raise ValueError("a mark of the template holds another one")

    @property
    def _marks(self) -> tuple[str, str]:
        """Patterns of first characters, and of what may follow them."""
        marks = (self.begin, self.middle, self.end, *self.special)
        return ("[" + "".join(sorted({re.escape(m[0]) for m in marks})) + "]",
                "(?:" + "|".join(sorted({re.escape(m[1:]) for m in marks})) + ")")

    def escaped(self, text: Column) -> Column:
        first, rest = self._marks
        return F.regexp_replace(text, f"({first})(?={JOINER}*{rest})", f"$1{JOINER}")

    def unescape(self, text: str) -> str:
        first, rest = self._marks
        return re.sub(f"({first}){JOINER}(?={JOINER}*{rest})", r"\1", text)

    def read(self, text: str) -> list[tuple[str, str]]:
        """Roles and texts of the turns in a formatted text."""
        turn = "(.*?)".join(map(re.escape, (self.begin, self.middle, self.end)))
        return [(self.unescape(role), self.unescape(said)) for role, said in re.findall(turn, text, re.DOTALL)]


def replies(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as messages, each a reply to the one before.

    Needs conv_id, turn, role and text. Rows of one conversation follow by turn,
    then role and text, nulls first; repeated rows are repeated messages. Returns
    tree, id, parent, role, text and score (null).
    """
    checkpoint_root(conversations.sparkSession)
    rows = conversations.select(F.col("conv_id").alias("tree"), "turn", F.col("role").cast("string").alias("role"),
                                F.col("text").cast("string").alias("text"))
    # Ids follow the order of the rows; each range of that order has its own block of 2**33 ids.
    rows = (rows.orderBy("tree", "turn", "role", "text").withColumn("id", F.monotonically_increasing_id())
            .drop("turn").checkpoint())
    # Null trees are one tree, but would not join.
    key = F.coalesce(F.col("tree").cast("string"), F.lit(""))
    links = with_neighbor(rows.select(key.alias("key"), "id"), ["key"], "id", ["id"], "prev", "prev_", 33)
    return (rows.join(links.select("id", F.col("prev_id").alias("parent")), "id")
            .select("tree", "id", "parent", "role", "text", F.lit(None).cast("double").alias("score")))


def _climbs(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Each message's ancestors 1, 2, 4, ... replies up, and the way to the first message.

    The first tables have id and up, for messages with such an ancestor only.
    The last has id, steps and score: number and summed scores of the messages
    from the first one to this. Messages that reply to each other in a circle
    are missing there.
    """
    known = messages.select(F.col("id").alias("up"))
    state = (messages.join(known, F.col("parent") == F.col("up"), "left")
             .select("id", "up", F.lit(1).cast("long").alias("steps"), F.coalesce("score", F.lit(0.0)).alias("score"))
             .checkpoint())
    done, live, climbs, reach, total = state.where("up is null"), state.where("up is not null"), [], 1, state.count()
    while reach <= total and not live.isEmpty():
        climbs.append(live.select("id", "up"))
        above = done.unionByName(live).select(
            F.col("id").alias("via"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("score").alias("gain"))
        state = (live.join(above, F.col("up") == F.col("via"))
                 .select("id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
                         (F.col("score") + F.col("gain")).alias("score")).checkpoint())
        done, live = done.unionByName(state.where("up is null")), state.where("up is not null")
        reach *= 2
    return climbs, done.drop("up")


def paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The messages of each path from a tree's first message to one without replies.

    Needs tree, id, parent and score. With ``branches``, only the paths with the
    highest mean score stay, so many per tree (of equal ones, those with the
    smallest last id). Returns tree, path (id of the last message), path_score,
    position (from 0) and id.
    """
    climbs, ways = _climbs(messages)
    answered = messages.select(F.col("parent").alias("answered")).where("answered is not null").distinct()
    leaves = (ways.join(answered, F.col("id") == F.col("answered"), "left_anti")
              .join(messages.select("tree", F.col("id").alias("of")), F.col("id") == F.col("of"))
              .select("tree", F.col("id").alias("path"), (F.col("score") / F.col("steps")).alias("path_score"),
                      (F.col("steps") - 1).alias("position"), "id"))
    if branches is not None:
        best = Window.partitionBy("tree").orderBy(F.desc("path_score"), "path")
        leaves = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches).drop("place")
    found = leaves.checkpoint()
    for number, climb in reversed(list(enumerate(climbs))):
        # The ancestor 2**number replies above each message found so far.
        up = climb.select(F.col("id").alias("via"), "up")
        above = (found.where(F.col("position") >= 2**number).join(up, F.col("id") == F.col("via"))
                 .select("tree", "path", "path_score", (F.col("position") - 2**number).alias("position"), F.col("up").alias("id")))
        found = found.unionByName(above.checkpoint())
    return found


def formatted(messages: DataFrame, template: Template = Template(), branches: int | None = None,
              learn: tuple[str, ...] = ("assistant",), turns: int = TURNS) -> DataFrame:
    """Conversations written with a template, with the parts that a model should learn.

    Needs tree, id, parent, role, text and score; other columns are ignored. Ids
    must be unique over all trees; of rows that repeat one, the first by parent,
    role and text counts. A message whose parent is missing starts a path;
    messages that reply to each other in a circle are on none. Null roles and
    texts are written as empty, null scores count as 0.

    Returns tree, path (id of the last message), path_score, part (0, and more
    for conversations of over ``turns`` messages), text, and loss: begin and end,
    in characters of this text, of each message whose role is in ``learn``.
    """
    checkpoint_root(messages.sparkSession)
    kinds = dict(messages.dtypes)
    first = F.min(F.struct("tree", "parent", F.col("role").cast("string").alias("role"),
                           F.col("text").cast("string").alias("text"), F.col("score").cast("double").alias("score")))
    messages = (messages.where("id is not null").groupBy("id").agg(first.alias("m")).select("id", "m.*")
                .withColumn("tree", F.col("tree").cast(kinds["tree"])).checkpoint())
    turn = messages.select(
        F.col("id").alias("of"),
        F.concat(F.lit(template.begin), template.escaped(F.coalesce("role", F.lit(""))), F.lit(template.middle)).alias("head"),
        template.escaped(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role").isin(*learn), F.lit(False)).alias("learnt"))
    size = F.length("head") + F.length("body") + len(template.end)
    before = Window.partitionBy("path", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    rows = (paths(messages, branches).join(turn, F.col("id") == F.col("of"))
            .withColumn("part", F.floor(F.col("position") / turns))
            .withColumn("size", size.cast("long"))
            .withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head"))
            .groupBy("path", "part").agg(
                F.first("tree").alias("tree"), F.first("path_score").alias("path_score"),
                F.sort_array(F.collect_list(F.struct(
                    "position", F.concat("head", "body", F.lit(template.end)).alias("text"), "learnt", "begin",
                    (F.col("begin") + F.length("body")).alias("end")))).alias("turns")))
    loss = F.transform(F.filter("turns", lambda t: t["learnt"]),
                       lambda t: F.struct(t["begin"].alias("begin"), t["end"].alias("end")))
    return rows.select("tree", "path", "path_score", "part", F.array_join("turns.text", "").alias("text"), loss.alias("loss"))


def digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """What can be read back from formatted conversations, as digests.

    Compare them with those of the messages to check a written corpus. Takes the
    result of ``formatted`` and returns one row per path: tree, path, n_turns,
    turns_sha256 (of each turn's role and text, a line feed after both),
    loss_chars and loss_sha256 (of the texts to learn, one after the other) and
    formatted_chars. The parts of a long conversation pass through one task one
    by one, so their number doesn't matter.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or now["path"] != row["path"]:
                    if now is not None:
                        done.append(now)
                    now = {"tree": row["tree"], "path": row["path"], "n_turns": 0, "turns_sha256": hashlib.sha256(),
                           "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for turn in template.read(row["text"]):
                    now["n_turns"] += 1
                    now["turns_sha256"].update("".join(f"{said}\n" for said in turn).encode())
                for span in row["loss"]:
                    learnt = template.unescape(row["text"][span["begin"]:span["end"]])
                    now["loss_chars"] += len(learnt)
                    now["loss_sha256"].update(learnt.encode())
                now["formatted_chars"] += len(row["text"])
            yield _finished(done, batch)
        if now is not None:
            yield _finished([now], batch)

    def _finished(rows: list[dict], like: pa.RecordBatch) -> pa.RecordBatch:
        rows = [{k: v.hexdigest() if k.endswith("sha256") else v for k, v in row.items()} for row in rows]
        kinds = {"tree": like.schema.field("tree").type, "path": like.schema.field("path").type}
        names = ["tree", "path", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[n] for row in rows],
                      kinds.get(n, pa.string() if n.endswith("sha256") else pa.int64())) for n in names], names)

    kinds = dict(conversations.dtypes)
    return (conversations.select("tree", "path", "part", "text", "loss").repartition("path")
            .sortWithinPartitions("path", "part").mapInArrow(
                read, f"tree {kinds['tree']}, path {kinds['path']}, n_turns long, turns_sha256 string, "
                      "loss_chars long, loss_sha256 string, formatted_chars long"))
