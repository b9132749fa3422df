"""Chat conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each window repeats the system turn and the last few turns before its span;
the loss mask covers only assistant turns that are new, so each is a target
exactly once.  A turn is written as

    <|im_start|>role
    text<|im_end|>

and control strings inside texts are escaped: ``<|`` gets a backslash in the
middle, or one more if it has some, which reading takes out again.
"""

import hashlib
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlake.llm.storage import materialise
from trafficlake.llm.words import word_encoder

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _turns(table: DataFrame, path: str, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns in order: ``key`` of the conversation, ``position``, ``begin``
    (tokens of its turns before), ``tokens``, ``role`` and ``message``.

    All turns are sorted together, so a conversation of any length is spread
    over tasks; running sums are made per task and then put end to end.
    """
    key = F.concat(F.when(F.col(conversation).isNull(), "-").otherwise("+"),
                   F.coalesce(F.col(conversation).cast("string"), F.lit("")))
    speaker = F.translate(F.coalesce(F.col(role).cast("string"), F.lit("")), "\n", " ")
    rows = table.select(key.alias("key"), F.col(turn).alias("turn"), speaker.alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["key", "turn", "role", "text"]

    def run(batches):
        encoder, task = word_encoder(path), TaskContext.get().partitionId()
        last, position, total = None, 0, 0
        for batch in batches:
            places = []
            for key, ids in zip(batch["key"].to_pylist(), encoder.encode(batch["message"])):
                if key != last:
                    last, position, total = key, 0, 0
                position += 1
                places.append((position, total, len(ids)))
                total += len(ids)
            columns = np.array(places, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, columns), pa.array([task] * len(batch), pa.int32())],
                ["key", "role", "message", "position", "begin", "tokens", "task"])

    message = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(END))
    parts = materialise(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "role", message.alias("message"))
        .mapInArrow(run, "key string, role string, message string, position long, begin long, tokens long, task int"),
        "turns")
    before = Window.partitionBy("key").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = materialise(parts.groupBy("key", "task").agg(
        F.max("position").alias("turns"), F.sum("tokens").alias("size")).select(
        "key", "task", F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("size")), "turn-sums")
    return parts.join(shift, ["key", "task"]).select(
        "key", "role", "message", "tokens", (F.col("position") + F.col("turns")).alias("position"),
        (F.col("begin") + F.col("size")).alias("begin"))


def format_windows(table: DataFrame, path: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS,
                   conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per window: the conversation's id, ``window`` (ascending),
    ``text``, ``new_from`` (characters of repeated turns before the new ones)
    and ``targets`` (``begin`` and ``end`` of each text under the loss mask).

    A window has at most ``budget`` tokens unless its system turn or a single
    turn has more than fit.  Null texts and roles count as empty; turns with
    equal numbers are ordered by role and text, and repeated rows all stay.
    """
    turns = materialise(_turns(table, path, conversation, turn, role, text), "ordered-turns")
    system = (F.col("position") == 1) & (F.lower("role") == "system")
    prompts = materialise(turns.where(system).select("key", "message", F.col("tokens").alias("prompt")), "prompts")
    # Turns of up to half the room that begin in the same half fit together; a
    # longer one gets a window of its own, after them.
    half = F.greatest(F.lit(budget - history) - F.coalesce("prompt", F.lit(0)), F.lit(budget // 4)) / 2
    placed = (turns.join(prompts.select("key", "prompt"), "key", "left").withColumn(
        "window", (F.floor(F.col("begin") / half) * 2 + (F.col("tokens") > half).cast("int")).cast("long")))
    placed = materialise(placed, "placed-turns")
    following = F.lead("window").over(Window.partitionBy("key").orderBy("window"))
    spans = materialise(placed.groupBy("key", "window").agg(F.max(F.col("begin") + F.col("tokens")).alias("end"))
                        .withColumn("following", following), "spans")

    columns = ["key", "window", "position", "role", "message"]
    repeated = (placed.where(~system).join(spans, ["key", "window"])
                .where(F.col("following").isNotNull() & (F.col("end") - F.col("begin") <= history))
                .withColumn("window", F.col("following")).select(*columns, F.lit(1).alias("kind")))
    prompted = (spans.join(placed.where(system).select("key", F.col("window").alias("own"), "position", "role", "message"), "key")
                .where("window != own").select(*columns, F.lit(0).alias("kind")))
    pieces = placed.select(*columns, F.lit(2).alias("kind")).unionByName(repeated).unionByName(prompted)

    size = F.length("message")
    earlier = Window.partitionBy("key", "window").orderBy("kind", "position").rowsBetween(Window.unboundedPreceding, -1)
    head = F.length(F.concat(F.lit(START), escape(F.col("role")), F.lit("\n")))
    begin = F.coalesce(F.sum(size).over(earlier), F.lit(0)).cast("long")
    target = F.when((F.col("kind") == 2) & (F.lower("role") == "assistant"), F.struct(
        (F.col("at") + head).alias("begin"), (F.col("at") + size - len(END)).alias("end")))
    windows = pieces.withColumn("at", begin).groupBy("key", "window").agg(
        F.array_sort(F.collect_list(F.struct("at", "position", "message"))).alias("turns"),
        F.min(F.when(F.col("kind") == 2, F.col("at"))).alias("new_from"),
        F.array_sort(F.collect_list(target)).alias("targets"))
    kind = table.schema[conversation].dataType.simpleString()
    id = F.when(F.col("key") != "-", F.substring("key", 2, 1 << 30)).cast(kind)
    return windows.select(id.alias(conversation), "window", F.array_join("turns.message", "").alias("text"),
                          "new_from", "targets")


def read_windows(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What a reader finds in the windows of each conversation: its id,
    ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed of
    each new turn), ``loss_chars`` and ``loss_sha256`` (of the text under the
    loss mask, unescaped) and ``formatted_chars``.

    Windows are read one after the other; no more than one is held.
    """
    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for id, own in groupby(rows, key=lambda row: row["id"]):
            turns, loss, count, masked, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in own:
                text = row["text"]
                size += len(text)
                for role, said in TURN.findall(text, row["new_from"]):
                    count += 1
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for target in row["targets"]:
                    said = unescape(text[target["begin"]:target["end"]])
                    masked += len(said)
                    loss.update(said.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([id], kind), pa.array([count]), pa.array([turns.hexdigest()]), pa.array([masked]),
                 pa.array([loss.hexdigest()]), pa.array([size])],
                ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    rows = windows.withColumnRenamed(conversation, "id")
    name = rows.schema["id"].dataType.simpleString()
    kind = rows.select("id").limit(0).toArrow().schema.field("id").type
    return (rows.repartition("id").sortWithinPartitions("id", "window").mapInArrow(
        run, f"id {name}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long").withColumnRenamed("id", conversation))
