"""Chat formatting: conversations become training texts of which only the assistant's words count for the loss.

A conversation's turns are gathered, put in order, and neighbouring turns of one
role share a block.  The text is a list of segments; each says whether its tokens
count for the loss.  Markers stand in segments of their own, and a text that
holds something like a marker is escaped, so no turn can forge another and every
turn can be read back from the text alone.  All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Make ``<|`` impossible: ``<``, any number of backslashes and ``|`` gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _one_line(role: Column) -> Column:
    """An escaped role without line breaks, which end the header: each becomes ``<n``, where ``<n`` gets a backslash."""
    return F.replace(F.regexp_replace(escape(role), r"<(\\*)n", r"<\\$1n"), F.lit("\n"), F.lit("<n"))


def _role(header: Column) -> Column:
    return unescape(F.regexp_replace(F.replace(header, F.lit("<n"), F.lit("\n")), r"<\\(\\*)n", "<$1n"))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation with ``segments``, an array of (text, loss).

    Turns are put in order by number, then role, then text; null numbers come last.
    Null roles and texts count as empty, repeated rows are turns of their own, and
    rows with a null id make one conversation.  A conversation is one value, so it
    has to fit in a task's memory.  Other columns are left out.
    """
    turn, role, text = F.col(f"`{turn_column}`"), F.col(f"`{role_column}`"), F.col(f"`{text_column}`")
    row = F.struct(turn.isNull().alias("last"), turn.alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(f"`{id_column}`")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def begins(t: Column, i: Column) -> Column:
        """The place of a turn that follows one of another role."""
        return F.when((i == 0) | (F.get("turns", i - 1)["role"] != t["role"]), i + 1)

    starts = sorted_turns.withColumn("starts", F.filter(F.transform("turns", begins), lambda i: i.isNotNull()))

    def block(start: Column, i: Column) -> Column:
        return F.slice("turns", start, F.coalesce(F.get("starts", i + 1), F.size("turns") + 1) - start)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(own: Column) -> Column:
        """Header, texts parted by markers, and end of a block."""
        role, no = own[0]["role"], F.lit(False)
        texts = F.transform(own, lambda t, i: F.array(
            segment(F.when(i == 0, F.concat(F.lit(START), _one_line(role), F.lit("\n"))).otherwise(F.lit(NEXT)), no),
            segment(escape(t["text"]), role == LEARNED_ROLE),
        ))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END + "\n"), no)))

    blocks = starts.select(id_column, F.transform("starts", block).alias("blocks"))
    return blocks.select(id_column, F.flatten(F.transform("blocks", written)).alias("segments"))


def joined(texts: Column) -> Column:
    return F.array_join(texts, "")


def full_text(segments: Column) -> Column:
    """The formatted text, as a model reads it."""
    return joined(segments["text"])


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped."""
    return joined(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text, in order."""
    blocks = F.split(text, r"<\|im_end\|>\n", -1)

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(START) + 1, 2**31 - 1), "\n", 2)
        return F.transform(F.split(parts[1], r"<\|im_next\|>", -1), lambda t: F.struct(_role(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations finds: turns, text that counts for the loss, and length."""
    formatted = format_conversations(turns).select("conv_id", full_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
    found = formatted.withColumn("turns", read_turns(F.col("text")))
    told = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )
