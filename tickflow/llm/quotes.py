"""Chat formatting for messages that quote each other, as in mail and forum threads.

Quoted lines carry one ``>`` per level. What a message quotes at one level is a
passage; it is traced to the message that wrote just these lines, or else line by
line. This orders the messages by reply; the quotes themselves are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.shared import checkpointed

TURNS = 256  # neighbouring turns whose equal lines are compared one by one
_QUOTE_MARKS = r"^\s*(?:>\s*)+"
_WROTE_LINE = r"(?:wrote|schrieb|a écrit|escribió)\s*:\s*$"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as structs of quote ``level`` (0: own words), ``line`` without marks and ``same`` (its hash).

    Case, punctuation and runs of blanks don't matter for the hash; it is null
    for lines without a letter or digit. A line that only says who wrote the
    quote after it has level null.
    """

    def parse(pair: Column) -> Column:
        line = pair["line"]
        marks = F.regexp_extract(line, _QUOTE_MARKS, 0)
        plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _QUOTE_MARKS, "")), r"[^\p{L}\p{N}]+", " "))
        quote_follows = F.coalesce(pair["after"].rlike(_QUOTE_MARKS), F.lit(False))
        attribution = (marks == "") & quote_follows & line.rlike(_WROTE_LINE)
        return F.struct(
            F.when(~attribution, F.length(marks) - F.length(F.replace(marks, F.lit(">")))).alias("level"),
            F.regexp_replace(line, _QUOTE_MARKS, "").alias("line"),
            F.when(plain != "", F.xxhash64(plain)).alias("same"),
        )

    # each line beside the next one; the text is split once
    split = F.transform(F.array(F.split(text, "\n")), lambda lines: F.arrays_zip(lines.alias("line"), F.slice(lines, 2, F.size(lines)).alias("after")))
    return F.transform(F.flatten(split), parse)


def latest_writers(quotes: DataFrame, own: DataFrame) -> DataFrame:
    """``quotes`` with ``writer``, the last turn before theirs that wrote what they quote; others are left out.

    Both have ``conv_id``, ``turn`` and ``same``. Only turns of one block are
    compared with each other. What earlier blocks wrote comes from one row per block.
    """
    keys, block = ["conv_id", "same"], F.floor(F.col("turn") / TURNS)
    quotes = quotes.withColumn("block", block)
    written = own.select(*keys, F.col("turn").alias("writer"), block.alias("block")).distinct()
    blocks = written.unionByName(quotes.select(*keys, F.lit(None).cast("bigint").alias("writer"), "block"))
    blocks = blocks.groupBy(*keys, "block").agg(F.max("writer").alias("last"))
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select(*keys, "block", F.max("last").over(before).alias("earlier"))
    near = (
        quotes.select(*keys, "turn", "block")
        .distinct()
        .join(written, [*keys, "block"])
        .where("writer < turn")
        .groupBy(*keys, "turn")
        .agg(F.max("writer").alias("near"))
    )
    found = quotes.join(earlier, [*keys, "block"]).join(near, [*keys, "turn"], "left")
    return found.withColumn("writer", F.coalesce("near", "earlier")).where("writer is not null").drop("block", "near", "earlier")


def quoted_turns(lines: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``quoted``, the earlier turn that each message quotes.

    At the shallowest level with a known writer, a passage that one message
    wrote as a whole decides. Where there is none, every line votes for its last
    writer, and counts less the more messages wrote it.
    """
    message = ["conv_id", "turn", "row", "level"]
    in_order = F.sort_array(F.collect_list(F.struct("at", "same")))
    passages = lines.groupBy(*message).agg(F.xxhash64(F.transform(in_order, lambda line: line["same"])).alias("same"))
    whole = latest_writers(passages.where("level > 0"), passages.where("level = 0"))
    own = lines.where("level = 0")
    rarity = own.groupBy("conv_id", "same").agg(F.expr("1000000 div count(distinct turn)").alias("weight"))
    single = latest_writers(lines.where("level > 0").select("conv_id", "turn", "level", "same"), own).join(rarity, ["conv_id", "same"])
    votes = single.groupBy("conv_id", "turn", "level", "writer").agg(F.sum("weight").alias("weight"))
    found = whole.select("conv_id", "turn", "level", "writer", F.lit(True).alias("whole"), F.lit(0).cast("bigint").alias("weight"))
    found = found.unionByName(votes.withColumn("whole", F.lit(False)))
    best = F.max(F.struct(-F.col("level"), "whole", "weight", "writer"))
    return found.groupBy("conv_id", "turn").agg(best["writer"].alias("quoted"))


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, with the message that each one answers.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. A message
    answers the earlier one that it quotes (see :func:`quoted_turns`), so a reply
    to a missing message joins the thread that this one quoted. Without such a
    quote it answers the turn just before it, if
    there is one. Returns, per message: ``conv_id``, ``turn``, ``role``, ``text`` (own lines only),
    ``reply_to``, ``thread`` (the turn that began its chain of replies),
    ``depth`` in that chain, and ``chat`` (role and text as a training turn).
    Ordered by thread, depth and turn, every reply follows what it answers.

    Repeated rows count once; different rows with one conversation and turn
    all stay and share their place. Messages without a turn stand alone, a null
    text counts as empty and a null role as ``user``.
    """
    clean = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    parsed = checkpointed(clean.distinct().withColumn("lines", quoted_lines(F.col("text"))))
    known = parsed.where("turn is not null").select("conv_id", "turn").distinct()
    numbered = parsed.where("turn is not null").select("conv_id", "turn", F.xxhash64("role", "text").alias("row"), F.posexplode("lines").alias("at", "line"))
    lines = numbered.select("conv_id", "turn", "row", "at", "line.level", "line.same").where("same is not null and level is not null")
    answered = quoted_turns(lines)
    before = known.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("turn").alias("previous"))
    keys = ["conv_id", "turn"]
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    linked = (
        parsed.join(answered, keys, "left")
        .join(before, keys, "left")
        .select(*keys, "role", F.trim(own).alias("text"), F.coalesce("quoted", "previous").alias("reply_to"))
    )
    linked = checkpointed(linked)
    chains = _chains(linked.where("turn is not null").select("conv_id", "turn", "reply_to").distinct())
    chat = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("\n"))
    return linked.join(chains, keys, "left").select(
        *keys, "role", "text", "reply_to", F.col("top").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), chat.alias("chat")
    )


def _chains(links: DataFrame) -> DataFrame:
    """The first message of each chain of replies and the distance to it.

    Every round doubles how far the open messages see, so a chain of a thousand
    replies takes ten rounds. Messages that see their first one leave the
    rounds, each of which is joined by message and checkpointed.
    """
    keys = ["conv_id", "turn"]
    begins = F.col("reply_to").isNull()
    done = checkpointed(links.where(begins).select(*keys, F.col("turn").alias("top"), F.lit(0).cast("long").alias("depth")))
    open_ = checkpointed(links.where(~begins).select(*keys, F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("depth")))
    while not open_.isEmpty():
        seen = done.withColumn("ends", F.lit(True)).union(open_.withColumn("ends", F.lit(False)))
        above = seen.toDF("conv_id", "top", "next", "more", "ends")
        further = checkpointed(
            open_.join(above, ["conv_id", "top"]).select(
                *keys, F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "ends"
            )
        )
        done = done.union(further.where("ends").drop("ends"))
        open_ = further.where("not ends").drop("ends")
    return done


def conversation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in reply order, without quotes."""
    return reply_order(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))
