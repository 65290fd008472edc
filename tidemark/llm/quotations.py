"""Conversations rebuilt from what messages quote.

Lines that start with ``>`` quote an earlier message, one level for each sign.
Every quoted line, and all that is quoted at one level, is hashed and looked up
among what earlier messages have one level higher, which gives the message it
replies to.  What stands one level deeper tells equal texts apart.  Replies are
then followed up to the first message of their conversation.  Everything is made
of DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import Workspace

_MOST_DOUBLINGS = 40
#: About as many passages as one range of message ids holds.
_RANGE_ROWS = 1_000_000


def parsed_messages(messages: DataFrame) -> DataFrame:
    """``message_id``, the message's ``own_text``, ``quote_depth`` and its ``lines``.

    ``quote_depth`` is the deepest level quoted.  ``lines`` are those that have
    words, with their level, without letter case and layout.
    """
    signs = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: F.struct(
        F.regexp_extract(line, r"^((?:\s*>)*)", 1).alias("signs"), line.alias("line")))
    lines = F.transform(signs, lambda s: F.struct(
        F.length(F.regexp_replace(s["signs"], r"\s", "")).alias("level"),
        F.substring(s["line"], F.length(s["signs"]) + 1, F.length(s["line"])).alias("line")))
    own = F.transform(F.filter("lines", lambda s: s["level"] == 0), lambda s: s["line"])
    plain = F.transform("lines", lambda s: F.struct(s["level"].alias("level"), F.lower(F.btrim(
        F.regexp_replace(s["line"], r"\s+", " "))).alias("words")))
    return messages.select(
        F.col("message_id").cast("long").alias("message_id"), lines.alias("lines")).select(
        "message_id", F.btrim(F.array_join(own, "\n"), F.lit(" \n")).alias("own_text"),
        F.array_max(F.transform("lines", lambda s: s["level"])).alias("quote_depth"),
        F.filter(plain, lambda s: s["words"] != "").alias("lines"))


def _passages(parsed: DataFrame) -> DataFrame:
    """Each line, and each level as a whole, with what stands one level deeper before it."""
    def at(level: Column) -> Column:
        return F.array_join(F.transform(F.filter(
            "lines", lambda s: s["level"] == level), lambda s: s["words"]), " ")

    def passage(whole: bool, level: Column, words: Column, deeper: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), level.alias("level"), words.alias("words"),
                        deeper.alias("deeper"))

    def line(s: Column, i: Column) -> Column:
        before = F.get("lines", i - 1)
        return passage(False, s["level"], s["words"], F.when(
            before["level"] == s["level"] + 1, before["words"]).otherwise(""))

    wholes = F.transform(F.array_distinct(F.transform("lines", lambda s: s["level"])),
                         lambda level: passage(True, level, at(level), at(level + 1)))
    return parsed.select("message_id", F.explode(F.concat(wholes, F.transform("lines", line)))
                         .alias("p")).select("message_id", "p.*")


def _keyed(passages: DataFrame, level: Column) -> DataFrame:
    """A hash of each passage at ``level``, and one together with what stands deeper."""
    keys = F.array(F.struct(F.lit(False).alias("placed"), F.lit("").alias("deeper")),
                   F.struct(F.lit(True).alias("placed"), F.col("deeper").alias("deeper")))
    return passages.withColumn("k", F.explode(F.filter(
        keys, lambda k: ~k["placed"] | (k["deeper"] != "")))).select(
        "message_id", "level", "whole", "k.placed", F.length("words").alias("size"),
        F.sha2(F.concat_ws("\n", F.col("whole").cast("string"), level.cast("string"), "words",
                           "k.deeper"), 256).alias("key"))


def _latest_before(said: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with the latest earlier message that has the same ``key``, if there is one.

    A passage that very many messages share is cut into ranges of message ids; a range
    that begins without such a message takes the last one of the ranges before it.
    """
    least, most, rows = said.agg(F.min("message_id"), F.max("message_id"), F.count("*")).first()
    width = max(1, ((most or 0) - (least or 0)) // (1 + rows // _RANGE_ROWS))
    part = F.floor(F.col("message_id") / width)
    said, quoted = said.withColumn("part", part), quoted.withColumn("part", part)
    ends = said.groupBy("key", "part").agg(F.max("message_id").alias("last"))
    parts = quoted.select("key", "part").distinct().join(ends, ["key", "part"], "full")
    carried = parts.withColumn("carried", F.max("last").over(Window.partitionBy("key").orderBy(
        "part").rowsBetween(Window.unboundedPreceding, -1))).select("key", "part", "carried")
    both = quoted.withColumn("said", F.lit(None).cast("long")).unionByName(said.select(
        "key", "part", "message_id", F.col("message_id").alias("said")), allowMissingColumns=True)
    # Ids up to the one before: a message does not quote itself.
    before = Window.partitionBy("key", "part").orderBy("message_id").rangeBetween(
        Window.unboundedPreceding, -1)
    return both.withColumn("near", F.max("said").over(before)).filter("said is null").join(
        carried, ["key", "part"]).withColumn("replies_to", F.coalesce("near", "carried")).filter(
        "replies_to is not null")


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotations, placed in its conversation.

    Takes ``message_id, text``; ids grow with time.  Returns ``message_id,
    conversation_id, position, replies_to, quote_depth, own_text``:
    ``conversation_id`` is the first message's id, ``position`` the number of
    replies in between.  A quotation may be trimmed or answered in parts.  A message
    that quotes several replies to the one it shares most with.  If several say the
    same and quote the same before it, the latest one counts; a quotation that no
    earlier message says links to nothing.  Null and
    empty texts link to nothing; rows without an id are left out, and of rows
    that repeat an id one stays.
    """
    space = Workspace(messages.sparkSession, "quotations")
    parsed = space.store(parsed_messages(messages).filter("message_id is not null").groupBy(
        "message_id").agg(F.min(F.struct(
            "own_text", "quote_depth", "lines")).alias("m")).select(
        "message_id", "m.*"), "messages")
    passages = _passages(parsed)
    said = space.store(_keyed(passages, F.col("level")).select("key", "message_id").distinct(),
                       "said")
    quoted = space.store(_keyed(passages.filter("level > 0"), F.col("level") - 1), "quoted")
    shared = _latest_before(said, quoted).groupBy(
        "message_id", "level", "placed", "whole", "replies_to").agg(F.sum("size").alias("size"))
    best = shared.groupBy("message_id").agg(F.max(F.struct(
        (-F.col("level")).alias("near"), "placed", "whole", "size", "replies_to")).alias("best"))
    links = space.store(parsed.select("message_id").join(best, "message_id", "left").select(
        "message_id", "best.replies_to"), "links")
    # Each round doubles the distance that a message looks back, until it sees the first one.
    reach = space.store(links.select(
        "message_id", F.coalesce("replies_to", "message_id").alias("up"),
        F.col("replies_to").isNotNull().cast("long").alias("steps")), "reach-0")
    placed, moving = reach.filter("steps = 0"), reach.filter("steps > 0")
    for i in range(1, _MOST_DOUBLINGS):
        further = placed.unionByName(moving).filter("steps > 0").select(
            F.col("message_id").alias("up"), F.col("up").alias("top"), F.col("steps").alias("more"))
        following = space.store(moving.join(further, "up", "left").select(
            "message_id", F.coalesce("top", "up").alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("more").isNotNull().alias("moved")), f"reach-{i}")
        placed = placed.unionByName(following.filter("not moved").drop("moved"))
        moving = following.filter("moved").drop("moved")
        if moving.isEmpty():
            break
    reach = placed
    return parsed.drop("lines").join(links, "message_id").join(reach, "message_id").select(
        "message_id", F.col("up").alias("conversation_id"), F.col("steps").alias("position"),
        "replies_to", "quote_depth", "own_text")
