"""Dialogues as training texts, once from the point of view of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.llm.running_totals import running_totals
from viewtrend.session import Scratch

SYSTEM = "system"

# Turns in one text; a longer dialogue continues in further texts.
MAX_TURNS = 500


def _plain(text: Column) -> Column:
    """Text that can't open or close a turn by itself: its control marks are broken by a blank."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def rotate_perspectives(
    turns: DataFrame, max_turns: int = MAX_TURNS, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant.

    The others appear as users with their names, system turns as they are.  A turn reads
    ``<|im_start|>assistant\\n...<|im_end|>\\n``, ``<|im_start|>user name=...\\n...`` or
    ``<|im_start|>system\\n...``; such marks inside texts and names are broken by a blank.

    Result, one row per conversation, participant and part: the conversation's id, perspective,
    part (from 0; dialogues of more than ``max_turns`` turns continue in further parts), turns,
    text, and mask: the (start, end) character ranges to train on, which are the participant's
    own words with the closing mark.  The dialogue's first system turn also opens every later part
    (``turns`` does not count it there), so no part loses its instructions.

    Turns are ordered by number, those with equal numbers by speaker and text; repeated rows stay.
    NULL texts are empty turns.  Turns without a speaker are users without a name and give no
    perspective, nor does the system.  A conversation with no participant gives no row.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.col(speaker).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.lit(1).cast("long").alias("one"),
    )
    scratch = Scratch(turns.sparkSession, "chat")
    numbered = scratch.save(running_totals(rows, ["conversation", "turn", "speaker", "text"], {"one": "row"}, scratch), "numbered")

    # The place in a conversation comes from the running count, so a huge one is not gathered.
    starts = numbered.groupBy("conversation").agg(F.min("row").alias("start"))
    people = numbered.where(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("perspective")).distinct()
    frames = starts.withColumnRenamed("conversation", "c").join(people, F.col("c").eqNullSafe(people["conversation"])).drop("conversation")
    seen = numbered.join(frames, F.col("conversation").eqNullSafe(F.col("c"))).drop("c")
    place = F.col("row") - F.col("start")
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    name = F.regexp_replace(_plain(F.col("speaker")), r"[\r\n]+", " ")
    head = (
        F.when(own, F.lit("assistant"))
        .when(F.col("speaker") == SYSTEM, F.lit(SYSTEM))
        .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), name), F.lit(""))))
    )
    seen = seen.select(
        "conversation",
        "perspective",
        F.floor(place / max_turns).cast("int").alias("part"),
        place.alias("place"),
        own.alias("own"),
        F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"),
        F.concat(_plain(F.col("text")), F.lit("<|im_end|>")).alias("body"),
    )
    before = Window.partitionBy("conversation", "perspective", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("head") + F.char_length("body") + 1
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.char_length("head")
    seen = seen.withColumn("start", start.cast("int"))
    piece = F.struct("place", F.concat("head", "body", F.lit("\n")).alias("piece"))
    span = F.when(F.col("own"), F.struct("start", (F.col("start") + F.char_length("body")).alias("end")))
    texts = seen.groupBy("conversation", "perspective", "part").agg(
        F.count(F.lit(1)).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(piece)), lambda p: p["piece"]), "").alias("text"),
        F.sort_array(F.collect_list(span)).alias("mask"),
    )
    system = numbered.where(F.col("speaker") == SYSTEM).groupBy("conversation").agg(F.min_by("text", "row").alias("rule"), F.min("row").alias("row"))
    rule = F.concat(F.lit(f"<|im_start|>{SYSTEM}\n"), _plain(F.col("rule")), F.lit("<|im_end|>\n"))
    system = system.join(starts.withColumnRenamed("conversation", "c"), F.col("conversation").eqNullSafe(F.col("c")))
    system = system.select("c", rule.alias("rule"), F.floor((F.col("row") - F.col("start")) / max_turns).alias("given"))
    opened = texts.join(system, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("part") > F.col("given")), "left")
    rule, shift = F.coalesce("rule", F.lit("")), F.coalesce(F.char_length("rule"), F.lit(0))
    mask = F.transform("mask", lambda m: F.struct((m["start"] + shift).alias("start"), (m["end"] + shift).alias("end")))
    return opened.select(F.col("conversation").alias(conversation), "perspective", "part", "turns", F.concat(rule, "text").alias("text"), mask.alias("mask"))
