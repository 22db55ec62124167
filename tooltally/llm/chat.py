"""Chat formatting from every speaker's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(speaker: Column, viewer: Column, text: Column) -> tuple[Column, Column]:
    """The opening and the body of a turn as ``viewer`` sees it."""
    name = F.regexp_replace(speaker, r"[\s<>|]+", "_")
    own = speaker == viewer
    opening = F.when(own, F.lit("<|im_start|>assistant\n")).otherwise(
        F.when(speaker == "system", F.lit("<|im_start|>system\n")).otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n"))))
    return opening, F.concat(text, F.lit("<|im_end|>\n"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Each dialogue once per participant: that speaker is the assistant, the others are named users.

    One row per conversation and participant: ``conv_col``, ``perspective``, ``n_turns``, ``text`` and
    ``trained``, the (start, length) in characters of what the loss covers: the participant's own
    turns with their end marks. ``trained_chars`` is their total length. A system prompt is no
    participant and stays as it is. Turns follow ``turn_col``, ties their speaker and text; exact
    repeats of a turn count once. A turn without a speaker comes from ``unknown``, who gets no
    perspective; a turn without text is empty; turns without a conversation are left out. Marks of
    the template inside a text are broken up, so no text can pose as another speaker.
    """
    c = F.col
    rows = turns.where(c(conv_col).isNotNull()).select(
        c(conv_col).alias("conv"), c(turn_col).alias("turn"), F.coalesce(c(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        F.regexp_replace(F.coalesce(c(text_col).cast("string"), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >").alias("text"))
    whole = rows.groupBy("conv").agg(F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = F.array_sort(F.array_distinct(F.transform("turns", lambda t: t.speaker)))
    views = whole.withColumn("viewer", F.explode(F.filter(speakers, lambda s: ~s.isin("system", "unknown"))))

    def render(t: Column) -> Column:
        opening, body = _segment(t.speaker, c("viewer"), t.text)
        return F.struct(opening.alias("opening"), body.alias("body"), (t.speaker == c("viewer")).alias("own"))

    views = views.withColumn("parts", F.transform("turns", render))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(seen: Column, part: Column) -> Column:
        begin, size = seen.at + F.length(part.opening), F.length(part.body)
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size).alias("at"), F.when(part.own, F.concat(seen.spans, span)).otherwise(seen.spans).alias("spans"))

    trained = F.aggregate("parts", start, place, lambda seen: seen.spans)
    text = F.array_join(F.transform("parts", lambda p: F.concat(p.opening, p.body)), "")
    return views.select(c("conv").alias(conv_col), c("viewer").alias("perspective"), F.size("turns").alias("n_turns"),
                        text.alias("text"), trained.alias("trained")).withColumn(
        "trained_chars", F.aggregate("trained", F.lit(0), lambda n, s: n + s.length))


def chat_perspectives(spark, sf_dir: str) -> DataFrame:
    """Every conversation as each of its participants sees it."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
