"""Chat formatting by multi-party perspective rotation.

A dialogue teaches every role in it.  For each participant it is rendered
once with that speaker as the assistant and the others as named users, and
only the assistant's words are to be learned.

Very long conversations are cut into parts by turn number, so that no row has
to hold a whole one.  Every speaker gets every part, also where they are
silent, and each part starts with the first and the latest system message
before it, so the output stays in proportion to messages times speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
END = "<|end|>\n"


def _header(kind: Column, name: Column) -> Column:
    return F.concat(F.lit("<|"), kind, F.when(kind == "user", F.concat(F.lit(" "), name)).otherwise(F.lit("")),
                    F.lit("|>\n"))


def rotate_perspectives(turns: DataFrame, part_turns: int = 512) -> DataFrame:
    """One row per conversation, part and speaker, from (conv_id, turn, role, text).

    Returns conv_id, part, speaker, n_messages, n_learned, text and mask.
    ``mask`` lists the character spans (start, end) of ``text`` to learn:
    the assistant's messages with their end marks.  System messages keep
    their role and are never learned.

    The first and the latest system message of the parts before are repeated
    at the start of a part and count as its messages.

    A row repeated as a whole is one message.  Messages of the same turn are
    ordered by role and text.  Those without a turn end the last part; where
    there are more than ``part_turns`` of them, they fill further parts.
    Messages without a conversation give no rows.  A null role is a user named "unknown" from whose view nothing is rendered,
    a null text an empty message.  ``<|`` in a text is written ``< |``, so
    no message can pose as another one.
    """
    key = ["conv_id", "part"]
    said = (turns.select("conv_id", "turn", "role", F.replace(
        F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text")).distinct()
            .withColumn("part", F.floor(F.col("turn") / part_turns).cast("long")))
    sizes = said.groupBy("conv_id").agg(
        F.coalesce(F.max("part"), F.lit(0)).alias("last"),
        F.greatest(F.lit(1), F.ceil(F.count_if(F.col("turn").isNull()) / part_turns)).alias("loose"))
    extra = F.pmod(F.xxhash64("role", "text"), F.col("loose"))
    said = (said.join(sizes, "conv_id").withColumn("part", F.coalesce("part", F.col("last") + extra))
            .drop("last", "loose"))
    order = F.when((F.col("role") == SYSTEM) & F.col("turn").isNotNull(), F.struct("turn", "role", "text"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    repeated = (said.groupBy(*key).agg(F.min(order).alias("first"), F.max(order).alias("latest"))
                .select(*key, F.array_distinct(F.array(F.min("first").over(before), F.max("latest").over(before)))
                        .alias("earlier"))
                .select(*key, F.explode("earlier").alias("m")).filter("m is not null")
                .select("conv_id", "m.turn", "m.role", "m.text", "part"))
    speakers = turns.filter(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    kind = (F.when(F.col("role") == SYSTEM, SYSTEM)
            .when(F.col("role").eqNullSafe(F.col("speaker")), "assistant").otherwise("user"))
    name = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\s|<>]+", "_")
    along = Window.partitionBy(*key, "speaker").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    # Dealt by part, or all parts of a conversation would stay in the task that joined them.
    written = (said.unionByName(repeated).join(speakers, "conv_id").repartition(*key, "speaker")
               .withColumn("kind", kind)
               .withColumn("header", _header(F.col("kind"), name))
               .withColumn("body", F.concat("text", F.lit(END)))
               .withColumn("at", F.row_number().over(along))
               .withColumn("end", F.sum(F.char_length("header") + F.char_length("body")).over(
                   along.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    learned = F.when(F.col("kind") == "assistant", F.struct(
        (F.col("end") - F.char_length("body")).alias("start"), F.col("end").alias("end")))
    pieces = F.array_sort(F.collect_list(F.struct("at", F.concat("header", "body").alias("piece"))))
    return written.groupBy(*key, "speaker").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("kind") == "assistant").alias("n_learned"),
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("text"),
        F.array_sort(F.collect_list(learned)).alias("mask"))
