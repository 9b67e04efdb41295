"""Chat conversations as training windows of bounded length.

Prefix sums of the turns' token counts cut a conversation between turns, and a turn that is longer
than a window inside its text. Every window begins with the conversation's system turn and a few
turns from the window before, which the loss mask leaves out; each assistant text is under the mask
once over all windows. Everything is a Spark SQL expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import stored

MAX_TOKENS = 2048
HISTORY_TOKENS = 256
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash before each backslash and each | that follows <, so that no control string
    is left."""
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def opening(role: Column) -> Column:
    """What a turn begins with."""
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))


def most_tokens(role: Column, text: Column) -> Column:
    """The bytes of a formatted turn: a byte-level tokenizer makes no more tokens of it."""
    return F.octet_length(opening(role)) + F.octet_length(escape(text)) + len(END)


def format_windows(turns: DataFrame, max_tokens: int = MAX_TOKENS, history_tokens: int = HISTORY_TOKENS,
                   tokens: Column | None = None) -> DataFrame:
    """One row per window: conv_id, window (from 0), text, context_turns (turns repeated at its
    start), continued (whether it goes on with the text that the window before broke off), tokens
    and loss, an array of the 1-based start and the length of each span of `text` under the loss mask.

    `tokens` gives a turn's length from the columns role and text; by default it is the most that a
    byte-level tokenizer can make of it, so that windows are shorter than an exact count would allow.
    No window exceeds max_tokens, unless a role alone fills it. Turns are ordered by turn, then role
    and text; a null role or text is empty, a null turn comes first. Repeated rows are turns of their
    own. A first turn with role system is the system turn if it leaves half of a window free. Other
    columns are ignored."""
    tokens = (tokens if tokens is not None else most_tokens(F.col("role"), F.col("text"))).cast("long")
    whole_turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    conversation = Window.partitionBy("conv_id").orderBy("position", "part")
    so_far = conversation.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("size", tokens).withColumn("position", F.row_number().over(whole_turns))
    rows = rows.withColumn("system", (F.col("position") == 1) & (F.col("role") == "system") & (F.col("size") <= max_tokens / 2))
    system_size = F.max(F.when(F.col("system"), F.col("size")).otherwise(0)).over(
        whole_turns.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("room", F.lit(max_tokens) - system_size)
    # A character has up to four bytes, also with its backslash.
    free = F.col("room") - F.octet_length(opening(F.col("role"))) - len(END)
    plain = F.octet_length(escape(F.col("text"))) == F.length("text")
    step = F.greatest(F.when(plain, free).otherwise(F.floor(free / 4)), F.lit(1)).cast("int")
    cuts = F.when(~F.col("system") & (F.col("size") > F.col("room")) & (F.length("text") > step),
                  F.sequence(F.lit(1), F.length("text"), step))
    rows = rows.withColumn("step", step).withColumn("cuts", cuts)
    rows = rows.select("*", F.posexplode(F.coalesce("cuts", F.array(F.lit(1)))).alias("part", "from"))
    rows = rows.withColumn("text", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(
        F.substring(F.col("text"), F.col("from"), F.col("step"))))
    rows = rows.withColumn("size", F.when(F.col("cuts").isNull(), F.col("size")).otherwise(tokens))
    own_size = F.when(F.col("system"), 0).otherwise(F.col("size"))
    rows = (rows.withColumn("large", ~F.col("system") & (F.col("cuts").isNotNull() | (F.col("size") > F.col("room") / 2)))
            .withColumn("end", F.sum(own_size).over(so_far))
            .withColumn("larges", F.sum(F.col("large").cast("int")).over(so_far)))
    # Turns whose prefix sums fall in the same half of the room fill at most the whole of it; a
    # turn over half the room, and each part of a turn, has a window of its own.
    cut = F.struct("larges", "large", F.floor((F.col("end") - 1) / (F.col("room") / 2)).alias("part"))
    rows = rows.withColumn("cut", F.when(~F.col("system"), cut))
    new = ~F.col("cut").eqNullSafe(F.lag("cut").over(conversation)) & ~F.col("system")
    rows = rows.withColumn("window", F.greatest(F.sum(new.cast("int")).over(so_far) - 1, F.lit(0)))
    rows = stored(rows.select("conv_id", "window", "position", "part", "role", "text", "size", "system", "room", "end"), "chat-turns")

    spans = rows.groupBy("conv_id", "window").agg(
        F.sum(F.when(F.col("system"), 0).otherwise(F.col("size"))).alias("own"), F.max("end").alias("last"), F.max("room").alias("room"))
    following = Window.partitionBy("conv_id").orderBy("window")
    room_after = F.least(F.lit(history_tokens), F.lead(F.col("room") - F.col("own")).over(following))
    spans = spans.select("conv_id", "window", "last", room_after.alias("history"), F.max("window").over(Window.partitionBy("conv_id")).alias("windows"))
    placed = rows.join(spans, ["conv_id", "window"])
    repeats = F.col("last") - F.col("end") + F.col("size") <= F.col("history")
    targets = (F.when(F.col("system"), F.sequence(F.lit(0), F.col("windows")))
               .when(repeats, F.array("window", F.col("window") + 1)).otherwise(F.array("window")))
    placed = placed.withColumn("target", F.explode(targets))
    repeated = F.col("target") != F.col("window")
    piece = F.struct("position", "part", opening(F.col("role")).alias("opening"), escape(F.col("text")).alias("body"), repeated.alias("repeated"),
                     (~repeated & (F.col("role") == "assistant")).alias("learned"), "size")
    windows = placed.groupBy("conv_id", F.col("target").alias("window")).agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    empty = F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    loss = F.aggregate("pieces", empty, lambda seen, p: F.struct(
        (seen["at"] + F.length(p["opening"]) + F.length(p["body"]) + len(END)).alias("at"),
        F.when(p["learned"], F.array_append(seen["spans"], F.struct(
            (seen["at"] + F.length(p["opening"])).alias("start"), F.length(p["body"]).alias("length"))))
        .otherwise(seen["spans"]).alias("spans")), lambda seen: seen["spans"])
    return windows.select(
        "conv_id", "window", F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("pieces", lambda p: p["repeated"])).alias("context_turns"),
        F.exists("pieces", lambda p: ~p["repeated"] & (p["part"] > 0)).alias("continued"),
        F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["size"]).alias("tokens"), loss.alias("loss"))


def read_turns(text: Column) -> Column:
    """A window's turns, read back as an array of role and text."""
    marked = F.split(text, r"<\|im_end\|>\n")
    whole = F.slice(marked, 1, F.size(marked) - 1)
    pattern = r"(?s)^<\|im_start\|>([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n(.*)$"
    return F.transform(whole, lambda t: F.struct(unescape(F.regexp_extract(t, pattern, 1)).alias("role"),
                                                 unescape(F.regexp_extract(t, pattern, 2)).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation, read back from their text: number and SHA-256 of
    its turns, characters and SHA-256 of the text under the loss mask, and formatted characters.

    A digest needs its conversation's text in one place, unlike the windows."""
    turns = read_turns(F.col("text"))
    own = F.slice(turns, F.col("context_turns") + 1, F.greatest(F.size(turns), F.lit(1)))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"]))), "")
    # A line end goes before each turn instead of after it, so that a text can go on in the next window.
    said = F.when(F.col("continued"), F.get(own, F.lit(0))["text"]).otherwise(F.array_join(F.transform(
        own, lambda t: F.concat(F.lit("\n"), t["role"], F.lit("\n"), t["text"])), ""))
    parts = windows.select(
        "conv_id", F.struct("window", F.when(F.col("continued"), 0).otherwise(F.size(own)).alias("turns"), said.alias("said"),
                            learned.alias("learned")).alias("part"), F.length("text").cast("long").alias("chars"))
    joined = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    loss = F.array_join(F.col("parts")["learned"], "")
    return joined.select(
        "conv_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["turns"]).alias("n_turns"),
        F.sha2(F.concat(F.expr("substring(array_join(parts.said, ''), 2)"), F.lit("\n")), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
