"""Format conversations as training windows of a limited size, and read them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Every control string starts with MARK, which texts cannot contain once escaped.
MARK = "<|"
TURN, BODY, END = f"{MARK}turn|>", f"{MARK}text|>", f"{MARK}end|>"


def escaped(text: Column) -> Column:
    r"""The text without MARK: backslashes are doubled, and one comes between the two characters of MARK."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that was escaped."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def placed_turns(conversations: DataFrame, budget: int, history: int, tokens: Column | None = None) -> DataFrame:
    """Every turn with its place ``at`` in the conversation, its ``size`` in tokens, its ``span`` and the ``windows`` that hold it.

    A window of ``budget`` tokens has room for the system turn, up to ``history``
    repeated tokens (a quarter of what the system turn leaves, if that is less)
    and a span. Prefix sums place turns of up to half that room in cells of half
    of it, by where they start, so that no cell's turns exceed the room; a larger
    turn is a span of its own. Spans are numbered without gaps, so a turn needs
    only the number of the last one to tell where it is repeated: the system turn
    in all later windows, the end of a span in the next, if it fits there.
    """
    counted = F.floor(F.octet_length("text") / 4) + 4 if tokens is None else tokens
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(counted, F.lit(0)).alias("size")
    )
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    ahead = ordered.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("at", F.count("*").over(ahead))
    turns = turns.withColumn("is_system", (F.col("at") == 1) & (F.col("role") == "system"))
    turns = turns.withColumns({"free": budget - F.max(F.when(F.col("is_system"), F.col("size")).otherwise(0)).over(whole), "own": F.when(F.col("is_system"), 0).otherwise(F.col("size"))})
    repeatable = F.greatest(F.lit(0), F.least(F.lit(history), F.floor(F.col("free") / 4)))
    turns = turns.withColumns({"repeatable": repeatable, "half": F.greatest(F.lit(1), F.floor((F.col("free") - repeatable) / 2))})
    turns = turns.withColumns({"cell": F.floor((F.sum("own").over(ahead) - F.col("own")) / F.col("half")), "large": F.col("own") > F.col("half")})
    other = (F.col("cell") != F.lag("cell").over(ordered)) | F.col("large") | F.lag("large").over(ordered)
    begins = other & ~F.lag("is_system").over(ordered)
    turns = turns.withColumn("span", F.sum(F.coalesce(begins, F.lit(False)).cast("int")).over(ahead).cast("int"))
    after = Window.partitionBy("conv_id", "span").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    following = F.sum("own").over(whole.orderBy("span").rangeBetween(1, 1))
    turns = turns.withColumns({"last": F.max("span").over(whole), "to_end": F.sum("own").over(after), "following": following})
    repeated = ~F.col("is_system") & (F.col("to_end") <= F.col("repeatable")) & (F.col("to_end") + F.col("following") <= F.col("free"))
    until = F.when(F.col("is_system"), F.col("last")).otherwise(F.col("span") + F.coalesce(repeated, F.lit(False)).cast("int"))
    return turns.select("conv_id", "at", "role", "text", "size", "span", F.sequence("span", until).alias("windows"))


def chat_windows(conversations: DataFrame, budget: int = 1024, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Write each conversation as one or more windows of at most ``budget`` tokens.

    Takes rows of conv_id, turn, role and text. Returns conv_id, ``window``
    (from 0), ``n_repeated`` (leading turns that an earlier window holds, too),
    ``text`` and ``loss``, an array of (start, length) in characters of the texts
    to learn from: each assistant turn in its first window only.

    Prefix sums of the turns' tokens cut a conversation into spans of whole
    turns. Each window starts with the conversation's system turn, repeats up
    to ``history`` tokens of the turns before its span, then holds the span.
    ``tokens`` counts a turn's tokens; without it, four bytes are one and a turn's
    marks four. Turns are never cut, however long: a window exceeds the budget
    only where the system turn and one other turn already do.

    A null text or role is empty; equal turn numbers are ordered by role and
    text. Other columns are ignored. An empty table gives no windows.
    """
    turns = placed_turns(conversations, budget, history, tokens)
    placed = turns.select("conv_id", "at", "role", "text", "span", F.explode("windows").alias("window"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    placed = placed.select("conv_id", "window", "at", "role", (F.col("span") < F.col("window")).alias("repeated"), head.alias("head"), escaped(F.col("text")).alias("body"))

    length = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    learn = (F.col("role") == "assistant") & ~F.col("repeated") & (F.length("body") > 0)
    turn = F.struct("at", F.concat("head", "body", F.lit(END)).alias("text"), "start", F.length("body").cast("long").alias("length"), learn.alias("learn"))
    grouped = placed.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.count_if("repeated").alias("n_repeated"))
    return grouped.select(
        "conv_id", F.col("window"), "n_repeated", F.array_join("turns.text", "").alias("text"),
        F.transform(F.filter("turns", lambda t: t.learn), lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations that the windows hold: conv_id, ``turns`` (role, text), ``learned`` (texts under the loss) and ``formatted_chars``."""
    parts = F.split("text", F.lit(TURN.replace("|", "\\|")), -1)
    own = F.slice(parts, F.col("n_repeated").cast("int") + 2, F.greatest(F.size(parts), F.lit(1)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, BODY, 1)
        body = F.substr(part, F.length(role) + len(BODY) + 1, F.length(part) - F.length(role) - len(BODY) - len(END))
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    loss = F.transform("loss", lambda span: unescaped(F.substr("text", (span.start + 1).cast("int"), span.length.cast("int"))))
    read = windows.select("conv_id", F.struct("window", F.transform(own, turn).alias("turns"), loss.alias("learned")).alias("w"), F.length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learned").alias("learned"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned texts of each conversation, taken from its formatted windows."""
    back = read_back(chat_windows(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
