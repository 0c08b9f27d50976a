"""Conversations as training text: a reversible template and windows within a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.columns import let

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: The start, any backslashes, and the rest of a control string: the template's own, and those
#: that common tokenizers read as special tokens.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>>|<SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>>|<SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside each control string, so that it holds none."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def approximate_tokens(text: Column) -> Column:
    """A cautious token estimate: one for every four characters begun, and one for each byte that a
    character needs beyond its first, as tokenizers cut most non-Latin scripts into characters or bytes."""
    return F.ceil(F.length(text) / 4 + F.octet_length(text) - F.length(text)).cast("int")


def _windows(turns: Column, budget: int, history_turns: int, history_tokens: int) -> Column:
    """Spans of turns as (start of the repeated history, first new turn, end), and the system turn.

    ``turns`` has tokens and their prefix sum ``upto`` (of earlier turns) for each turn.
    """
    system = F.coalesce(F.get(turns, F.lit(0))["role"] == "system", F.lit(False)).cast("int")
    kept = F.when(system == 1, F.get(turns, F.lit(0))["tokens"]).otherwise(0)

    def history(at: Column) -> Column:
        first = F.greatest(at - history_turns, system)
        room = F.least(F.lit(history_tokens), budget - kept - F.get(turns, at)["tokens"])
        near = F.filter(F.sequence(first, at), lambda j: (F.get(turns, at)["upto"] - F.get(turns, j)["upto"] <= room) | (j == at))
        return F.array_min(near)

    def step(done: Column, turn: Column) -> Column:
        """Starts a window at a turn that would pass the budget of the open one."""
        spans, at = done["spans"], done["at"]
        last = F.get(spans, F.size(spans) - 1)
        used = turn["upto"] + turn["tokens"] - F.get(turns, last["past"])["upto"] + F.when(last["past"] > 0, kept).otherwise(0)
        begin = (used > budget) & (at > last["start"])
        fresh = F.array(F.struct(history(at).alias("past"), at.alias("start")))
        return F.struct(F.when(begin, F.concat(spans, fresh)).otherwise(spans).alias("spans"), (at + 1).alias("at"))

    first = F.struct(F.array(F.struct(F.lit(0).alias("past"), F.lit(0).alias("start"))).alias("spans"), F.lit(0).alias("at"))

    def span(own: Column, i: Column, spans: Column) -> Column:
        stop = F.coalesce(F.get(spans, i + 1)["start"], F.size(turns))
        return F.struct(system.alias("system"), own["past"].alias("past"), own["start"].alias("start"), stop.alias("stop"))

    return let(F.aggregate(turns, first, step)["spans"], lambda spans: F.transform(spans, lambda s, i: span(s, i, spans)))


def _formatted(turns: Column, span: Column) -> Column:
    """One window: its text, the spans of assistant texts to learn, and its count of repeated turns."""
    again = (span["system"] == 1) & (span["past"] > 0)
    body = F.slice(turns, span["past"] + 1, span["stop"] - span["past"])
    chosen = F.when(again, F.concat(F.slice(turns, 1, 1), body)).otherwise(body)
    repeated = span["start"] - span["past"] + again.cast("int")

    def build(own: Column) -> Column:
        def add(done: Column, turn: Column) -> Column:
            start = done["length"] + F.length(turn["head"])
            learnt = (turn["role"] == "assistant") & (done["at"] >= repeated)
            mask = F.array(F.struct(start.alias("start"), F.length(turn["body"]).alias("length")))
            return F.struct(
                (done["at"] + 1).alias("at"),
                (start + F.length(turn["body"]) + len(END)).alias("length"),
                F.when(learnt, F.concat(done["loss"], mask)).otherwise(done["loss"]).alias("loss"),
            )

        nothing = F.struct(
            F.lit(0).alias("at"), F.lit(0).alias("length"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")
        )
        text = F.array_join(F.transform(own, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
        loss = F.aggregate(own, nothing, add)["loss"]
        return F.struct(text.alias("text"), loss.alias("loss"), repeated.alias("repeated"))

    return let(chosen, build)


def chat_windows(
    conversations: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    tokens: str | None = None,
) -> DataFrame:
    """Format each conversation as windows of whole turns, each within ``budget`` tokens.

    Returns a row per conversation: ``key`` and ``windows``, an array of ``text``, ``loss``
    (start and length, in characters, of the assistant texts to learn) and ``repeated``. Prefix
    sums of the turns' tokens place the windows. Every window but the first begins with the
    conversation's system turn and up to ``history_turns`` earlier turns of ``history_tokens``
    tokens at most, as far as they fit the budget together with the turn that opens the window;
    these ``repeated`` turns are never learnt twice. A turn is never cut: one that does not fit
    beside the system turn has a window of its own with it, the only kind that passes the budget.

    ``tokens`` names a column with the tokens of each turn's text, as the trainer's tokenizer
    counts them; the template's marks are added by estimate. Without it, or where it is null,
    the text's tokens are estimated as well.

    Turns are taken by ``order``, then role and text, nulls first; repeated rows are turns of
    their own. A null text or role is empty, and null keys are one conversation. A conversation
    is one training record and is held in one row, as a document is. Other columns are ignored.
    """
    rows = conversations.select(
        F.col(key).alias("id"),
        F.col(order).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        escape(F.coalesce(F.col(text), F.lit(""))).alias("body"),
        (F.col(tokens) if tokens else F.lit(None)).cast("int").alias("counted"),
    ).withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    marked = F.col("counted") + approximate_tokens(F.concat("head", F.lit(END)))
    rows = rows.withColumn("tokens", F.coalesce(marked, approximate_tokens(F.concat("head", "body", F.lit(END)))))
    earlier = Window.partitionBy("id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("upto", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "body", "upto", "head", "tokens")))

    def windows(own: Column) -> Column:
        spans = _windows(own, budget, history_turns, history_tokens)
        return F.transform(spans, lambda span: _formatted(own, span))

    return rows.groupBy("id").agg(turns.alias("turns")).select(F.col("id").alias(key), let(F.col("turns"), windows).alias("windows"))


def read_turns(windows: Column) -> Column:
    """The conversation back from its windows: every turn once, as an array of role and text."""

    def turn(part: Column) -> Column:
        fields = F.split(part, TEXT.replace("|", r"\|"), 2)
        text = F.regexp_replace(F.get(fields, F.lit(1)), END.replace("|", r"\|") + "$", "")
        return F.struct(unescape(F.get(fields, F.lit(0))).alias("role"), unescape(text).alias("text"))

    def fresh(window: Column) -> Column:
        parts = F.split(window["text"], TURN.replace("|", r"\|"))
        return F.slice(parts, window["repeated"] + 2, F.greatest(F.size(parts) - window["repeated"] - 1, F.lit(0)))

    return F.transform(F.flatten(F.transform(windows, fresh)), turn)


def read_loss(windows: Column) -> Column:
    """The texts under the loss mask, in order."""

    def texts(window: Column) -> Column:
        return F.transform(window["loss"], lambda s: unescape(F.substring(window["text"], s["start"] + 1, s["length"])))

    return F.flatten(F.transform(windows, texts))
