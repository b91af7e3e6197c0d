"""Chat formatting: conversations as one training text each, with a mask of what the model learns to say.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. Adjacent turns of one role share a
block, their texts parted by ``<|im_next|>``, so reading back gives every turn again. Where a role
or text holds ``<|`` itself, a backslash goes between the two characters (one more where there
are some already); this is undone on reading, so no text can pass for a control string.

Defined cases: null texts and roles count as empty; turns of equal number are ordered by role
and text; repeated rows are turns of their own; rows without a conversation id form one
conversation with a null id; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) from rows (conv_id, turn, role, text).

    loss_spans are (start, length) in code points, one for each text of ``learned_role``.
    """
    turn = F.struct("turn", escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # The first turn of every run of one role, then each run merged into a block.
    chats = chats.withColumn("firsts", F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role <> turns[greatest(i - 1, 0)].role)"))
    chats = chats.withColumn("runs", F.expr("transform(firsts, (a, k) -> slice(turns, a + 1, coalesce(get(firsts, k + 1), size(turns)) - a))"))
    blocks = f"transform(runs, r -> concat('{START}', r[0].role, '{SEP}', array_join(transform(r, t -> t.text), '{NEXT}'), '{END}'))"
    spans = f"""aggregate(runs, named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, length: int>>)),
        (done, r) -> aggregate(r, named_struct('at', done.at + length(r[0].role) + {len(START + SEP) - len(NEXT)}, 'spans', done.spans),
            (d, t) -> named_struct('at', d.at + {len(NEXT)} + length(t.text), 'spans',
                if(t.role = '{learned_role}', array_append(d.spans, named_struct('start', d.at + {len(NEXT)}, 'length', length(t.text))), d.spans)),
            d -> named_struct('at', d.at + {len(END)}, 'spans', d.spans)),
        done -> done.spans)"""
    return chats.select("conv_id", F.array_join(F.expr(blocks), "").alias("formatted"), F.expr(spans).alias("loss_spans"))


def read_turns(chats: DataFrame) -> DataFrame:
    """``chats`` with ``turns`` (role, text) and ``learned`` (texts under the loss mask), read from the formatted text."""
    blocks = F.expr(f"transform(filter(split(formatted, '{_pattern(START)}', -1), (b, i) -> i > 0), b -> split(left(b, length(b) - {len(END)}), '{_pattern(SEP)}', 2))")
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(F.split(b[1], _pattern(NEXT), -1), lambda t: F.struct(unescaped(b[0]).alias("role"), unescaped(t).alias("text")))))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return chats.withColumns({"turns": turns, "learned": learned})


def _pattern(control: str) -> str:
    return control.replace("|", "[|]")


def turn_digests(chats: DataFrame) -> DataFrame:
    """Per conversation: counts and SHA-256 digests of the turns and of the learned text, read back from the formatted text."""
    read = read_turns(chats)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
