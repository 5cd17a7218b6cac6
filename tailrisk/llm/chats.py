"""Conversations as training text, with the part that the model should learn marked.

Texts may hold the control strings of a chat format, by accident or to pass for
another speaker. They are escaped reversibly, so the formatted text can always be
read back to the turns it was made from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.llm.templates import compile_template

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that common chat formats and tokenizers read as control tokens.
CONTROL_STRINGS = (TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | escape }}" + TEXT
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}" + END + "{% endfor %}")


class Escaping:
    """Puts a backslash behind the first character of each control string, and one
    more where there are some already, so that taking one away restores the text.
    Control strings that could overlap are refused."""

    def __init__(self, controls: Sequence[str] = CONTROL_STRINGS):
        firsts = {control[0] for control in controls}
        if any(firsts & set(control[1:]) or "\\" in control or len(control) < 2 for control in controls):
            raise ValueError("a control string holds a backslash or the start of another one")
        rest: dict[str, list[str]] = {}
        for control in sorted(set(controls)):
            rest.setdefault(control[0], []).append(re.escape(control[1:]))
        follows = {first: r"\\*(?:" + "|".join(ends) + ")" for first, ends in rest.items()}
        self._controls = re.compile("|".join(
            f"{re.escape(first)}(?={end})" for first, end in follows.items()))
        self._escaped = re.compile("|".join(
            rf"(?<={re.escape(first)})\\(?={end})" for first, end in follows.items()))

    def escape(self, text: str) -> str:
        return self._controls.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE,
                         controls: Sequence[str] = CONTROL_STRINGS) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, its text by the template, and
    ``loss_spans``, the ranges that ``generation`` wrote (``start`` from 0, ``stop``
    behind the last character, in code points).

    Turns come in the order of ``turn``, null first, then by role and text. Null
    roles and texts are empty. Other columns are left out. A conversation is one text
    in the end, so its turns meet in one row; conversations are spread over tasks.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    conversations = whole.select("conv_id", F.transform("messages", lambda m: F.struct(
        m["role"].alias("role"), m["text"].alias("text"))).alias("messages"))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill = compile_template(template, {"escape": Escaping(controls).escape, "trim": str.strip})
        for batch in batches:
            texts, marked = [], []
            for messages in batch.column(1):
                text, found = fill({"messages": messages.as_py()})
                texts.append(text)
                marked.append([{"start": start, "stop": stop} for start, stop in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(marked, spans)],
                ["conv_id", "formatted", "loss_spans"])

    key = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(
        render, f"conv_id {key}, formatted string, loss_spans array<struct<start:int,stop:int>>")


def read_back(formatted: DataFrame, controls: Sequence[str] = CONTROL_STRINGS) -> DataFrame:
    """Adds what formatted texts say: ``turns``, the role and text of each turn, and
    ``learned``, the texts under the loss mask. Works for every template that puts
    the role between the first two marks and the text before the third."""
    turn = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)
    kinds = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                       ("learned", pa.list_(pa.string()))])

    @F.arrow_udf(returnType="turns array<struct<role:string,text:string>>, learned array<string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        plain = Escaping(controls).unescape
        return pa.array([{
            "turns": [{"role": plain(role), "text": plain(said)} for role, said in turn.findall(text)],
            "learned": [plain(text[span["start"]:span["stop"]]) for span in marked],
        } for text, marked in zip(texts.to_pylist(), spans.to_pylist())], kinds)

    return formatted.withColumn("_read", read("formatted", "loss_spans")).select(
        *formatted.columns, "_read.turns", "_read.learned")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text holds, as counts and digests: one row
    tells whether formatting kept every turn and marked every answer."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_back(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
