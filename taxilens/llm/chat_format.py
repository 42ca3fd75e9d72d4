"""Format chat data of differing layouts into one marked-up training text.

A layout is known by its fingerprint: a hash of the nested field paths that
matter for chats. The fingerprint selects a declarative mapping, a list of SQL
expressions, that turns each row into turns of ``role`` and ``text``. Layouts
with prompt and response, with instruction, input and output, with an array of
messages, and with one row for each turn are built in.

The template marks every turn::

    <|im_start|>ROLE<|im_sep|>TEXT<|im_end|>

Control strings inside roles and texts are escaped by a backslash after their
first character, and unescaping gives back the text exactly. The loss mask
covers the text of assistant turns. Output comes as one piece for each turn; a
conversation's text is its pieces in order, so that no conversation, however
long, has to fit into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What may follow the first character of a control string, in this and other common templates.
CONTROL = r"(\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"

#: Fields that tell layouts apart; any others are ignored.
CHAT_FIELDS = {"turn", "role", "text", "prompt", "response", "instruction", "input", "output", "system",
               "messages", "messages[].role", "messages[].content", "conversations", "conversations[].from", "conversations[].value"}


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all nested fields, array elements as ``[]``."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if not isinstance(schema, T.StructType):
        return []
    out = []
    for field in schema.fields:
        path = f"{prefix}.{field.name}" if prefix else field.name
        out += [path, *field_paths(field.dataType, path)]
    return out


def fingerprint(paths: list[str]) -> str:
    """Hash of the chat fields among the paths, in any order."""
    return hashlib.sha256("\n".join(sorted(CHAT_FIELDS & set(paths))).encode()).hexdigest()


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', '{role}', 'text', cast({text} as string))"


#: Field paths of a layout, and the array of turns that a row of it holds.
LAYOUTS = (
    (["turn", "role", "text"], "array(named_struct('role', role, 'text', text))"),
    (["prompt", "response"], f"array({_turn('user', 'prompt')}, {_turn('assistant', 'response')})"),
    (["instruction", "output"], f"array({_turn('user', 'instruction')}, {_turn('assistant', 'output')})"),
    (["instruction", "input", "output"], "array(" + _turn("user", "concat_ws('\\n\\n', instruction, nullif(input, ''))") + f", {_turn('assistant', 'output')})"),
    (["messages", "messages[].role", "messages[].content"],
     "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    (["conversations", "conversations[].from", "conversations[].value"],
     "transform(conversations, m -> named_struct('role', replace(replace(m.from, 'human', 'user'), 'gpt', 'assistant'), 'text', m.value))"),
)
MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def canonical_turns(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Turns as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The layout with one row for each turn keeps its turn numbers; in others,
    turns count from 0 in each row. Null roles and texts become empty, and
    rows without any turn have no result. Columns that no mapping names are
    ignored. An unknown layout is an error that lists its fields.
    """
    found = fingerprint(field_paths(chats.schema))
    if found not in MAPPINGS:
        raise ValueError(f"no mapping for the chat fields {sorted(CHAT_FIELDS & set(field_paths(chats.schema)))}")
    number = [F.col("turn").cast("long").alias("_turn")] if "turn" in chats.columns else []
    rows = chats.select(F.col(key).alias("_key"), *number, F.posexplode(F.expr(MAPPINGS[found])).alias("_at", "_said"))
    return rows.select(F.col("_key").alias("conv_id"), F.col("_turn" if number else "_at").cast("long").alias("turn"),
                       F.coalesce("_said.role", F.lit("")).alias("role"), F.coalesce("_said.text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    r"""Break up control strings: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The reverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_turns(turns: DataFrame) -> DataFrame:
    """The marked-up text of each turn and where the loss mask lies in it.

    ``piece`` is the formatted text; the mask covers ``loss_length`` code
    points from ``loss_start`` (counted from 0), none outside assistant turns.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    return turns.withColumns({"_head": head, "_body": escape(F.col("text"))}).select(
        "conv_id", "turn", F.concat("_head", "_body", F.lit(END)).alias("piece"), F.length("_head").alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length("_body")).otherwise(0).alias("loss_length"))


def read_turns(pieces: DataFrame) -> DataFrame:
    """Roles, texts and masked texts, read back from formatted pieces."""
    inner = F.substring("piece", F.lit(len(START) + 1), F.length("piece") - len(START) - len(END))
    masked = F.substring("piece", F.col("loss_start") + 1, F.col("loss_length"))
    return pieces.withColumn("_inner", inner).select(
        "conv_id", "turn", unescape(F.substring_index("_inner", MIDDLE, 1)).alias("role"),
        unescape(F.expr(f"substr(_inner, instr(_inner, '{MIDDLE}') + {len(MIDDLE)})")).alias("text"),
        unescape(masked).alias("loss_text"), F.length("piece").cast("long").alias("piece_chars"))


DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its formatted text holds.

    ``turns_sha256`` is over role, line feed, text and line feed of every turn
    by turn number (equal numbers by role and text), ``loss_sha256`` over the text
    under the loss mask. Turns stream through the hash one after another, so
    a long conversation needs no more memory than a short one.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = None, None, []
        for frame in frames:
            for row in frame.itertuples(index=False):
                if state is None or row.conv_id != current:
                    if state:
                        done.append(_finished(current, state))
                    current, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{row.role}\n{row.text}\n".encode())
                state[2] += len(row.loss_text)
                state[3].update(row.loss_text.encode())
                state[4] += row.piece_chars
            yield pd.DataFrame(done, columns=[x.split()[0] for x in DIGEST_SCHEMA.split(", ")])
            done = []
        if state:
            yield pd.DataFrame([_finished(current, state)], columns=[x.split()[0] for x in DIGEST_SCHEMA.split(", ")])

    ordered = read_turns(pieces).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(digest, DIGEST_SCHEMA)


def _finished(key: int, state: list) -> tuple:
    return key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
