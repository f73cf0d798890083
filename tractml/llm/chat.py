"""Chat formatting: varied record layouts to canonical turns, and turns to training text.

The nested field paths of a table are hashed; the hash selects a declarative mapping to
canonical turns (role, text); in a merged table, each
record has the mapping whose fields it fills. The template marks turns with control strings, and texts
that contain such strings are escaped so that the output can be read back exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Layouts of one record per conversation: field paths, and the turns they give.
LAYOUTS = {
    ("prompt", "response"):
        "array(named_struct('role', 'user', 'text', prompt), "
        "named_struct('role', 'assistant', 'text', response))",
    ("prompt", "completion"):
        "array(named_struct('role', 'user', 'text', prompt), "
        "named_struct('role', 'assistant', 'text', completion))",
    ("question", "answer"):
        "array(named_struct('role', 'user', 'text', question), "
        "named_struct('role', 'assistant', 'text', answer))",
    ("instruction", "output"):
        "array(named_struct('role', 'user', 'text', instruction), "
        "named_struct('role', 'assistant', 'text', output))",
    ("instruction", "input", "output"):
        "array(named_struct('role', 'user', 'text', concat_ws('\n\n', instruction, nullif(input, ''))), "
        "named_struct('role', 'assistant', 'text', output))",
    ("messages[].role", "messages[].content"): "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ("conversations[].from", "conversations[].value"):
        "transform(conversations, m -> named_struct('role', case m.from when 'human' then 'user' "
        "when 'gpt' then 'assistant' else m.from end, 'text', m.value))",
}
#: The layout of one row per turn.
ROWS = ("conv_id", "turn", "role", "text")
TURNS = "array<struct<role:string,text:string>>"


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields, with ``[]`` for the elements of an array."""
    if isinstance(schema, T.StructType):
        return [p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def mapping_for(schema: T.StructType) -> tuple[str, ...]:
    """The layout whose hash the table's paths have.

    Fields that no layout knows are left out first. If fields of several layouts are
    there, the layout with the most fields wins, then the one listed first.
    """
    by_hash = {fingerprint(x): x for x in (ROWS, *LAYOUTS)}
    paths = set(field_paths(schema))
    if found := by_hash.get(fingerprint(paths & {p for x in by_hash.values() for p in x})):
        return found
    held = [x for x in by_hash.values() if paths.issuperset(x)]
    if not held:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    return max(held, key=len)


def mapped_turns(schema: T.StructType) -> Column:
    """The turns of a record by the layout that it fills most fields of.

    Null and empty fields are not filled. Of equals, the table's own layout wins, then the
    one listed first. A filled ``system`` column gives a first turn of that role.
    """
    own, paths = mapping_for(schema), set(field_paths(schema))
    held = [own, *(x for x in LAYOUTS if x != own and paths.issuperset(x))]

    def filled(name: str) -> Column:
        listed = isinstance(schema[name].dataType, T.ArrayType)
        size = F.size(name) if listed else F.length(F.col(name).cast("string"))
        return F.coalesce(size > 0, F.lit(False)).cast("int")

    # The remainder by the number of layouts keeps these figures apart.
    scores = [sum(map(filled, sorted({p.split("[]")[0] for p in x})), F.lit(0)) * len(held) + len(held) - 1 - i
              for i, x in enumerate(held)]
    turns = F.expr(LAYOUTS[own]).cast(TURNS)
    for score, layout in zip(scores[1:], held[1:]):
        turns = F.when(score == F.greatest(*scores), F.expr(LAYOUTS[layout]).cast(TURNS)).otherwise(turns)
    if "system" not in paths:
        return turns
    none = F.array().cast(TURNS)
    first = F.array(F.struct(F.lit("system").alias("role"), F.col("system").cast("string").alias("text"))).cast(TURNS)
    return F.concat(F.when(filled("system") == 1, first).otherwise(none), F.coalesce(turns, none))


def turns_of(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Canonical turns (``key``, place, role, text) of a table in any known layout.

    A merged table may hold records of several layouts, see :func:`mapped_turns`.

    ``place`` orders the turns of a conversation. Null roles and texts become empty; a
    record whose list of messages is null or empty has no turns.
    """
    layout = mapping_for(records.schema)
    if layout == ROWS:
        rows = records.select(F.col("conv_id").alias(key), F.col("turn").alias("place"), "role", "text")
    else:
        rows = records.select(key, F.posexplode(mapped_turns(records.schema)).alias("place", "m")).select(
            key, "place", "m.role", "m.text")
    return rows.fillna("", ["role", "text"])


def escaped(text: Column) -> Column:
    """Text without control strings: one more backslash inside every ``<|``, ``<\\|``, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted(turns: DataFrame, key: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """One training text for each conversation, with the spans the loss is taken on.

    ``turns`` has ``key``, place, role and text. Turns are put in order of place, then
    role and text; repeated rows are repeated turns. Returns ``key``, ``formatted`` and
    ``loss_spans``: start and end (exclusive), in code points, of the texts of
    ``trained_role``. Spans and texts are put together within one conversation only.
    """
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    body = escaped(F.col("text"))
    before = (Window.partitionBy(key).orderBy("place", "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = F.sum(F.char_length("piece")).over(before) - len(END)
    placed = (turns.select(key, "place", "role", "text", F.concat(head, body, F.lit(END)).alias("piece"),
                           F.char_length(body).alias("size"))
              .withColumn("end", ends))
    pieces = F.sort_array(F.collect_list(F.struct("end", "size", "piece", (F.col("role") == trained_role).alias("on"))))
    return placed.groupBy(key).agg(pieces.alias("x")).select(
        key, F.array_join(F.transform("x", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("x", lambda t: t["on"]), lambda t: F.struct(
            (t["end"] - t["size"]).alias("start"), t["end"].alias("end"))).alias("loss_spans"))


def read_back(text: str = "formatted") -> Column:
    """The turns (role, text) that a formatted text was made of."""
    pieces = F.split(F.col(text), r"\Q" + END + r"\E", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.substring_index(F.substring_index(p, TURN, -1), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(p, TEXT, -1)).alias("text")))


def under_loss(text: str = "formatted", spans: str = "loss_spans") -> Column:
    """The unescaped texts inside the loss spans, one after the other."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(
        F.col(text), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
