"""Chat records of many layouts, written in one template with a loss mask.

A record's nested field paths, hashed, are the fingerprint of its layout.  The
fingerprint selects a declarative mapping that turns the record into canonical
turns of a role and a text.  Formatting marks each turn and escapes the
template's own control strings inside texts, so that it can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"

#: Layouts by the field paths of a record: an SQL expression over the variant
#: column ``record`` gives its turns.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": "transform(variant_get(record, '$.messages', 'array<struct<role: string, content: string>>'), m -> struct(m.role, m.content))",
    "OBJECT<messages: ARRAY<OBJECT<role, text>>>": "variant_get(record, '$.messages', 'array<struct<role: string, text: string>>')",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": "transform(variant_get(record, '$.conversations', 'array<struct<from: string, value: string>>'), m -> struct(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, m.value))",
    "OBJECT<completion, prompt>": "array(struct('user', variant_get(record, '$.prompt', 'string')), struct('assistant', variant_get(record, '$.completion', 'string')))",
    "OBJECT<prompt, response>": "array(struct('user', variant_get(record, '$.prompt', 'string')), struct('assistant', variant_get(record, '$.response', 'string')))",
    "OBJECT<answer, question>": "array(struct('user', variant_get(record, '$.question', 'string')), struct('assistant', variant_get(record, '$.answer', 'string')))",
    "OBJECT<instruction, output>": "array(struct('user', variant_get(record, '$.instruction', 'string')), struct('assistant', variant_get(record, '$.output', 'string')))",
    "OBJECT<input, instruction, output>": "array(struct('user', concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), nullif(variant_get(record, '$.input', 'string'), ''))), struct('assistant', variant_get(record, '$.output', 'string')))",
}


def field_paths(record: Column) -> Column:
    """The names of a variant's nested fields, without their types, such as ``OBJECT<prompt, response>``."""
    return F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\(\d+, ?\d+\))?(?=[,>])", "")


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def canonical_turns(records: DataFrame, layouts: dict[str, str] = LAYOUTS) -> DataFrame:
    """Adds ``layout`` (the fingerprint) and ``turns`` to records of any known layout.

    ``records`` needs a variant column ``record``; other columns stay.  A record
    that is null or of no known layout gets null ``turns``, for the caller to
    set aside.  Null roles and texts become empty strings.
    """
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in layouts.items():
        turns = F.when(F.col("layout") == fingerprint(F.lit(paths)), F.expr(mapping).cast(TURNS)).otherwise(turns)
    filled = F.transform("turns", lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return (records.withColumn("layout", fingerprint(field_paths(F.col("record"))))
            .withColumn("turns", turns).withColumn("turns", filled))


def turn_records(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One record per conversation from a table with a row per turn, in the order of ``turn``.

    ``rows`` needs ``key, turn, role`` and ``text``.  Rows that tie in ``turn``
    follow each other by role and text; repeated rows stay.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    messages = F.transform(F.sort_array(F.collect_list(F.struct("turn", *texts))),
                           lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(key).agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


END = "<|end|>"


def _escaped(text: Column) -> Column:
    """``text`` without ``<|`` or ``|>``: a backslash stands within them and before each backslash."""
    for old, new in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame, trained: str = "assistant") -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` to records with ``turns``.

    A turn is written ``<|role|>text<|end|>``.  ``loss_spans`` lists the start
    and end, in characters of ``formatted``, of each text by ``trained``.  Empty
    or null turns give an empty text without spans.
    """
    turns = F.coalesce("turns", F.array().cast(TURNS))
    pieces = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit("<|"), _escaped(t["role"]), F.lit("|>")).alias("head"), _escaped(t["text"]).alias("body"),
        (t["role"] == trained).alias("trained")))
    at = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["trained"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"),
                (done["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end"))))).otherwise(done["spans"]).alias("spans")))
    return (records.withColumn("pieces", pieces).withColumns({
        "formatted": F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), ""),
        "loss_spans": at["spans"]}).drop("pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    parts = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substr(p, F.lit(3)), "|>", 1)).alias("role"),
        unescaped(F.substr(p, F.locate("|>", p) + 2)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
