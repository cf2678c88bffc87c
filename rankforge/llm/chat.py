"""Chat formatting: records of any declared layout become canonical turns, then one training string.

The nested field paths of a record, without the types of its values, are its fingerprint. A table of
layouts says for each fingerprint where the turns are, so a new layout is one more declaration.

Everything is built from SQL functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of a turn: ``<|role|>text<|end|>``, with the role URL-encoded.
OPEN, CLOSE, END = "<|", "|>", "<|end|>"
TURN_PATTERN = r"(?s)<\|([^|]*)\|>(.*?)<\|end\|>"
SPANS = "array<struct<start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are.

    ``shape`` is the record's schema with ``?`` for every value. Either ``fields`` gives path and role of
    each turn, or ``turns`` gives the path of a turn or an array of turns and its names of role and text.
    """

    name: str
    shape: str
    fields: tuple[tuple[str, str], ...] = ()
    turns: tuple[str, str, str] | None = None

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(self.shape.encode()).hexdigest()


LAYOUTS = (
    Layout("turn", "OBJECT<role: ?, text: ?>", turns=("$", "role", "text")),
    Layout("message", "OBJECT<message: OBJECT<content: ?, role: ?>>", turns=("$.message", "role", "content")),
    Layout("from_value", "OBJECT<from: ?, value: ?>", turns=("$", "from", "value")),
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content: ?, role: ?>>>", turns=("$.messages", "role", "content")),
    Layout("conversations", "OBJECT<conversations: ARRAY<OBJECT<from: ?, value: ?>>>", turns=("$.conversations", "from", "value")),
    Layout("system", "OBJECT<system: ?>", fields=(("$.system", "system"),)),
    Layout("prompt", "OBJECT<prompt: ?>", fields=(("$.prompt", "user"),)),
    Layout("completion", "OBJECT<completion: ?>", fields=(("$.completion", "assistant"),)),
    Layout("prompt_completion", "OBJECT<completion: ?, prompt: ?>", fields=(("$.prompt", "user"), ("$.completion", "assistant"))),
    Layout("instruction", "OBJECT<instruction: ?, output: ?>", fields=(("$.instruction", "user"), ("$.output", "assistant"))),
    Layout(
        "instruction_input",
        "OBJECT<input: ?, instruction: ?, output: ?>",
        fields=(("$.instruction", "user"), ("$.input", "user"), ("$.output", "assistant")),
    ),
)

#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


def fingerprint(record: Column) -> Column:
    """SHA-256 of a variant's nested field paths; values and their types do not matter."""
    value = r"(?<=[:<] ?)(?!OBJECT<|ARRAY<)[A-Z][A-Z_]*(?:\(\d+, ?\d+\))?(?=[,>])"
    return F.sha2(F.regexp_replace(F.schema_of_variant(record), value, "?"), 256)


def _text(record: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(record, path, "string"), F.lit(""))


def _turns(record: Column, layout: Layout) -> Column:
    """The record's turns (role, text) where ``layout`` says they are; a missing or null value is empty."""
    if layout.fields:
        return F.array(*(F.struct(F.lit(role).alias("role"), _text(record, path).alias("text")) for path, role in layout.fields))
    place, role, text = layout.turns
    items = F.try_variant_get(record, place, "array<variant>") if "ARRAY" in layout.shape else F.array(F.try_variant_get(record, place, "variant"))
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))

    def turn(item: Column) -> Column:
        own = _text(item, f"$.{role}")
        return F.struct(F.coalesce(names[own], own).alias("role"), _text(item, f"$.{text}").alias("text"))

    return F.transform(items, turn)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (an array of role and text) to ``records`` by the JSON in ``record``.

    A record that is null, no JSON, or of no declared layout has a null layout and no turns.
    """
    read = records.withColumn("_variant", F.try_parse_json("record"))
    read = read.withColumn("_fingerprint", fingerprint(F.col("_variant")))
    name, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        fits = F.col("_fingerprint") == layout.fingerprint
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, _turns(F.col("_variant"), layout)).otherwise(turns)
    return read.select(*records.columns, name.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """Put a backslash into whatever could be read as the start of a mark: ``<|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Join the turns of each conversation's records into one training string.

    Reads ``conv_id``, ``position`` (the record's place in its conversation) and ``record`` (JSON); other
    columns are ignored. Returns one row per conversation: conv_id, formatted, loss_spans (start and end
    in characters of each assistant text in ``formatted``) and unread_records (records of no declared
    layout, which add no turn).

    Records of equal position are ordered by their turns, and repeated records are repeated. A null
    position comes first, rows without conv_id form one conversation, and an empty table gives an empty
    result. A conversation is one string, so it must fit in a task's memory.
    """
    turns = canonical_turns(records.select("conv_id", "position", "record"), layouts)
    joined = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "turns"))).alias("rows"), F.count_if(F.col("layout").isNull()).alias("unread_records")
    )

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), F.url_encode(turn["role"]), F.lit(CLOSE))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("learn"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(piece["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    joined = joined.select("conv_id", F.transform(F.flatten("rows.turns"), pieces).alias("pieces"), "unread_records")
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))
    return joined.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("pieces", begin, step, lambda done: done["spans"]).alias("loss_spans"),
        "unread_records",
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back, to compare them with their source.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each turn), loss_chars
    and loss_sha256 (of the texts under ``loss_spans``, joined) and formatted_chars.
    """
    roles, texts = (F.regexp_extract_all("formatted", F.lit(TURN_PATTERN), F.lit(g)) for g in (1, 2))
    lines = F.zip_with("roles", "texts", lambda role, text: F.concat(F.url_decode(role), F.lit("\n"), unescape(text), F.lit("\n")))
    learnt = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return (
        chats.select("conv_id", "formatted", roles.alias("roles"), texts.alias("texts"), F.array_join(learnt, "").alias("learnt"))
        .select(
            "conv_id",
            F.size("roles").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learnt").cast("bigint").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
