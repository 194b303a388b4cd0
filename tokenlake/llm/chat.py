"""Chat records of many layouts, formatted for training with a loss mask.

Records come as JSON in whatever layout their source used. The nested field paths of a record are its schema; their
hash selects a declared mapping that turns the record into canonical turns of a role and a text. The turns are written
between control strings, and control strings inside a text are escaped so that reading the output gives it back.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.words import free_name, let

START, END = "<|im_start|>", "<|im_end|>"
NO_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A mapping for records with just the fields ``paths``.

    Either ``each`` names the array of turns and the fields of role and text in it, or ``turns`` lists a role and the
    field with its text, one after the other; a field that may be left empty ends with ``?``.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), each=("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), each=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(("prompt", "completion"), turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("system", "prompt", "response"), turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(("instruction", "input", "output"), turns=(("user", "instruction"), ("user", "input?"), ("assistant", "output"))),
)


def field_paths(record: Column) -> Column:
    """The paths of the fields of a JSON object, at most two levels deep, in order; null if it is none."""
    top = F.json_object_keys(record)
    inner = lambda k: F.json_object_keys(F.call_function("get_json_object", record, F.concat(F.lit("$."), k, F.lit("[0]"))))
    each = lambda k: let(inner(k), lambda keys: F.when(keys.isNull(), F.array(k)).otherwise(F.transform(keys, lambda f: F.concat(k, F.lit("[]."), f))))
    return F.array_sort(F.flatten(F.transform(top, each)))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def _mapped(record: Column, layout: Layout) -> Column:
    if layout.each:
        array, role, text = layout.each
        fields = F.from_json(record, f"`{array}` array<struct<`{role}`:string,`{text}`:string>>")[array]
        named = lambda r: F.coalesce(*[F.when(r == a, b) for a, b in layout.roles], r) if layout.roles else r
        return F.transform(fields, lambda t: F.struct(F.coalesce(named(t[role]), F.lit("")).alias("role"), F.coalesce(t[text], F.lit("")).alias("text")))
    fields = F.from_json(record, ", ".join(f"`{f.rstrip('?')}` string" for _, f in layout.turns))

    def turns(r: Column) -> Column:
        made = [F.struct(F.lit(role).alias("role"), F.coalesce(r[f.rstrip("?")], F.lit("")).alias("text"), F.lit(f.endswith("?")).alias("spare")) for role, f in layout.turns]
        return F.transform(F.filter(F.array(*made), lambda t: ~t["spare"] | (t["text"] != "")), lambda t: F.struct(t["role"], t["text"]))

    return let(fields, turns)


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a JSON record by the layout that its field paths select; null for an unknown layout."""

    def chosen(print_: Column) -> Column:
        found = F.lit(None).cast(NO_TURNS)
        for layout in layouts:
            found = F.when(print_ == fingerprint(F.array(*map(F.lit, sorted(layout.paths)))), _mapped(record, layout)).otherwise(found)
        return found

    return let(fingerprint(field_paths(record)), chosen)


def escaped(text: Column) -> Column:
    """``<|`` becomes ``<\\|``, and so on with one more backslash; no control string is left in the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with the columns ``formatted`` and ``loss``.

    ``formatted`` holds all turns in order. ``loss`` lists the parts of it to learn from, as the code point at which
    each starts, from 0, and its length: the text of every assistant turn, without control strings. A null record, one
    that is no JSON object and one of an unknown layout have null in both. Missing roles and texts count as empty ones.
    A line break in a role is written as ``<|nl|>``. A name that ``records`` already has gets an underscore.
    """
    turn = free_name(records, "_turns")

    def written(t: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit("<|nl|>")), F.lit("\n"))
        return let(F.struct(head.alias("head"), escaped(t["text"]).alias("body")), lambda p: F.struct(p["head"], p["body"], F.length(p["head"]).alias("skip"), F.length(p["body"]).alias("length"), (t["role"] == "assistant").alias("learnt")))

    tail = F.lit(END + "\n")
    spans = F.aggregate(
        F.col(turn),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("found")),
        lambda s, p: F.struct(
            (s["at"] + p["skip"] + p["length"] + len(END) + 1).alias("at"),
            F.when(p["learnt"], F.array_append(s["found"], F.struct((s["at"] + p["skip"]).alias("start"), p["length"].alias("length")))).otherwise(s["found"]).alias("found"),
        ),
        lambda s: s["found"],
    )
    made = records.withColumn(turn, F.transform(canonical_turns(F.col(record)), written))
    text = F.array_join(F.transform(turn, lambda p: F.concat(p["head"], p["body"], tail)), "")
    return made.withColumns({free_name(records, "formatted"): text, free_name(records, "loss"): spans}).drop(turn)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as roles and texts."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(p: Column) -> Column:
        line = F.instr(p, "\n")
        role = F.substring(p, F.lit(len(START) + 1), line - len(START) - 1)
        return F.struct(unescaped(F.replace(role, F.lit("<|nl|>"), F.lit("\n"))).alias("role"), unescaped(F.substring(p, line + 1, F.length(p))).alias("text"))

    return F.transform(parts, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, without the escapes."""
    return F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))


def chat_digests(chats: DataFrame, key: str) -> DataFrame:
    """What the output of ``format_chats`` holds, read back from it: counts and digests for every chat."""
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = chats.select(key, "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learnt"))
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
