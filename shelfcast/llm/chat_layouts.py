"""Normalize JSON chat records into canonical turns, detecting each record's layout from its schema fingerprint.

A *turn* is a struct of ``role`` and ``text``. A *field path* is the dotted path to a key, with ``[]``
denoting array elements, as in ``messages[].role``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    element_at,
    flatten,
    lit,
    map_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelfcast.llm.documents import evaluate_once, text_or_empty


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


@dataclass(frozen=True)
class FieldTurn:
    """A single turn with a fixed ``role``, whose text is the non-empty ``fields`` joined by blank lines."""

    role: str
    fields: Sequence[str]
    skip_if_empty: bool = False

    def turns(self, record: Column) -> Column:
        """Extract the configured fields from ``record`` as an array of at most one turn."""
        text = concat_ws(
            "\n\n",
            array_remove(
                array([_get_variant_field(record, name) for name in self.fields]), ""
            ),
        )
        turns = array(_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``. With ``part_text``, an element's text may be an array of parts."""

    path: str
    role: str
    text: str
    part_text: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        """Extract the array at ``path`` from ``record`` as an array of turns."""
        return transform(
            _get_variant_field(record, self.path, "array<variant>"),
            lambda item: self._turn(item),
        )

    def _turn(self, item: Column) -> Column:
        role = _get_variant_field(item, self.role)
        text = _get_variant_field(item, self.text)
        if self.role_names:
            role_map = create_map(
                [lit(name) for name in chain.from_iterable(self.role_names.items())]
            )
            role = coalesce(role_map[role], role)
        if self.part_text:
            parts = transform(
                _get_variant_field(item, self.text, "array<variant>"),
                lambda part: _get_variant_field(part, self.part_text),
            )
            text = coalesce(array_join(parts, ""), text)
        return _turn(role, text)


@dataclass(frozen=True)
class Layout:
    """A record layout: the field paths that identify it and the ordered ``mapping`` that extracts its turns."""

    name: str
    required: Sequence[str]
    optional: Sequence[str]
    mapping: Sequence[FieldTurn | TurnList]

    def schemas(self) -> list[tuple[str, ...]]:
        """Return every combination of field paths this layout accepts, each as a sorted tuple."""
        optional_subsets = chain.from_iterable(
            combinations(self.optional, n) for n in range(len(self.optional) + 1)
        )
        return [tuple(sorted([*self.required, *subset])) for subset in optional_subsets]


_SYSTEM_TURN = FieldTurn("system", ["system"], skip_if_empty=True)


def _prompt_response_layout(
    name: str, prompt_field: str, response_field: str, *context_fields: str
) -> Layout:
    mapping = [
        _SYSTEM_TURN,
        FieldTurn("user", [prompt_field, *context_fields]),
        FieldTurn("assistant", [response_field]),
    ]
    return Layout(
        name, [prompt_field, response_field], ["system", *context_fields], mapping
    )


STANDARD_LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role", "messages[].content"],
        ["system", "messages[].content[].text"],
        [_SYSTEM_TURN, TurnList("messages", "role", "content", part_text="text")],
    ),
    Layout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        ["system"],
        [
            _SYSTEM_TURN,
            TurnList(
                "conversations",
                "from",
                "value",
                role_names={"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    _prompt_response_layout("prompt_completion", "prompt", "completion"),
    _prompt_response_layout("question_answer", "question", "answer"),
    _prompt_response_layout("instruction_output", "instruction", "output", "input"),
    _prompt_response_layout(
        "instruction_response", "instruction", "response", "context"
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = STANDARD_LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` and return its ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    The fingerprint hashes only the record's field paths that appear in some layout, so key order and
    unrelated fields do not affect it. The layout is looked up in a literal map, so no shuffle is needed.

    Records that are null, are invalid JSON or do not match exactly one layout are kept with null ``layout`` and
    ``turns``, as are records that exceed the limits of Spark's JSON parser (20 million characters per string).
    Null roles and texts become empty strings. Null ids and duplicate rows are preserved; extra columns are ignored.
    """
    schemas = [
        (schema, layout.name) for layout in layouts for schema in layout.schemas()
    ]
    if len(dict(schemas)) < len(schemas):
        raise ValueError("Two layouts accept the same field paths")
    known_paths = sorted({path for schema, _ in schemas for path in schema})
    layout_map = create_map(
        [
            part
            for schema, name in schemas
            for part in (_hash_paths(lit(list(schema))), lit(name))
        ]
    )

    record = col("record")
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    fingerprint = _hash_paths(
        array_intersect(extract_field_paths(record, depth), lit(known_paths))
    )
    turn_exprs = [
        when(
            col("layout") == layout.name,
            concat(*(extractor.turns(record) for extractor in layout.mapping)),
        )
        for layout in layouts
    ]
    return (
        records.select("conv_id", evaluate_once(record=try_parse_json(record)))
        .select("*", evaluate_once(fingerprint=fingerprint))
        .withColumn("layout", layout_map[col("fingerprint")])
        .select(
            "conv_id",
            "fingerprint",
            "layout",
            evaluate_once(turns=coalesce(*turn_exprs)),
        )
    )


def extract_field_paths(record: Column, depth: int) -> Column:
    """Return the distinct field paths of a variant, traversing objects and arrays breadth-first to ``depth`` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        entries = map_entries(value.try_cast("map<string,variant>"))
        return coalesce(
            transform(
                entries,
                lambda entry: make_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                value.try_cast("array<variant>"),
                lambda item: make_node(concat_ws("", path, lit("[]")), item),
            ),
            array(),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        return array_append(
            levels, flatten(transform(element_at(levels, -1), get_children))
        )

    root = array(array(make_node(lit(None), record))).cast(
        "array<array<struct<path:string,value:variant>>>"
    )
    nodes = flatten(aggregate(sequence(lit(1), lit(depth)), root, append_next_level))
    return array_distinct(array_compact(nodes["path"]))


def _hash_paths(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def collect_turns(turn_rows: DataFrame) -> DataFrame:
    """Aggregate per-turn rows (``conv_id``, ``turn``, ``role``, ``text``) into ``conv_id`` and a ``turns`` array.

    Turns are sorted by ``turn`` (nulls last), then by role and text, where null is treated as an empty string.
    Duplicate rows become duplicate turns, and rows with a null id form one conversation. Extra columns are
    ignored. Each conversation is one training example and therefore one row; this is the only step that shuffles.
    """
    turn = _turn(text_or_empty("role"), text_or_empty()).alias("said")
    sorted_turns = sort_array(collect_list(struct(col("turn").isNull(), "turn", turn)))
    return turn_rows.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))
