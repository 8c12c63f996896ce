"""Format canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from shelfcast.llm.documents import evaluate_once, let


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, newline, text, ``turn_end`` and newline.

    To prevent turn injection, the turn markers and ``reserved`` strings (special tokens of other tokenizers)
    are escaped in roles and texts by replacing their first character with an HTML entity such as ``&#60;``.
    A ``&`` that could be read as the start of such an entity is also escaped, which makes escaping reversible.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        if any(
            len(token) < 2 or re.search(r"[&#;\n]|^\d", token)
            for token in self._controls()
        ):
            raise ValueError(
                "A control string needs two characters, and none that entities are made of"
            )
        first_chars = {self.turn_start[0], self.turn_end[0]}
        if first_chars & set(self.turn_start[1:] + self.turn_end[1:]):
            raise ValueError(
                "The first characters of the turn markers must not recur in them"
            )

    def _controls(self) -> list[str]:
        return [self.turn_start, self.turn_end, *self.reserved]

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        """Escape all control tokens in ``text``, including ``extra_tokens``."""
        tokens = ["&#", *self._controls(), *extra_tokens]
        for first_char in dict.fromkeys(token[0] for token in tokens):
            suffix_pattern = "|".join(
                _escape_regex(token[1:]) for token in tokens if token[0] == first_char
            )
            text = regexp_replace(
                text,
                f"{_escape_regex(first_char)}(?={suffix_pattern})",
                _to_html_entity(first_char),
            )
        return text

    def unescape(self, text: Column, *extra_tokens: str) -> Column:
        """Restore text that was escaped with ``escape``."""
        for first_char in dict.fromkeys(
            token[0] for token in [*self._controls(), *extra_tokens, "&#"]
        ):
            text = replace(text, lit(_to_html_entity(first_char)), lit(first_char))
        return text


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render each conversation's ``turns`` and return ``conv_id``, the ``formatted`` text and its ``loss_mask``.

    The mask has one span per turn in a trained role, covering the escaped text without markers. Each span has a
    zero-based ``start`` and a ``length`` in UTF-8 bytes. Null roles and texts are treated as empty strings. Empty
    ``turns`` produce an empty string and null ``turns`` produce null. Null ids and duplicate rows are preserved;
    extra columns are ignored.
    """
    turn_suffix = template.turn_end + "\n"

    def build_segment(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        return struct(
            concat(
                lit(template.turn_start), template.escape(role, "\n"), lit("\n")
            ).alias("opening"),
            template.escape(text).alias("body"),
            role.isin(*template.trained_roles).alias("trained"),
        )

    def render_segment(segment: Column) -> Column:
        return concat(segment["opening"], segment["body"], lit(turn_suffix))

    def build_loss_span(segment: Column, end_offset: Column) -> Column:
        length = octet_length(segment["body"])
        start = end_offset - len(turn_suffix.encode()) - length
        return when(
            segment["trained"], struct(start.alias("start"), length.alias("length"))
        )

    end_offsets = _prefix_sums(
        transform("pieces", lambda x: octet_length(render_segment(x))), size("pieces")
    )
    return conversations.select(
        "conv_id", evaluate_once(pieces=transform("turns", build_segment))
    ).select(
        "conv_id",
        evaluate_once(
            formatted=array_join(transform("pieces", render_segment), ""),
            loss_mask=array_compact(zip_with("pieces", end_offsets, build_loss_span)),
        ),
    )


def _prefix_sums(values: Column, n_values: Column) -> Column:
    """Compute inclusive prefix sums, doubling the stride on each pass to avoid quadratic work on long conversations."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), floor(log2(greatest(n_values, lit(1))))), values, scan_step
    )


def parse_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_chats`` into ``conv_id``, ``formatted``, ``turns`` and ``loss_text``.

    ``loss_text`` is the unescaped text of the loss mask spans, concatenated without a separator.
    """

    def parse_turn(segment: Column) -> Column:
        parts = split(substring_index(segment, template.turn_end, 1), "\n", 2)
        return struct(
            template.unescape(parts[0], "\n").alias("role"),
            template.unescape(parts[1]).alias("text"),
        )

    def extract_loss_text(utf8_bytes: Column) -> Column:
        spans = transform(
            "loss_mask",
            lambda span: substring(utf8_bytes, span["start"] + 1, span["length"]),
        )
        return array_join(
            transform(spans, lambda span: template.unescape(span.cast("string"))), ""
        )

    turns = transform(
        array_remove(split("formatted", _escape_regex(template.turn_start)), ""),
        parse_turn,
    )
    loss_text = let(col("formatted").cast("binary"), extract_loss_text)
    return chats.select(
        "conv_id", "formatted", evaluate_once(turns=turns, loss_text=loss_text)
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute sizes and SHA-256 digests of the ``parse_chats`` output, to audit formatted chats against their source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_chats(chats, template).select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
