"""Column expressions that render conversation turns with a chat template and parse them back."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearvote.functions.columns import let
from nearvote.llm.arrays import (
    FIXED_WIDTH,
    slice_code_points,
    encode_code_points,
    prefix_sums,
)

ASSISTANT = "assistant"
# Control tokens that mark the start of a conversation and the start and end of each role's turn.
BOS_TOKEN = "<s>"
ROLE_START_TOKENS = {"system": "[SYS]", "user": "[INST]", ASSISTANT: "[ANSWER]"}
ROLE_END_TOKENS = {"system": "[/SYS]", "user": "[/INST]", ASSISTANT: "</s>"}
# A custom role's name goes between ROLE_OPENING and ROLE_CLOSING, and its turn ends with TURN_CLOSING.
ROLE_OPENING = "[ROLE]"
ROLE_CLOSING = "[/ROLE]"
TURN_CLOSING = "[/TURN]"
CONTROL_TOKENS = (
    BOS_TOKEN,
    *ROLE_START_TOKENS.values(),
    *ROLE_END_TOKENS.values(),
    ROLE_OPENING,
    ROLE_CLOSING,
    TURN_CLOSING,
)


def _regex_alternation(strings) -> str:
    return "|".join(map(re.escape, dict.fromkeys(strings)))


_CONTROL_PREFIX_PATTERN = r"([<\[])"
_CONTROL_SUFFIX_PATTERN = (
    rf"(?=\\*(?:{_regex_alternation(token[1:] for token in CONTROL_TOKENS)}))"
)
_TURN_PATTERN = (
    f"(?s)({_regex_alternation(ROLE_START_TOKENS.values())}|{re.escape(ROLE_OPENING)}.*?{re.escape(ROLE_CLOSING)})"
    f"(.*?)(?:{_regex_alternation([*ROLE_END_TOKENS.values(), TURN_CLOSING])})"
)


def escape(text: Column) -> Column:
    """Escape each control token with a backslash after its first character. Already escaped tokens get another."""
    return F.regexp_replace(
        text, _CONTROL_PREFIX_PATTERN + _CONTROL_SUFFIX_PATTERN, r"$1\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(
        text, _CONTROL_PREFIX_PATTERN + r"\\" + _CONTROL_SUFFIX_PATTERN, "$1"
    )


def _map_values(key: Column, mapping: dict[str, str], default: Column) -> Column:
    return F.coalesce(
        *[F.when(key == name, value) for name, value in mapping.items()], default
    )


def render(turns: Column) -> Column:
    """Render an array of (`role`, `text`) turns as a struct of the `formatted` text and its `loss_mask`.

    The mask holds the `start` and exclusive `end`, in code points, of each assistant text. Nulls are treated as empty.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        header = _map_values(
            role,
            ROLE_START_TOKENS,
            F.concat(F.lit(ROLE_OPENING), escape(role), F.lit(ROLE_CLOSING)),
        )
        rendered = F.concat(
            header,
            escape(text),
            _map_values(role, ROLE_END_TOKENS, F.lit(TURN_CLOSING)),
        )
        return F.struct(rendered.alias("text"), (role == ASSISTANT).alias("is_learned"))

    def get_loss_span(turn: Column, end: Column) -> Column:
        start = (
            end
            - F.length(turn["text"])
            + len(BOS_TOKEN)
            + len(ROLE_START_TOKENS[ASSISTANT])
        )
        span = F.struct(
            start.alias("start"),
            (end + len(BOS_TOKEN) - len(ROLE_END_TOKENS[ASSISTANT])).alias("end"),
        )
        return F.when(turn["is_learned"], span)

    def assemble(rendered_turns: Column) -> Column:
        end_offsets = prefix_sums(
            F.transform(rendered_turns, lambda turn: F.length(turn["text"]))
        )
        return F.struct(
            F.concat(F.lit(BOS_TOKEN), F.array_join(rendered_turns["text"], "")).alias(
                "formatted"
            ),
            F.array_compact(
                F.zip_with(rendered_turns, end_offsets, get_loss_span)
            ).alias("loss_mask"),
        )

    return let(F.transform(turns, render_turn), assemble)


def parse(formatted: Column) -> Column:
    """Parse formatted text back into the turns that were passed to `render`."""

    def parse_turn(header: Column, text: Column) -> Column:
        custom_role = header.substr(
            F.lit(len(ROLE_OPENING) + 1),
            F.length(header) - len(ROLE_OPENING + ROLE_CLOSING),
        )
        role = _map_values(
            header,
            {token: role for role, token in ROLE_START_TOKENS.items()},
            unescape(custom_role),
        )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.zip_with(
        *[
            F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group)
            for group in (1, 2)
        ],
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape and concatenate the text spans covered by `loss_mask`."""

    def extract_span(encoded: Column, span: Column) -> Column:
        # Start decoding one character early so that a leading U+FEFF is not treated as a byte order mark.
        padded = F.decode(
            slice_code_points(
                encoded, span["start"] - 1, span["end"] - span["start"] + 1
            ),
            FIXED_WIDTH,
        )
        return unescape(F.substr(padded, F.lit(2)))

    span_texts = let(
        encode_code_points(formatted),
        lambda encoded: F.transform(
            loss_mask, lambda span: extract_span(encoded, span)
        ),
    )
    return F.array_join(span_texts, "")
