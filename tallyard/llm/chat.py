"""Format conversations for training by running a chat template's state machine over their turns.

A typical conversation produces one row. Very long conversations are split into pages of turns that are formatted by
separate tasks. A task does not know its page's initial state, so it runs the state machine from every possible state.
The resulting transition tables are then composed in page order.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.chat_template import INVALID_STATE, INSTRUCTION_TEMPLATE, ChatTemplate
from tallyard.llm.tasks import stream_groups
from tallyard.sources.scratch import materialize

_LAST_PAGE = 2**63 - 1
_SEGMENT_TYPE = pa.struct({"text": pa.string(), "loss": pa.bool_()})
_PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.int64(),
        "segments": pa.list_(_SEGMENT_TYPE),
        "outcomes": pa.list_(pa.string()),
    }
)
_FINAL_STATE_SCHEMA = pa.schema({"state": pa.string()})
_DIGEST_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
    }
    | {"formatted_chars": pa.int64(), "valid": pa.bool_(), "complete": pa.bool_()}
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_page: int = 1024,
    chars_per_piece: int = 4 << 20,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, page, piece, formatted, segments, valid, complete``.

    ``segments`` holds each span of the ``formatted`` text with its ``loss`` flag. Order by ``page`` and ``piece`` to
    reassemble a conversation. It is ``valid`` if the template allows its role sequence, and ``complete`` if it also
    ends in a final state. Invalid conversations are still formatted, so the caller can decide how to handle them.

    Null texts and roles are treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. A turn's text is
    never split across pieces. Other columns are ignored, and empty input yields empty output.
    """
    paged_df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.floor(F.col("turn") / turns_per_page), F.lit(_LAST_PAGE))
        .cast("bigint")
        .alias("page"),
        "turn",
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    format_page = partial(
        _format_page, template=template, chars_per_piece=chars_per_piece
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    pieces = materialize(
        stream_groups(
            paged_df, ["conv_id", "page"], sort_keys, format_page, _PIECE_SCHEMA
        ),
        "chat-pieces",
    )

    compute_state = partial(_compute_final_state, template=template)
    end_states = stream_groups(
        pieces.drop("segments"),
        ["conv_id"],
        ["page", "piece"],
        compute_state,
        _FINAL_STATE_SCHEMA,
    )
    return pieces.join(
        end_states.withColumnRenamed("conv_id", "ended"),
        F.col("conv_id").eqNullSafe(F.col("ended")),
    ).select(
        "conv_id",
        "page",
        "piece",
        F.array_join("segments.text", "").alias("formatted"),
        "segments",
        (F.col("state") != INVALID_STATE).alias("valid"),
        F.col("state").isin(*template.final_states).alias("complete"),
    )


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute per-conversation digests of ``format_chats`` output to verify that nothing was lost or mislabelled.

    ``turns_sha256`` covers the role and text of each turn parsed from the formatted text, each followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss. A digest must be
    computed sequentially, so each conversation is streamed through a single task.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"].alias(
        "learned"
    )
    pieces = formatted_df.select(
        "conv_id", "page", "piece", "formatted", loss_texts, "valid", "complete"
    )
    return stream_groups(
        pieces,
        ["conv_id"],
        ["page", "piece"],
        partial(_digest_conversation, template=template),
        _DIGEST_SCHEMA,
    )


def _format_page(
    turns: Iterator[dict], template: ChatTemplate, chars_per_piece: int
) -> Iterator[dict]:
    piece_index, segments, n_chars, states = 0, [], 0, list(template.transitions)
    for turn in turns:
        if n_chars >= chars_per_piece:
            yield {"piece": piece_index, "segments": segments, "outcomes": states}
            piece_index, segments, n_chars, states = (
                piece_index + 1,
                [],
                0,
                list(template.transitions),
            )
        states = [template.step(state, turn["role"]) for state in states]
        turn_segments = template.segments(turn["role"], turn["text"])
        segments += turn_segments
        n_chars += sum(len(text) for text, _ in turn_segments)
    yield {"piece": piece_index, "segments": segments, "outcomes": states}


def _compute_final_state(
    pieces: Iterator[dict], template: ChatTemplate
) -> Iterator[dict]:
    state = template.start
    for piece in pieces:
        state = dict(zip(template.transitions, piece["outcomes"])).get(
            state, INVALID_STATE
        )
    yield {"state": state}


def _digest_conversation(
    pieces: Iterator[dict], template: ChatTemplate
) -> Iterator[dict]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for piece in pieces:
        stats["formatted_chars"] += len(piece["formatted"])
        stats.update(valid=piece["valid"], complete=piece["complete"])
        for role, text in template.read_turns(piece["formatted"]):
            stats["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for text in map(template.unescape, piece["learned"]):
            stats["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    yield stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
