"""Format conversations for fine-tuning using a finite-state machine defined by a chat template.

The machine has a start state and one state per role. Each turn transitions to its role's state, which emits the
opening marker, the escaped text and the closing marker as segments, each with a loss mask flag. An invalid
transition, or a conversation ending in a non-final state, is reported as an error on that turn, and processing
continues from the new state.

Escaped text never contains a marker, so message content cannot terminate its turn or inject another one.
"""

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    flatten,
    get,
    isnull,
    lag,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ratewright.llm.frames import text_of

# Conversations are split into chunks of this many turn numbers, so that very long ones are spread across tasks.
TURNS_PER_CHUNK = 1024
_BATCH_ROWS = 1024
_DIGEST_FIELDS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,"
    " first_error string"
)


@dataclass(frozen=True)
class Role:
    """A role's state: its markers, loss flags, allowed next roles and whether a conversation may end on it."""

    opening: str
    closing: str
    followers: tuple[str, ...] = ()
    final: bool = False
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: the ``roles``, the roles allowed ``first``, and the ``start`` marker.

    A turn with an unknown role is flagged as an error but still rendered, with the role name between the first two
    ``other_role`` markers and the text between the last two.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    start: str = "<s>"
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self):
        if unknown := {
            *self.first,
            *(name for role in self.roles.values() for name in role.followers),
        } - {*self.roles}:
            raise ValueError(f"the template lacks the roles {sorted(unknown)}")
        if (
            len(
                {
                    self.start,
                    self.other_role[0],
                    *(role.opening for role in self.roles.values()),
                }
            )
            < len(self.roles) + 2
        ):
            raise ValueError(
                "the start and each role need an opening marker of their own"
            )
        for marker, other in itertools.product(self.markers(), repeat=2):
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"a marker has two or more characters and no backslash: {marker!r}"
                )
            if (marker != other and marker in other) or any(
                map(other.startswith, _proper_suffixes(marker))
            ):
                raise ValueError(f"markers must not overlap: {marker!r} and {other!r}")

    def markers(self) -> list[str]:
        """Return the template's distinct markers in sorted order."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.start, *self.other_role, *role_markers})

    def escape(self, text: Column) -> Column:
        """Escape text by doubling backslashes and inserting a backslash after the first character of each marker."""
        marker_parts = [
            (re.escape(marker[0]), re.escape(marker[1:]))
            for marker in ("\\", *self.markers())
        ]
        first_chars = "".join(sorted({first for first, _ in marker_parts}))
        lookarounds = "|".join(
            f"(?<={first})(?={rest})" for first, rest in marker_parts
        )
        return regexp_replace(text, f"[{first_chars}](?:{lookarounds})", r"$0\\")


def _proper_suffixes(marker: str) -> list[str]:
    return [marker[start:] for start in range(1, len(marker))]


def unescape(text: Column) -> Column:
    """Undo :meth:`ChatTemplate.escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCTION_TEMPLATE = ChatTemplate(
    first=("system", "user"),
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followers=("user",)),
        "user": Role("[INST]", "[/INST]", followers=("assistant",)),
        "assistant": Role(
            "[REPLY]", "</s>", followers=("user",), final=True, text_loss=True
        ),
    },
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return one row per turn with ``conv_id``, zero-based ``position``, ``is_last``, ``segments`` and ``error``.

    Each segment has a ``text`` and a ``loss`` flag.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. ``error`` is
    null, ``unknown_role``, ``out_of_order`` or, on the last turn only, ``unfinished``. Text is never truncated.
    Other columns are ignored, and empty input produces no rows.
    """
    role = col("role")
    text = template.escape(col("text"))
    turns = turns.select(
        "conv_id", "turn", text_of("role").alias("role"), text_of().alias("text")
    )

    def build_segments(*parts: tuple[str | Column, bool]) -> Column:
        return array(
            *(
                struct(lit(part).alias("text"), lit(loss).alias("loss"))
                for part, loss in parts
            )
        )

    def render_turn(state: Role) -> Column:
        return build_segments(
            (state.opening, False),
            (text, state.text_loss),
            (state.closing, state.closing_loss),
        )

    before_name, after_name, after_text = template.other_role
    header = concat(lit(before_name), template.escape(role), lit(after_name))
    role_cases = (
        when(role == name, render_turn(state)) for name, state in template.roles.items()
    )
    segments = coalesce(
        *role_cases, build_segments((header, False), (text, False), (after_text, False))
    )
    is_first = isnull("previous")
    segments = concat(
        F.slice(build_segments((template.start, False)), 1, is_first.cast("int")),
        segments,
    )

    is_allowed = when(is_first, role.isin(*template.first))
    for name, state in template.roles.items():
        is_allowed = is_allowed.when(
            col("previous") == name, role.isin(list(state.followers))
        )
    final_roles = [name for name, state in template.roles.items() if state.final]
    error = (
        when(~role.isin(list(template.roles)), "unknown_role")
        .when(~is_allowed.otherwise(True), "out_of_order")
        .when(col("is_last") & ~role.isin(final_roles), "unfinished")
    )
    indexed_turns = _add_turn_positions(turns, stretch_turns)
    return indexed_turns.select(
        "conv_id",
        "position",
        "is_last",
        segments.alias("segments"),
        error.alias("error"),
    )


def _add_turn_positions(turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Add each turn's ``position``, the ``previous`` turn's role and an ``is_last`` flag.

    A per-chunk summary without the text column supplies each chunk's starting offset and the preceding chunk's
    last role.
    """
    chunk_index = expr(f"coalesce(turn div {stretch_turns:d}, {2**63 - 1})").alias(
        "number"
    )
    turns = turns.withColumn("stretch", struct("conv_id", chunk_index))
    chunks = turns.groupBy("stretch").agg(
        count("*").alias("n"), F.max(struct("turn", "role"))["role"].alias("end")
    )
    conv_window = Window.partitionBy("stretch.conv_id").orderBy("stretch.number")
    chunk_offsets = chunks.select(
        "stretch",
        lag("end").over(conv_window).alias("entry"),
        (F.sum("n").over(conv_window) - col("n")).alias("earlier"),
        F.sum("n").over(Window.partitionBy("stretch.conv_id")).alias("n_turns"),
    )
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    indexed_turns = turns.join(chunk_offsets, "stretch").withColumns(
        {
            "position": col("earlier") + row_number().over(chunk_window) - 1,
            "previous": coalesce(lag("role").over(chunk_window), "entry"),
        }
    )
    return indexed_turns.withColumn("is_last", col("position") == col("n_turns") - 1)


def assemble_conversations(
    formatted: DataFrame, max_turns: int | None = None
) -> DataFrame:
    """Aggregate :func:`format_turns` output into training examples: ``conv_id, part, text, segments, valid``.

    By default each conversation is a single row with ``part`` 0. If that row could be too large, set ``max_turns``
    to split it into multiple parts. Later parts do not repeat the start marker or the system turn.
    """
    part_expr = "0L" if max_turns is None else f"position div {max_turns:d}"
    parts = formatted.groupBy("conv_id", expr(f"{part_expr} AS part")).agg(
        flatten(
            sort_array(collect_list(struct("position", "segments")))["segments"]
        ).alias("segments"),
        (count("error") == 0).alias("valid"),
    )
    return parts.select(
        "conv_id",
        "part",
        array_join("segments.text", "").alias("text"),
        "segments",
        "valid",
    )


def parse_formatted_turns(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Add the rendered turn as ``written``, the ``role`` and ``text`` parsed from its markers, and ``loss_text``."""
    df = formatted.withColumn("written", array_join("segments.text", ""))
    df = df.withColumn(
        "body", regexp_replace("written", rf"\A{re.escape(template.start)}", "")
    )
    first_chars = re.escape(
        "".join(sorted({marker[0] for marker in template.markers()}))
    )
    df = df.withColumn(
        "fields",
        split(
            "body",
            f"(?=[{first_chars}])({'|'.join(map(re.escape, template.markers()))})",
        ),
    )
    role_cases = (
        when(col("body").startswith(state.opening), name)
        for name, state in template.roles.items()
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    return df.select(
        *formatted.columns,
        "written",
        coalesce(*role_cases, unescape(get("fields", 1))).alias("role"),
        unescape(element_at("fields", -2)).alias("text"),
        unescape(array_join(loss_segments["text"], "")).alias("loss_text"),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the parsed turns, for reconciliation with the input.

    Turns are parsed by :func:`parse_formatted_turns`. ``turns_sha256`` covers each turn's role and text, each
    followed by a newline, and ``loss_sha256`` covers the unescaped text included in the loss. Conversations that are
    already complete, contiguous and ordered within a partition are hashed map-side. The rest are shuffled and hashed
    incrementally, so a very long conversation is never held in memory.
    """
    turns = parse_formatted_turns(formatted, template).selectExpr(
        "conv_id",
        r"""struct(
            position, is_last, error, binary(concat(role, '\n', text, '\n')) AS listed, binary(loss_text) AS loss,
            length(loss_text) AS loss_chars, length(written) AS formatted_chars
        ) AS turn""",
        f"CAST(NULL AS struct<{_DIGEST_FIELDS}>) AS digest",
    )
    schema = turns.schema.toNullable()
    digest = partial(_digest_complete_conversations, schema=to_arrow_schema(schema))
    preaggregated = turns.mapInArrow(partial(digest, are_whole=False), schema)
    repartitioned = preaggregated.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn.position"
    )
    return repartitioned.mapInArrow(partial(digest, are_whole=True), schema).select(
        "conv_id", "digest.*"
    )


def _digest_complete_conversations(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, are_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Collapse consecutive rows that form a complete conversation into one digest row. Other rows pass through."""

    def generate_rows() -> Iterator[dict]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, group in itertools.groupby(rows, itemgetter("conv_id")):
            head = list(itertools.islice(group, _BATCH_ROWS))
            if head[0]["turn"] and (
                are_whole or _is_complete_conversation([row["turn"] for row in head])
            ):
                yield {
                    "conv_id": conv_id,
                    "digest": _digest_conversation(
                        row["turn"] for row in itertools.chain(head, group)
                    ),
                }
            else:
                yield from itertools.chain(head, group)

    output_rows = generate_rows()
    while batch_rows := list(itertools.islice(output_rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _is_complete_conversation(turns: list[dict]) -> bool:
    return turns[-1]["is_last"] and all(
        turn["position"] == index for index, turn in enumerate(turns)
    )


def _digest_conversation(turns: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    error = None
    for turn in turns:
        turns_hash.update(turn["listed"])
        loss_hash.update(turn["loss"])
        counts.update(
            n_turns=1,
            loss_chars=turn["loss_chars"],
            formatted_chars=turn["formatted_chars"],
        )
        error = error or turn["error"]
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        "first_error": error,
    }
