"""Chat formatting with round-trip validation: rendered output is parsed back and compared with the input.

The grammar, using the markers of a ``ChatTemplate``:

    conversation = { turn }
    turn         = opening text closing | other_opening text other_separator text other_closing
    text         = { any character | escape followed by a literal character }

Each turn is first rendered without escaping. Until it round-trips, the next conflicting control string is escaped
everywhere it occurs in the turn. Ordinary text is therefore never modified.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmill.llm.frames import sanitize_text

TURNS_PER_PART = 1024
CHUNK_CHARS = 1 << 20
ROWS_PER_BATCH = 256
CHUNK_SCHEMA = "part long, piece int, whole boolean, text string, loss_spans array<struct<start: int, end: int>>"
AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
AUDIT_CHARS = 2 * 64


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` (exclusive) are the offsets of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when a rendered chat does not match the template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """Chat markers. ``roles`` holds (role, opening, closing). Other roles are written between the ``other`` markers."""

    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "<s>", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    escape: str = "<esc>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        openings = [opening for _, opening, _ in self.roles] + [
            self.other[0],
            self.escape,
        ]
        if len(set(openings)) < len(openings) or not all(self.controls):
            raise ValueError(
                "Every kind of turn needs an opening of its own, and no marker may be empty."
            )

    @cached_property
    def controls(self) -> list[str]:
        """All control strings (the markers and the escape sequence), longest first."""
        markers = {marker for _, *pair in self.roles for marker in pair} | {
            *self.other,
            self.escape,
        }
        return sorted(markers, key=lambda marker: (-len(marker), marker))

    @cached_property
    def _control_pattern(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered chat into turns, left to right without backtracking."""
        turns, position = [], 0
        while position < len(rendered):
            opening = self._control_pattern.match(rendered, position)
            matching_roles = [
                entry for entry in self.roles if opening and entry[1] == opening[0]
            ]
            if matching_roles:
                (role, _, closing), start = matching_roles[0], opening.end()
            elif opening and opening[0] == self.other[0]:
                role, end = self._read_text(rendered, opening.end(), self.other[1])
                closing = self.other[2]
                start = end + len(self.other[1])
            else:
                raise ChatSyntaxError(f"No turn opens at character {position}.")
            text, end = self._read_text(rendered, start, closing)
            turns.append(Turn(role, text, start, end))
            position = end + len(closing)
        return turns

    def render_turn(self, role: str, text: str) -> str:
        """Render one turn, escaping control strings until it parses back to the same role and text."""
        escaped: list[str] = []
        while not self._recovers(
            rendered := self._render(role, text, escaped), role, text
        ):
            matches = (
                match[0]
                for content in (role, text)
                for match in self._control_pattern.finditer(content)
            )
            conflict = next(
                (control for control in matches if control not in escaped), None
            )
            if conflict is None:
                raise ValueError(
                    "The template is ambiguous: its markers overlap with each other or with a text's end."
                )
            escaped.append(conflict)
        return rendered

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns. Return the string and its loss mask: (start, end) spans of trained roles' text."""
        rendered = "".join(self.render_turn(role, text) for role, text in turns)
        parsed = self.parse(rendered)
        if [turn[:2] for turn in parsed] != turns:
            raise ValueError("The template is ambiguous where one turn meets the next.")
        return rendered, [
            (turn.start, turn.end) for turn in parsed if turn.role in self.trained_roles
        ]

    def unescape(self, text: str) -> str:
        """Remove escape sequences from rendered text to restore the original."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def _render(self, role: str, text: str, escaped: Collection[str]) -> str:
        def escape_controls(content: str) -> str:
            lookahead = f"(?={'|'.join(map(re.escape, escaped))})"
            return (
                re.sub(lookahead, lambda _: self.escape, content)
                if escaped
                else content
            )

        for name, opening, closing in self.roles:
            if name == role:
                return opening + escape_controls(text) + closing
        return (
            self.other[0]
            + escape_controls(role)
            + self.other[1]
            + escape_controls(text)
            + self.other[2]
        )

    def _recovers(self, rendered: str, role: str, text: str) -> bool:
        try:
            return [turn[:2] for turn in self.parse(rendered)] == [(role, text)]
        except ChatSyntaxError:
            return False

    def _read_text(self, rendered: str, start: int, closing: str) -> tuple[str, int]:
        control = self._control_pattern.search(rendered, start)
        while control and control[0] == self.escape:
            control = self._control_pattern.search(rendered, control.end() + 1)
        if not control or control[0] != closing:
            raise ChatSyntaxError(
                f"The text at character {start} is not closed by {closing}."
            )
        return self.unescape(rendered[start : control.start()]), control.start()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Render chats as ``conv_id``, ``part``, ``piece``, ``whole``, ``text`` and ``loss_spans`` (in code points).

    A typical conversation produces one row in part 0, flagged ``whole``. A very large one is split at turn boundaries:
    first by turn number into parts, which run in different tasks, then into chunks of about ``piece_chars``. To rebuild
    it, concatenate its rows by ``part`` (nulls last) and ``piece``. Turns are sorted by number (nulls last), role and
    text, and duplicates are kept. A null role or text is treated as empty. Rows with a null id form one conversation.
    """
    normalized_df = turns_df.select(
        F.col(id_col).alias("conv_id"),
        F.floor(F.col(turn_col) / TURNS_PER_PART).alias("part"),
        F.col(turn_col).alias("turn"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    schema = _schema_with_conv_id(normalized_df, CHUNK_SCHEMA)

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int]]:
        for (conv_id, part), records in groupby(
            _iter_records(batches), itemgetter("conv_id", "part")
        ):
            first = next(records)
            chunks = _chunk_turns(
                records if first["notice"] else chain([first], records), piece_chars
            )
            for index, (chunk, next_chunk) in enumerate(
                pairwise(chain(chunks, [None]))
            ):
                is_whole = (
                    part == 0
                    and not first["notice"]
                    and index == 0
                    and next_chunk is None
                )
                text, spans = template.render(chunk)
                yield (conv_id, part, index, is_whole, text, spans), len(text)

    # A sentinel row, sorted before the turns of part 0, signals that the conversation has other parts.
    sentinels_df = (
        normalized_df.where("part is distinct from 0")
        .selectExpr("conv_id", "0L as part", "true as notice")
        .distinct()
    )
    partitioned_df = normalized_df.unionByName(
        sentinels_df, allowMissingColumns=True
    ).repartition("conv_id", "part")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "part", F.desc("notice"), F.asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(render_parts(batches), schema), schema
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``format_chats`` output into per-conversation counts and checksums for reconciliation with the source.

    ``turns_sha256`` hashes the role and text of the ``n_turns`` parsed turns, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. A ``whole`` conversation is audited
    map-side, so its text is not shuffled again. A digest must be computed sequentially, so the chunks of any other
    conversation are streamed through a single task in order, using constant memory.
    """
    partial_schema = _schema_with_conv_id(
        formatted_df, f"{CHUNK_SCHEMA}, audit struct<{AUDIT_SCHEMA}>"
    )
    schema = _schema_with_conv_id(formatted_df, AUDIT_SCHEMA)

    def audit_unsplit_chats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        for chunk in _iter_records(batches):
            if chunk["whole"]:
                yield {
                    "conv_id": chunk["conv_id"],
                    "audit": _audit_conversation([chunk], template),
                }, AUDIT_CHARS
            else:
                yield chunk, len(chunk["text"])

    def finalize_audits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        for conv_id, chunks in groupby(_iter_records(batches), itemgetter("conv_id")):
            first = next(chunks)
            yield {"conv_id": conv_id} | (
                first["audit"] or _audit_conversation(chain([first], chunks), template)
            ), AUDIT_CHARS

    chunks_df = formatted_df.select(
        _schema_with_conv_id(formatted_df, CHUNK_SCHEMA).names
    )
    partitioned_df = chunks_df.mapInArrow(
        lambda batches: _to_record_batches(
            audit_unsplit_chats(batches), partial_schema
        ),
        partial_schema,
    ).repartition("conv_id")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part"), "piece"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(finalize_audits(batches), schema), schema
    )


def _audit_conversation(chunks: Iterable[dict], template: ChatTemplate) -> dict:
    """Compute the ``AUDIT_SCHEMA`` fields for one conversation. Its chunks must be in order."""
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for chunk in chunks:
        text = chunk["text"]
        parsed = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in chunk["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(parsed)
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _schema_with_conv_id(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["conv_id"], *StructType.fromDDL(columns_ddl)])


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _chunk_by_weight(weighted_items: Iterable[tuple], limit: int) -> Iterator[list]:
    """Chunk consecutive items from (item, weight) pairs, ending each chunk once its total weight reaches ``limit``."""
    chunk, total = [], 0
    for item, weight in weighted_items:
        chunk.append(item)
        total += weight
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _chunk_turns(
    turns: Iterable[dict], piece_chars: int
) -> Iterator[list[tuple[str, str]]]:
    pairs = ((turn["role"], turn["text"]) for turn in turns)
    return _chunk_by_weight(
        ((pair, len(pair[0]) + len(pair[1]) + 1) for pair in pairs), piece_chars
    )


def _to_record_batches(
    weighted_rows: Iterable[tuple[tuple | dict, int]], schema: StructType
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(to_arrow_schema(schema))
    for rows in _chunk_by_weight(weighted_rows, CHUNK_CHARS):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
