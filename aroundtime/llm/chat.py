"""Conversations as token sequences for training.

The parts of each turn are encoded separately and the ids of the control
tokens are spliced in, so that no text can forge a control token. Where a text
contains a control string it is escaped as well, which keeps the printed form
unambiguous. The loss mask covers what the assistant says.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aroundtime.llm.bpe import BytePairs

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Add a backslash to every ``<|`` (and to those that have some)."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As ``escape``, and on one line."""
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


class ChatTokens(BytePairs):
    """A byte-level vocabulary with the two control tokens after its end."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.start, self.end = len(self.pieces), len(self.pieces) + 1
        self.pieces += [START.encode(), END.encode()]

    def assemble(self, roles: Sequence[str], texts: Sequence[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and loss mask of each turn."""
        parts = [part for r, t in zip(roles, texts) for part in (escape_role(r) + "\n", escape(t))]
        packed = [np.frombuffer(ids, dtype="<u4") for ids in self.encode_words([*parts, "\n"])]
        line = packed.pop()
        turns, size = [], 0
        bounds, marks = [0], []
        for role, head, body in zip(roles, packed[::2], packed[1::2]):
            turns.append(np.concatenate(([self.start], head, body, [self.end], line)).astype("<u4"))
            if role == LEARNED_ROLE:
                marks.append((size + 1 + len(head), size + 1 + len(head) + len(body)))
            size += len(turns[-1])
            bounds.append(size)
        # The mask is the prefix sum of +1 where a learned text begins and -1
        # where it ends.
        change = np.zeros(size + 1, dtype=np.int8)
        for begin, end in marks:
            change[begin] += 1
            change[end] -= 1
        mask = np.cumsum(change, dtype=np.int8)
        return turns, [mask[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """Token ids and loss masks of all turns, in order within partitions.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty. Columns: conv_id, offset (tokens before this turn), ids (packed
    little-endian 32-bit integers) and mask (a byte per token, 1 under the
    loss). A conversation lies in one partition, its turns by number; it is
    never held in memory as a whole. Repeated rows stay repeated.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)
    rows = turns.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, last, offset = ChatTokens(shared.value), None, 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                ids, masks = tokens.assemble(part["role"].tolist(), part["text"].tolist())
                offsets = []
                for conv, turn in zip(part["conv_id"].tolist(), ids):
                    offset = offset if conv == last else 0
                    offsets.append(offset)
                    last, offset = conv, offset + len(turn)
                yield pd.DataFrame(
                    {
                        "conv_id": part["conv_id"],
                        "offset": offsets,
                        "ids": [i.tobytes() for i in ids],
                        "mask": [m.tobytes() for m in masks],
                    }
                )

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(run, "conv_id long, offset long, ids binary, mask binary")


class _Digest:
    """What has been read of one conversation."""

    def __init__(self) -> None:
        self.turns, self.text = 0, hashlib.sha256()
        self.loss_chars, self.loss, self.chars = 0, hashlib.sha256(), 0

    def row(self, conv: int) -> tuple:
        return conv, self.turns, self.text.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame, definition: str) -> DataFrame:
    """Read ``format_conversations`` back: one row per conversation.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed for each turn), loss_chars and loss_sha256 (all text under the mask)
    and formatted_chars (of the printed form).
    """
    shared = formatted.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, conv, seen = ChatTokens(shared.value), None, _Digest()
        for batch in batches:
            rows = []
            for own, packed, mask in zip(batch["conv_id"].tolist(), batch["ids"], batch["mask"]):
                if own != conv:
                    if seen.turns:
                        rows.append(seen.row(conv))
                    conv, seen = own, _Digest()
                ids = np.frombuffer(packed, dtype="<u4")
                closing = int(np.flatnonzero(ids == tokens.end)[0])
                role, text = tokens.decode(ids[1:closing].tobytes()).split("\n", 1)
                learned = unescape(tokens.decode(ids[np.frombuffer(mask, dtype=np.int8) == 1].tobytes()))
                seen.turns += 1
                seen.text.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                seen.loss.update(learned.encode())
                seen.loss_chars += len(learned)
                seen.chars += len(tokens.decode(packed))
            yield pd.DataFrame(rows, columns=columns)
        if seen.turns:
            yield pd.DataFrame([seen.row(conv)], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInPandas(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
