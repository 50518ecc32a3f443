"""Format conversations as training windows of bounded length.

Prefix sums of the turns' token counts choose the spans: a window takes as many
new turns as its budget allows, and a turn is never cut.  Every window begins
with the conversation's system turn and, where room is left, repeats the latest
turns of the window before.  Loss falls on assistant texts only, and only where
they appear first, so each is learned once.

Turns are marked by control strings.  Where a text holds such a string itself,
a backslash breaks it up; ``unescaped`` takes the backslashes out again.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattwise.llm.packing import encoder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that tokenizers or chat templates may read as commands.
CONTROLS = (TURN, TEXT, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]",
            "<<SYS>>", "<</SYS>>")
_TO_BREAK = re.compile(r"\\|" + "|".join(map(re.escape, CONTROLS)))
_BREAKS = re.compile(r"\\(\\?)")
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escaped(text: str) -> str:
    """Double every backslash, and put one behind the first character of every control string."""
    return _TO_BREAK.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)


def unescaped(text: str) -> str:
    return _BREAKS.sub(r"\1", text)


@dataclass
class Windows:
    """One conversation's turns as they come; ``sums`` are prefix sums of their tokens."""

    budget: int
    history: int
    number: int = 0
    system: tuple[str, str, int] | None = None
    turns: list[tuple[str, str]] = field(default_factory=list)
    sums: list[int] = field(default_factory=lambda: [0])
    fresh: int = 0  # the first turn that no window has shown yet

    def lead(self) -> int:
        return self.system[2] if self.system and self.number else 0

    def full(self, tokens: int) -> bool:
        """Whether a further turn would exceed the budget."""
        return len(self.turns) > self.fresh and self.lead() + self.sums[-1] - self.sums[self.fresh] + tokens > self.budget

    def add(self, role: str, text: str, tokens: int) -> None:
        if not self.turns and not self.number and role == "system":
            self.system = role, text, tokens
        self.turns.append((role, text))
        self.sums.append(self.sums[-1] + tokens)

    def close(self) -> tuple[int, str, int, list[dict], int]:
        """The window's number, text, start of what is new in it, spans with loss, and tokens."""
        room = min(self.history, self.budget - self.lead() - (self.sums[-1] - self.sums[self.fresh]))
        first = min(self.fresh, bisect_left(self.sums, self.sums[self.fresh] - max(room, 0)))
        old = self.turns[first:self.fresh]
        if self.system and self.number and old[:1] != [self.system[:2]]:
            old = [self.system[:2], *old]
        parts, at, loss = [self.shown(*turn) for turn in old], 0, []
        begin = at = sum(map(len, parts))
        for role, text in self.turns[self.fresh:]:
            parts.append(self.shown(role, text))
            end = at + len(parts[-1])
            if role == "assistant":
                loss.append({"start": end - len(END) - len(escaped(text)), "end": end - len(END)})
            at = end
        out = self.number, "".join(parts), begin, loss, self.lead() + self.sums[-1] - self.sums[first]
        self.number += 1
        keep = bisect_left(self.sums, self.sums[-1] - self.history)
        self.turns, self.sums = self.turns[keep:], [x - self.sums[keep] for x in self.sums[keep:]]
        self.fresh = len(self.turns)
        return out

    @staticmethod
    def shown(role: str, text: str) -> str:
        return f"{TURN}{escaped(role)}{TEXT}{escaped(text)}{END}"


def _format(ranks_file: str | None, budget: int, history: int):
    def run(batches):
        model = encoder(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        names = ["conv_id", "window", "text", "new_from", "loss", "n_tokens"]
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), span, pa.int64()]
        conv, open_one, rows = None, None, []
        for batch in batches:
            for key, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text"))):
                if open_one is None or key != conv:
                    if open_one:
                        rows.append((conv, *open_one.close()))
                    conv, open_one = key, Windows(budget, history)
                tokens = len(model.encode_ordinary(open_one.shown(role, text)))
                if open_one.full(tokens):
                    rows.append((conv, *open_one.close()))
                open_one.add(role, text, tokens)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)
            rows = []
        if open_one:
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip((conv, *open_one.close()), kinds)], names)
    return run


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512,
                         ranks_file: str | None = None) -> DataFrame:
    """(conv_id, turn, role, text) -> one row per window: conv_id, window, text,
    new_from, loss and n_tokens.

    ``new_from`` is where the window's first new turn begins; ``loss`` lists the
    spans of ``text`` to learn (code points, ends exclusive).  A window has at
    most ``budget`` tokens, unless a single turn and the system turn have more;
    at most ``history`` of them repeat earlier turns.  Null roles and texts count
    as empty.  Turns are ordered by turn (nulls first), then role and text;
    repeated rows are turns of their own.  Conversations are streamed through
    sorted partitions, so a long one needs no more memory.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("role", "text")])
    sorted_rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return sorted_rows.mapInArrow(_format(ranks_file, budget, history),
                                  "conv_id long, window long, text string, new_from long, "
                                  "loss array<struct<start:long,end:long>>, n_tokens long")


def _read_back(batches):
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, state = None, None

    def result() -> pa.RecordBatch:
        values = conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.string() if isinstance(x, str) else pa.int64()) for x in values], names)

    for batch in batches:
        for row in batch.to_pylist():
            if state is None or row["conv_id"] != conv:
                if state:
                    yield result()
                conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in _TURNS.findall(row["text"], row["new_from"]):
                state[0] += 1
                state[1].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
            for span in row["loss"]:
                text = unescaped(row["text"][span["start"]:span["end"]])
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] += len(row["text"])
    if state:
        yield result()


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per conversation its turns and the learned
    text, as counts and SHA-256 digests, to compare with the source."""
    sorted_rows = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return sorted_rows.select("conv_id", "text", "new_from", "loss").mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
