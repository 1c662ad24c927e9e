"""Chat transcripts as training windows of a token budget.

One ordered pass over the lengths of a conversation's turns cuts it into spans that
start and end with a turn.  Each window repeats the system turn and a limited stretch
of earlier turns as context, and the loss mask covers assistant texts only where they
are new, so every assistant text is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tremorlens.llm.counting import count_tokens
from tremorlens.llm.frames import values, with_computed

START, END = "<|im_start|>", "<|im_end|>"
# Turns are ordered within runs of this many turn numbers, so no task sorts the texts of a long conversation.
RUN_TURNS = 64

_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash inside every ``<|``, so no mark can occur in it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "<|nl|>")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("<|nl|>", "\n"))


def _head(role: str) -> str:
    return f"{START}{_escape_role(role)}\n"


def _formatted(role: str, text: str) -> str:
    return f"{_head(role)}{escape(text)}{END}\n"


class Spans:
    """Deals the turns of one conversation, in order, to windows of ``budget`` tokens."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.window = -1
        self.used = self.recent_tokens = 0
        self.system: tuple | None = None
        self.recent: deque[tuple] = deque()

    def add(self, turn: tuple, tokens: int, system: bool) -> list[tuple]:
        """The turns that the next turn adds to its window, itself last: earlier ones if it opens a window."""
        context: list[tuple] = []
        first = self.window < 0
        if first or self.used + tokens > self.budget:
            self.window += 1
            self.used = tokens
            if self.system:
                context.append(self.system[0])
                self.used += self.system[1]
            earlier: list[tuple] = []
            for before, size in reversed(self.recent):
                if self.used + size > self.budget:
                    break
                earlier.append(before)
                self.used += size
            context += reversed(earlier)
        else:
            self.used += tokens
        if first and system:
            self.system = turn, tokens
        else:
            self.recent.append((turn, tokens))
            self.recent_tokens += tokens
            while self.recent_tokens > self.history:
                self.recent_tokens -= self.recent.popleft()[1]
        return [*context, turn]


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Formatted windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id, window, context_turns, formatted, loss``: the first
    ``context_turns`` turns of a window repeat earlier ones, and ``loss`` lists the
    character ranges [start, end) to learn.  The formatted text of a window has at most
    ``budget`` tokens, marks and repeated turns included.  A turn is never cut: one that
    does not fit beside the system turn makes a longer window, without other turns.
    Null role and text count as empty, a null turn number comes first, and turns with
    equal numbers are ordered by role and text.
    """
    told = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("bigint").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    told = told.withColumn("run", F.floor(F.col("turn") / RUN_TURNS))
    place = F.row_number().over(Window.partitionBy("conv_id", "run").orderBy("turn", "role", "text"))
    placed = told.select("conv_id", "run", place.alias("place"), "role", "text")
    said = with_computed(placed, "text string", lambda b: [pa.array(map(_formatted, values(b, "role"), values(b, "text")), pa.string())])
    sized = count_tokens(said, tokenizer).select("conv_id", "run", "place", "n_tokens", (F.col("role") == "system").alias("system"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, current = None, None
        for batch in batches:
            owner, shown = [], []
            for i, (key, run, place, tokens, system) in enumerate(zip(*(values(batch, c) for c in batch.schema.names))):
                if spans is None or key != current:
                    spans, current = Spans(budget, history), key
                added = spans.add((run, place), tokens, system)
                owner += [i] * len(added)
                shown += [(*turn, spans.window, at < len(added) - 1) for at, turn in enumerate(added)]
            if shown:
                columns = [pa.array(c, t) for c, t in zip(zip(*shown), (pa.int64(), pa.int32(), pa.int64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *columns], ["c", "r", "p", "window", "context"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    shown = sized.repartition("conv_id").sortWithinPartitions("conv_id", "run", "place").mapInArrow(cut, f"c {kind}, r bigint, p int, window bigint, context boolean")
    known = placed.join(shown, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("run") == F.col("r")) & (F.col("place") == F.col("p")))
    grouped = known.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(F.struct("run", "place", "role", "text", "context"))).alias("turns"))

    def render(batch: pa.RecordBatch) -> list:
        context, texts, losses = [], [], []
        for shown in values(batch, "turns"):
            parts, spans, at = [], [], 0
            for turn in shown:
                head, body = _head(turn["role"]), escape(turn["text"])
                if turn["role"] == "assistant" and not turn["context"]:
                    spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
                parts.append(f"{head}{body}{END}\n")
                at += len(parts[-1])
            context.append(sum(t["context"] for t in shown))
            texts.append("".join(parts))
            losses.append(spans)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(context, pa.int32()), pa.array(texts, pa.string()), pa.array(losses, pa.list_(span))]

    rendered = with_computed(grouped, "context_turns int, formatted string, loss array<struct<start:bigint,end:bigint>>", render)
    return rendered.drop("turns")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted window."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation's windows hold, read back from their text.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  Windows stream through the task in order, so a long
    conversation needs no more memory than a short one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = None, None

        def row() -> dict:
            return {"conv_id": current, "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2], "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}

        schema = pa.schema([("conv_id", windows_key), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            done = []
            for key, context, text, loss in zip(*(values(batch, c) for c in ("conv_id", "context_turns", "formatted", "loss"))):
                if state is None or key != current:
                    if state is not None:
                        done.append(row())
                    state, current = [0, hashlib.sha256(), 0, hashlib.sha256(), 0], key
                for role, said in read_turns(text)[context:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    learned = unescape(text[span["start"] : span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([row()], schema)

    windows_key = to_arrow_type(windows.schema["conv_id"].dataType)
    kind = windows.schema["conv_id"].dataType.simpleString()
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
