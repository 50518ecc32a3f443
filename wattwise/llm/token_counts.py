"""Exact token counts of every prefix of a text.

A byte-pair encoding is valid exactly when every two neighbouring tokens are
what the merges make of their joined text.  So the last token of each prefix
follows from the last tokens of shorter prefixes, and one pass over a text
gives the token count of all of its prefixes.  The counts are stored as one
signed step for each character; "how many tokens has this prefix" and "how
much of the text fits into this budget" are then sums, without encoding again.

No piece of such a vocabulary reaches from a word into the blank or symbol
behind it, so the steps of a word are the same wherever it stands and are
computed once for each distinct word.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattwise.llm.storage import table

BLANK = "▁"
# Words whose steps one worker keeps; beyond that it starts anew.
KEPT_WORDS = 600_000


class PrefixCounter(dict):
    """Steps of the prefix counts of words, by word; computed when first asked for."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self.units = self.split_pattern()
        self.longest = max(map(len, self.scores))
        self.valid: dict[tuple[str, str], bool] = {}

    def split_pattern(self) -> re.Pattern:
        """Blanks, symbols and the letters behind them; no piece reaches from one run into the next."""
        if any(re.search(f"[^{BLANK}]{BLANK}|\n", piece) for piece in self.scores):
            raise ValueError("the vocabulary has pieces that span words")
        letters = "".join(sorted({x for piece in self.scores for x in piece if x.isalpha()}))
        while True:  # what follows a letter within a piece counts as a letter
            after = re.compile(f"(?<=[{re.escape(letters)}])[^{re.escape(letters)}]")
            found = {x for piece in self.scores for x in after.findall(piece)}
            if not found:
                break
            letters += "".join(sorted(found))
        inner = re.escape(letters)
        symbols = f"{BLANK}*[^{inner}{BLANK}\n]"
        return re.compile(f"{symbols}*[{inner}]+|{symbols}+|{BLANK}+|\n")

    def merged(self, text: str) -> list[str]:
        """Apply the merges to single characters, best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        while True:
            best, at = -np.inf, -1
            for k in range(len(parts) - 1):
                found = score(parts[k] + parts[k + 1])
                if found is not None and found > best:
                    best, at = found, k
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, left: str, right: str) -> bool:
        """Whether encoding the joined text gives exactly these two tokens."""
        found = self.valid[left, right] = self.merged(left + right) == [x for x in (left, right) if x]
        return found

    def __missing__(self, word: str) -> bytes:
        last, count, scores, valid = [""], [0], self.scores, self.valid
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token not in scores and start < end - 1:
                    continue
                fits = valid.get((last[start], token))
                if self.follows(last[start], token) if fits is None else fits:
                    # A character without a piece becomes its UTF-8 bytes.
                    last.append(token)
                    count.append(count[start] + (1 if token in scores else len(token.encode())))
                    break
        steps = struct.pack(f"{len(word)}b", *map(int.__sub__, count[1:], count))
        if len(word) <= 64:
            self[word] = steps
        return steps

    def steps(self, text: str) -> np.ndarray:
        """For each character, how much longer the encoding gets when the text reaches it."""
        if not text:
            return np.zeros(0, np.int8)
        if len(self) > KEPT_WORDS:
            self.clear()
        if len(self.valid) > 4 * KEPT_WORDS:
            self.valid.clear()
        words = self.units.findall(BLANK + text.replace(" ", BLANK))
        out = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int8).copy()
        out[1] += out[0]  # the encoder puts a blank before the text
        return out[1:]


def tokens_in_prefix(steps: bytes, chars: int) -> int:
    """Token count of the first ``chars`` characters, from stored steps."""
    return int(np.frombuffer(steps, np.int8)[:chars].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens, from stored steps."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def _count(model_file: str | None, budget: int, keep_steps: bool):
    def run(batches):
        counter = PrefixCounter(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in batches:
            tokens, fits, kept = [], [], []
            for text in batch.column("text"):
                steps = counter.steps(text.as_py() or "")
                tokens.append(int(steps.sum(dtype=np.int64)))
                fits.append(len(steps) if tokens[-1] <= budget else longest_prefix(steps.tobytes(), budget))
                if keep_steps:
                    kept.append(steps.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()), pa.array(fits, pa.int64())]
                + [pa.array(kept, pa.binary())] * keep_steps,
                ["id", "n_bytes", "n_tokens", "fitting_chars"] + ["steps"] * keep_steps)
    return run


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None,
                 budget: int = 4096, keep_steps: bool = False) -> DataFrame:
    """One row per input row: id, n_bytes, n_tokens, over_limit and fitting_chars
    (length of the longest prefix within ``budget`` tokens).

    ``model_file`` defaults to the SentencePiece model in $TOKENIZER_DIR.  With
    ``keep_steps`` the column ``steps`` holds the counts of all prefixes, for
    ``tokens_in_prefix`` and ``longest_prefix``.  A null text counts as empty;
    null ids and repeated rows stay as they are; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    schema = "id long, n_bytes long, n_tokens long, fitting_chars long" + ", steps binary" * keep_steps
    counted = rows.mapInArrow(_count(model_file, budget, keep_steps), schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"),
                          "fitting_chars", *["steps"] * keep_steps)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text in ``documents``, and whether it exceeds 4096."""
    return token_counts(table(spark, data_dir, "documents"))
