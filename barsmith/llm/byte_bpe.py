"""Byte-level BPE encoding and decoding of whole texts.

A token sequence is the BPE result exactly when every two neighbours would stay
two tokens if merged alone, so encoding needs no merge loop.  Bytes map to
Latin-1 characters, an Aho-Corasick automaton finds every vocabulary entry in a
word, and the encoder takes the longest match at each position, steps back
where two neighbours don't fit, and never revisits a position that failed.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import documents, texts, tokenizer_file

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
"""Cuts a text into the pieces that are encoded separately."""

NEVER = 1 << 60
CACHED_WORDS = 300_000
CACHED_LENGTH = 64


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in file.splitlines() if line)
    }


class ByteBpe:
    """Exact encoder and decoder for one table of byte-level BPE ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._edges: tuple[dict[int, list[int]], dict[int, list[int]]] = ({}, {})
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self._halves:
            whole = self.tokens[token]
            self._halves[token] = None
            for cut in range(len(whole) - 1, 0, -1):
                left = self.ranks.get(whole[:cut], NEVER)
                right = self.ranks.get(whole[cut:], NEVER)
                if left < token and right < token and self.fits(left, right, token):
                    self._halves[token] = (left, right)
                    break
        return self._halves[token]

    def _edge(self, token: int, side: int) -> list[int]:
        """The symbols at one edge of ``token`` from its outer byte up to itself."""
        known = self._edges[side]
        if token not in known:
            half = self.halves(token)
            known[token] = [*self._edge(half[side], side), token] if half else [token]
        return known[token]

    def fits(self, left: int, right: int, before: int = NEVER) -> bool:
        """True if BPE, using merges ranked below ``before``, leaves left and right apart."""
        pair = (left, right)
        if before == NEVER and pair in self._fits:
            return self._fits[pair]
        ends, begins = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        apart = True
        while True:
            grow_left = ends[i + 1] if i + 1 < len(ends) else NEVER
            grow_right = begins[j + 1] if j + 1 < len(begins) else NEVER
            across = self.ranks.get(self.tokens[ends[i]] + self.tokens[begins[j]], NEVER)
            # Of equal merges the leftmost comes first.
            if across < before and across < grow_left and across <= grow_right:
                apart = False
                break
            if grow_left == grow_right == NEVER:
                break
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1
        if before == NEVER:
            self._fits[pair] = apart
        return apart

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size = len(piece)
        found: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for last, (rank, length) in self.matches.iter(piece.decode("latin-1")):
            found[last + 1 - length].append((length, rank))
        # Matches arrive by end, so each position lists its shortest first.
        out: list[int] = []
        taken: list[int] = []
        failed = bytearray(size + 1)
        at, choice = 0, len(found[0]) - 1
        while at < size:
            while choice >= 0:
                length, rank = found[at][choice]
                if not failed[at + length] and (not out or self.fits(out[-1], rank)):
                    break
                choice -= 1
            if choice >= 0:
                out.append(rank)
                taken.append(choice)
                at += length
                choice = len(found[at]) - 1 if at < size else 0
            else:
                if not out:
                    raise ValueError("the ranks lack a byte of the text")
                failed[at] = 1
                choice = taken.pop()
                at -= len(self.tokens[out.pop()])
                choice -= 1
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        pieces, known = self.pieces(text), self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        out = []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
                if len(piece) <= CACHED_LENGTH:
                    known[piece] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(
    docs: DataFrame,
    text: str,
    ranks: bytes,
    keep: list[str],
    columns: str = "ids array<int>, decoded string",
) -> DataFrame:
    """The ``keep`` columns of ``docs`` with what ``columns`` asks for.

    Of ``n_tokens long``, ``ids array<int>``, ``decoded string`` (the text decoded
    from the ids), ``ids_sha256 string`` and ``decoded_sha256 string``.  NULL
    counts as the empty text, which has no ids.  One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    wanted = [c.split()[0] for c in columns.split(",")]
    inner = {f"k{i}": c for i, c in enumerate(keep)}

    def values(bpe: ByteBpe, own: str) -> dict:
        ids = bpe.encode(own)
        decoded = bpe.decode(ids)
        made = {
            "n_tokens": lambda: len(ids),
            "ids": lambda: ids.astype(np.int32),
            "decoded": lambda: decoded.decode("utf-8", "replace"),
            "ids_sha256": lambda: hashlib.sha256(ids.tobytes()).hexdigest(),
            "decoded_sha256": lambda: hashlib.sha256(decoded).hexdigest(),
        }
        return {name: made[name]() for name in wanted}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(read_ranks(shared.value))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = [values(bpe, t) for t in texts(part["body"])]
                made = pd.DataFrame(rows, columns=wanted, index=part.index)
                yield pd.concat([part[list(inner)], made], axis=1)

    kinds = ", ".join(f"{k} {docs.schema[c].dataType.simpleString()}" for k, c in inner.items())
    out = docs.select(
        *(F.col(c).alias(k) for k, c in inner.items()), F.col(text).alias("body")
    ).mapInPandas(run, f"{kinds}, {columns}")
    return out.withColumnsRenamed(inner)


def document_token_ids(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return encode_texts(
        documents(spark, tables_dir, "doc_id", "text"),
        "text",
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir),
        ["doc_id"],
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
