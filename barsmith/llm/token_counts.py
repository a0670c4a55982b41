"""Token counts of whole texts under a SentencePiece BPE model.

Texts are cut into pre-tokens no merge can cross: a run of spaces with the text
up to the next space.  Each distinct pre-token is counted once per task.  The
counting holds a batch of pre-tokens as one ragged array of symbols; in every
round each pre-token applies its own lowest-ranked pair, all pre-tokens at the
same time, until no pair is left.  The symbols that survive are the tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import documents, texts, tokenizer_file

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
CACHED_WORDS = 400_000
CACHED_LENGTH = 64


class MergeCounter:
    """Counts tokens of many short strings at once by rank-synchronous merging."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.trainer_spec.model_type != 2 or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("needs a BPE model without character normalisation")
        ordered = sorted((p for p in proto.pieces if p.type == 1), key=lambda p: -p.score)
        pieces = [p.piece for p in ordered]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("needs a model whose pieces hold spaces only in front")
        ids = {p: i for i, p in enumerate(pieces)}
        # Characters that occur inside pieces without being pieces can still merge.
        for char in sorted({c for p in pieces for c in p} - ids.keys()):
            ids[char] = len(ids)
        self.n_pieces, self.size = len(pieces), len(ids)
        keys, made = [], []
        grows_later = np.ones(len(pieces), bool)
        for rank, piece in enumerate(pieces):
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.size + right)
                    made.append(rank)
                    for part in (left, right):
                        if rank < part < len(pieces):
                            grows_later[part] = False
        order = np.argsort(np.array(keys))
        self.keys = np.array(keys, np.int64)[order]
        self.made = np.array(made, np.int32)[order]
        # True: merging one occurrence can't make a better pair than the others.
        self.together = grows_later
        self.of_char = np.full(0x110000, -1, np.int32)
        for char, i in ids.items():
            if len(char) == 1:
                self.of_char[ord(char)] = i

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.made[at], NO_PAIR)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty word; an unknown character counts its UTF-8 bytes."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_char[points]
        word = np.repeat(np.arange(len(words)), lengths)
        # What a symbol that never merges is worth: 1, or its bytes.
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        width = np.where((symbols >= 0) & (symbols < self.n_pieces), 1, width)
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        totals = np.zeros(len(words), np.int64)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            best_here = np.repeat(best, sizes)
            ended = best_here == NO_PAIR
            if ended.any():
                totals += np.bincount(word[ended], width[ended], len(words)).astype(np.int64)
                live = ~ended
                symbols, word, width, rank = symbols[live], word[live], width[live], rank[live]
                best_here = best_here[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best_here)
            follows = np.r_[False, (at[1:] == at[:-1] + 1)]
            run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
            first = np.r_[True, word[at[1:]] != word[at[:-1]]]
            at = at[first | (self.together[rank[at]] & ((np.arange(len(at)) - run) % 2 == 0))]
            symbols[at] = rank[at]
            width[at] = 1
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, word, width, rank = symbols[keep], word[keep], width[keep], rank[keep]
            at = moved[at]
            changed = np.unique(np.r_[at, at[at > 0] - 1])
            rank[changed] = NO_PAIR
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return totals


def pre_tokens(text: str) -> list[str]:
    """Pieces of ``text`` that are counted on their own; joined they give the
    text with one space in front and every space as the model's space sign."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    # Extra spaces belong to the word after them.
    words: list[str] = []
    spaces = 0
    for word in text.split(" "):
        if word:
            words.append(SPACE * spaces + word)
            spaces = 0
        else:
            spaces += 1
    if spaces:
        words.append(SPACE * (spaces - 1))
    return words


def token_counts(counter: MergeCounter, batch: Iterable[str], known: dict[str, int]) -> list[int]:
    """Tokens of each text; ``known`` keeps the counts of words met before."""
    split = [pre_tokens(t) for t in batch]
    fresh = list(set().union(*split).difference(known)) if split else []
    if len(known) + len(fresh) > CACHED_WORDS:
        known.clear()
        fresh = list(set().union(*split))
    for i in range(0, len(fresh), 50_000):
        part = fresh[i : i + 50_000]
        known.update(zip(part, counter.count([SPACE + w for w in part]).tolist(), strict=True))
    counts = [sum(map(known.__getitem__, words)) for words in split]
    for word in [w for w in fresh if len(w) > CACHED_LENGTH]:
        del known[word]
    return counts


def count_tokens(docs: DataFrame, key: str, text: str, model: bytes) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    NULL and empty texts have no tokens.  One row per input row; repeated keys
    stay repeated.  Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, known = MergeCounter(shared.value), {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                own = list(texts(part["text"]))
                yield pd.DataFrame(
                    {
                        "key": part["key"],
                        "n_bytes": [len(t.encode()) for t in own],
                        "n_tokens": token_counts(counter, own, known),
                    }
                )

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInPandas(run, f"key {kind}, n_bytes long, n_tokens long")
        .withColumnRenamed("key", key)
    )


def document_token_counts(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context ``limit``."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = documents(spark, tables_dir, "doc_id", "text")
    return count_tokens(docs, "doc_id", "text", model).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
