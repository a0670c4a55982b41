"""Finds benchmark items inside training documents, small edits included.

An item that may differ by k edits is cut into k + 1 pieces: whatever the edits,
one piece stays whole.  An Aho-Corasick automaton finds the pieces in each
document, and Myers' bit-parallel edit distance checks the text around a hit.
An item too short for edits must stand there as whole words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import documents, texts, unused
from barsmith.sources.tables import read_table

EDIT_RATE = 0.06
"""Edits allowed per character of an item: one in about 17."""
BLOCK_BYTES = 16 << 20
"""Item text that one pass over the documents searches for."""

_gaps = re.compile(r"[\W_]+").sub


def plain(text: str) -> str:
    """Lower-case letters and digits, everything else between them one space."""
    return _gaps(" ", text.lower()).strip()


class ItemSearch:
    """Approximate search for many items in one text."""

    def __init__(self, items: list[tuple], edit_rate: float = EDIT_RATE) -> None:
        import ahocorasick

        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            body = plain(text or "")
            if not body:
                continue
            budget = int(len(body) * edit_rate)
            if not budget:
                body = f" {body} "
            masks: dict[str, int] = {}
            for i, char in enumerate(body):
                masks[char] = masks.get(char, 0) | 1 << i
            cuts = [len(body) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(body[start:end], []).append((len(self.items), end))
            self.items.append((item_id, len(body), budget, masks))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple]:
        """``(item_id, edits, start)`` of each item in ``text``, at its best place.

        ``start`` counts characters of the plain form of ``text``.
        """
        if not self.items:
            return []
        body = f" {plain(text)} "
        spans: dict[int, list[list[int]]] = {}
        for last, places in self.pieces.iter(body):
            for item, end in places:
                _, size, budget, _ = self.items[item]
                start = last + 1 - end - budget
                stop = start + size + 2 * budget
                own = spans.setdefault(item, [])
                if own and start <= own[-1][1] and start >= own[-1][0]:
                    own[-1][1] = max(own[-1][1], stop)
                else:
                    own.append([start, stop])
        found = []
        for item, own in spans.items():
            item_id, size, budget, masks = self.items[item]
            best = min(
                (
                    (edits, max(0, start) + end - size)
                    for start, stop in own
                    for edits, end in [closest(masks, size, body[max(0, start) : stop])]
                ),
            )
            if best[0] <= budget:
                # The text has a space before it here, and so has a whole-word item.
                found.append((item_id, best[0], max(0, best[1] - bool(budget))))
        return found


def closest(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """Least edit distance of a pattern to any part of ``text``, and where that part ends."""
    full, top = (1 << size) - 1, 1 << (size - 1)
    rises, falls = full, 0
    edits, best = size, (size, 0)
    for at, char in enumerate(text, 1):
        same = masks.get(char, 0)
        stay = same | falls
        across = (((same & rises) + rises) ^ rises) | same
        up = falls | (full & ~(across | rises))
        down = rises & across
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
            if edits < best[0]:
                best = (edits, at)
        up <<= 1
        down <<= 1
        rises = (down | ~(stay | up)) & full
        falls = up & stay & full
    return best


def leaks(text: str, items: DataFrame, edit_rate: float = EDIT_RATE) -> Column:
    """Column expression: the benchmark items found in the column ``text``.

    An array of ``item_id``, ``edits`` and ``start`` (in the text's plain form).
    ``items`` has ``item_id`` and ``text``.  Case, punctuation and white space don't
    count as edits.  Texts and items that are NULL or have no letter or digit match
    nothing.  Items are searched in blocks of bounded size, each in one pass over the
    text.
    """
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    kind = items.schema["item_id"].dataType.simpleString()

    def search(block: int) -> Column:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = items.sparkSession.sparkContext.broadcast(
            [tuple(r) for r in own.select("item_id", "text").collect()]
        )

        @F.pandas_udf(f"array<struct<item_id: {kind}, edits: int, start: long>>")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = ItemSearch(shared.value, edit_rate)
            names = ("item_id", "edits", "start")
            for batch in batches:
                yield pd.Series(
                    [[dict(zip(names, x, strict=True)) for x in finder.find(t)] for t in texts(batch)]
                )

        return found(text)

    return F.concat(*(search(block) for block in range(blocks)))


def without_leaks(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item, with all their columns."""
    name = unused(docs, "leaks")
    found = docs.withColumn(name, leaks("text", items, edit_rate))
    return found.where(F.size(name) == 0).drop(name)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their edit distance."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    found = docs.select("doc_id", leaks("text", read_table(spark, tables_dir, "benchmark")).alias("x"))
    return found.select("doc_id", F.inline("x"))
