"""Packing token sequences of documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize

SEQUENCE_TOKENS = 2048
OPEN_BINS = 4096
#: Encoded words that a Python worker remembers.
CACHED_WORDS = 400_000

PIECES = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of whole texts as bytes (little-endian, 32 bits each).

    A byte-level tokenizer never joins a word with the space before it to what stands
    in front of that space, so texts are encoded word by word and each distinct word
    once. Spaces before other white space or the end are the exception; such texts are encoded whole."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}  # ids of a space and the word

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:  # the words met first are mostly the frequent ones
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
        known = self.known
        split = [text.split(" ") for text in texts]
        starts = self._encode([words.pop(0) for words in split])
        new = [w for w in set().union(*split).difference(known) if w and not w[0].isspace()]
        known.update(zip(new, self._encode([" " + w for w in new]), strict=True))
        found = []
        for text, start, words in zip(texts, starts, split, strict=True):
            try:
                found.append(start + b"".join(map(known.__getitem__, words)))
            except KeyError:  # white space that a space may belong to
                found += self._encode([text])
        return found


_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token ids of each text, then id 0, in pieces of at most `length` tokens.

    Only longer documents are cut, so that all pieces but the first are full. Columns:
    doc_id, copy (a number that tells rows with the same doc_id apart), piece, start,
    length, ids_crc32 and, on request, ids. A null text is empty: its piece is the id 0."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        copy = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, rows = batch.iloc[first : first + 500], []
                texts = [t or "" for t in part["text"]]
                for doc_id, ids in zip(part["doc_id"].array, encoder.ids(texts), strict=True):
                    ids += b"\0\0\0\0"
                    n, start, piece = len(ids) // 4, 0, 0
                    end = n % length or min(n, length)
                    while start < n:
                        own = ids[4 * start : 4 * end]
                        rows.append((doc_id, copy, piece, start, end - start, zlib.crc32(own),
                                     *([np.frombuffer(own, "<i4")] if with_ids else [])))
                        start, end, piece = end, end + length, piece + 1
                    copy += 1
                out = pd.DataFrame(rows, columns=[*(c.split()[0] for c in PIECES.split(", ")), *["ids"] * with_ids])
                yield out.astype({"doc_id": "Int64"})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInPandas(run, PIECES + ", ids array<int>" * with_ids)


class OpenBins:
    """At most `most` open bins of `size` tokens. A bitset has a bit for each free space
    that some open bin has, so the best fit is its lowest set bit from the wanted length up."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most: int = OPEN_BINS):
        self.size, self.most = size, most
        self.free, self.count, self.made = 0, 0, 0
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        number = bins.pop()
        if not bins:
            self.free &= ~(1 << free)
        self.count -= 1
        return number

    def put(self, length: int) -> tuple[int, int]:
        """The bin for a piece of that length and the piece's offset in it."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.count >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            free, number = self.size, self.made
            self.made += 1
        if left := free - length:
            self.by_free[left].append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.size - free


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put pieces (columns as from `token_pieces`; others are kept) into sequences of at
    most `length` tokens: adds sequence_id and offset.

    Each partition packs its own pieces online, best fit first, into a fixed number of
    open bins. Pieces arrive in runs that fill about as many bins as can be open, the
    longest of a run first, so hardly any space is left: below 0.2 % for partitions
    of a thousand sequences. Partitions are dealt by a hash and sorted before
    packing, so that a task that runs again gives the same sequences."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, base, held, total = OpenBins(length), TaskContext.get().partitionId() << 40, [], 0

        def placed(frames: list[pd.DataFrame]) -> pd.DataFrame:
            out = pd.concat(frames, ignore_index=True).sort_values("length", ascending=False, kind="stable")
            places = [bins.put(n) for n in out["length"].tolist()]
            out["sequence_id"] = [base + number for number, _ in places]
            out["offset"] = [offset for _, offset in places]
            return out

        for batch in batches:
            held.append(batch)
            total += int(batch["length"].sum())
            if total > 0.9 * OPEN_BINS * length:
                yield placed(held)
                held, total = [], 0
        if held:
            yield placed(held)

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.repartition(F.xxhash64("copy", "piece")).sortWithinPartitions("copy", "piece")
    return dealt.mapInPandas(run, f"{kind}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes (see `token_pieces` and `pack`)."""
    return pack(materialize(token_pieces(docs, tokenizer, length), "pieces"), length).drop("copy")


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: sequence_id, ids (array) and doc_ids, in order."""
    placed = pack(materialize(token_pieces(docs, tokenizer, length, with_ids=True), "pieces"), length)
    inner = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(inner.alias("p")).select(
        "sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids"))
