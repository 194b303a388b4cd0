"""SentencePiece encoding and decoding with a lattice of pieces.

Every text is cut into words. For the distinct words of a slice of documents, all substrings up to the length of the
longest piece are joined with the table of pieces; the matches of a word are the edges of its lattice, and a fold over
it picks the path. The models read here are of the byte-pair kind, whose path is not the one with the best sum of
scores but the one that merging neighbours in the order of their ranks arrives at, so the fold follows the ranks.
Characters without a piece become one piece for each of their UTF-8 bytes.

The table of pieces goes to every task and the texts are never shuffled.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.words import free_name

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NONE = np.int32(2**31 - 1)
#: Characters of text whose words are encoded together.
SLICE = 4_000_000
#: No piece holds a line break, or a space after another character.
WORD = re.compile(r" *[^ \n]+|\n| +")


class Pieces:
    """The pieces of a model of the byte-pair kind, with tables to find them by their hash."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(names)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.bytes = [b""] * len(names)
        for b, i in enumerate(self.byte):
            self.bytes[i] = bytes([b])
        ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.by_rank = np.array(ranked, dtype=np.int32)
        self.single = {names[i]: i for i in plain if len(names[i]) == 1}
        found: dict[int, dict[int, int]] = {}
        for rank, i in enumerate(ranked):
            self.bytes[i] = names[i].replace(SPACE, " ").encode()
            codes = np.frombuffer(names[i].encode("utf-32-le"), dtype=np.uint32)
            h = 0
            for n, c in enumerate(codes, 1):
                h = (h * int(BASE) + int(c)) % 2**64
                if n == len(codes):
                    found.setdefault(n, {})[h] = rank
                else:  # the beginning of a piece
                    found.setdefault(n, {}).setdefault(h, int(NONE))
        order = {n: sorted(t) for n, t in found.items()}
        self.starts = {n: (np.array(order[n], dtype=np.uint64), np.array([t[h] for h in order[n]], dtype=np.int32)) for n, t in found.items()}

    def lattice(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """ranks[i, n]: the rank of the piece of n characters that starts at character i, or ``NONE``."""
        longest = max(self.starts)
        ranks = np.full((len(codes), longest + 1), NONE, dtype=np.int32)
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
        for n in range(1, longest + 1):
            inside = at + n <= ends[at]
            at, hashes = at[inside], hashes[inside]
            hashes = hashes * BASE + codes[at + n - 1]
            known, rank = self.starts[n]
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            met = known[place] == hashes
            at, hashes = at[met], hashes[met]
            ranks[at, n] = rank[place[met]]
        return ranks

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of all words, one after the other, and how many each word has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        ranks = self.lattice(codes, np.cumsum(lengths)[word])
        at, size, done = np.arange(len(codes)), np.ones(len(codes), dtype=np.int64), []
        while len(at):
            width = np.minimum(size[:-1] + size[1:], ranks.shape[1] - 1)
            pair = np.full(len(at), NONE)
            fits = (word[1:] == word[:-1]) & (size[:-1] + size[1:] < ranks.shape[1])
            pair[:-1] = np.where(fits, ranks[at[:-1], width], NONE)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(pair, first), np.diff(np.append(first, len(at))))
            over = best == NONE
            done.append((at[over], size[over]))
            merge = (pair == best) & ~over
            # Of equal pairs that overlap, as in "aaa", every other one is merged, from the left.
            since = np.arange(len(at)) - np.maximum.accumulate(np.where(merge, -1, np.arange(len(at))))
            merge &= since % 2 == 1
            size[:-1] += np.where(merge[:-1], size[1:], 0)
            keep = ~over
            keep[1:] &= ~merge[:-1]
            at, size, word = at[keep], size[keep], word[keep]
        at, size = (np.concatenate(x) for x in zip(*done)) if done else (at, size)
        order = np.argsort(at)
        at, size = at[order], size[order]
        rank = ranks[at, size]
        ids = self.by_rank[np.where(rank == NONE, 0, rank)]
        owner = np.repeat(np.arange(len(words)), lengths)[at]
        odd = np.flatnonzero(rank == NONE)
        if len(odd):
            spelt = [self.byte[list(chr(c).encode("utf-8", "surrogatepass"))] for c in codes[at[odd]]]
            many = np.ones(len(at), dtype=np.int64)
            many[odd] = [len(s) for s in spelt]
            ids, owner = np.repeat(ids, many), np.repeat(owner, many)
            ids[np.repeat(rank == NONE, many)] = np.concatenate(spelt)
        return ids, np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        cut = [WORD.findall(" " + t) if t else [] for t in texts]
        number, distinct = pd.factorize(np.array(list(chain.from_iterable(cut)), dtype=object))
        if not len(number):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        ids, many = self.encode_words([w.replace(" ", SPACE) for w in distinct])
        each = many[number]
        ahead = np.cumsum(each) - each
        flat = ids[np.repeat((np.cumsum(many) - many)[number] - ahead, each) + np.arange(each.sum())]
        edges = np.cumsum([0, *map(len, cut)])
        total = np.append(0, np.cumsum(each))
        return flat, total[edges[1:]] - total[edges[:-1]]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; those of control pieces add nothing, and bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, pieces: Pieces, text: str = "text", name: str = "pieces") -> DataFrame:
    """``docs`` with the ids of the pieces of every text in the column ``name``.

    A null text has null, an empty one no pieces. Repeated rows and null keys are rows like any other. If ``docs``
    has a column of that name, the new one gets an underscore.
    """
    schema = docs.withColumn(free_name(docs, name), F.lit(None).cast("array<int>")).schema

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            size = np.cumsum(pa.compute.fill_null(pa.compute.utf8_length(part.column(text)), 0).to_numpy(zero_copy_only=False))
            for rows in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // SLICE)) + 1):
                own = part.slice(int(rows[0]), len(rows)) if len(rows) else part
                body = own.column(text)
                ids, many = pieces.encode([t or "" for t in body.to_pylist()])
                offsets = pa.array(np.append(0, np.cumsum(many)).astype(np.int32), mask=np.append(body.is_null().to_numpy(zero_copy_only=False), False))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))], schema.names)

    return docs.mapInArrow(batches, schema)


def decode_documents(docs: DataFrame, pieces: Pieces, ids: str = "pieces", name: str = "decoded") -> DataFrame:
    """``docs`` with the text that the pieces in the column ``ids`` stand for in the column ``name``."""
    schema = docs.withColumn(free_name(docs, name), F.lit(None).cast("string")).schema

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = [None if x is None else pieces.decode(x) for x in (p.as_py() for p in part.column(ids))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, pa.string())], schema.names)

    return docs.mapInArrow(batches, schema)
