"""Pack documents into training sequences, next to documents on the same subject.

Each partition of the input is a shard with a BM25 index of its own over token ids.  A long
document first fills whole windows alone.  What is left of it is indexed.  A window then
starts with a seed piece, asks the index for the unused pieces most like it, and takes them
greedily; the last one is cut to fit and its rest starts the next window.  Only the end of a
shard can fall short.  It is cut into sequences whose lengths are powers of two, which need no
padding.  No row leaves its partition.  To let pieces meet neighbours from a wider range,
cluster the table first, for example by source.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.workers import return_freed_memory

WINDOW = 1024
END_ID = 0
# Tokens indexed at once; a partition with more gets several indexes, one after the other.
SHARD_TOKENS = 8_000_000
# Best neighbours looked at together: those that fit go in before one of them is cut.
NEIGHBOURS = 8
# A term in more than one of so many pieces is common.
COMMON = 8
K1, B = 1.2, 0.75
# White space that is too long for the faster tokenizer.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")

PIECES = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class _Ids:
    """Ids as the tokenizers library gives them, by way of the faster tiktoken.

    The two libraries class some rare characters differently.  A character beyond U+02AF is
    tried once in both; a text with one on which they differ goes to tokenizers itself.  So does
    a text with very long white space, on which tiktoken gives up.
    """

    def __init__(self, folder: str):
        import base64

        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        special = {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        self.agreed: dict[str, bool] = {}

    def _agree(self, char: str) -> bool:
        if char not in self.agreed:
            probe = f"a{char}1{char}!{char} {char}a"
            self.agreed[char] = self.fast.encode_ordinary(probe) == self.exact.encode(probe, add_special_tokens=False).ids
        return self.agreed[char]

    def __call__(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text) is None and (text.isascii() or all(c < "ʰ" or self._agree(c) for c in set(text))):
            return self.fast.encode_to_numpy(text, allowed_special="all")
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _ids(folder: str) -> _Ids:
    return _Ids(folder)


class _Index:
    """BM25 over the pieces of one shard, with token ids as terms."""

    def __init__(self, pieces: list[np.ndarray]):
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces], np.int64)
        owner = np.repeat(np.arange(n), lengths)
        pairs, often = np.unique(np.concatenate(pieces).astype(np.int64) * n + owner, return_counts=True)
        term, self.piece = np.divmod(pairs, n)
        self.terms, self.first, found_in = np.unique(term, return_index=True, return_counts=True)
        self.last = self.first + found_in
        self.idf = np.log1p((n - found_in + 0.5) / (found_in + 0.5))
        saturation = K1 * (1 - B + B * lengths / lengths.mean())
        self.weight = np.repeat(self.idf, found_in) * often * (K1 + 1) / (often + saturation[self.piece])
        self.size = n
        # Terms of many pieces also have their weights in full rows, which add up faster than lists.
        common = np.flatnonzero(found_in > n / COMMON)
        self.full_row = np.full(len(self.terms), -1)
        self.full_row[common] = np.arange(len(common))
        self.full = np.zeros((len(common), n), np.float32)
        for row, t in zip(self.full, common):
            row[self.piece[self.first[t] : self.last[t]]] = self.weight[self.first[t] : self.last[t]]

    def related(self, piece: np.ndarray, unused: np.ndarray) -> Iterator[int]:
        """The unused pieces that share a term with ``piece``, best score first."""
        asked = np.unique(piece)
        at = np.minimum(np.searchsorted(self.terms, asked), len(self.terms) - 1)
        # A piece carried over from another index may hold terms that this one lacks.
        at = at[self.terms[at] == asked]
        full = self.full_row[at]
        listed = at[full < 0]
        rows = [slice(*span) for span in zip(self.first[listed].tolist(), self.last[listed].tolist())]
        scores = np.zeros(self.size, np.float32)
        if rows:
            scores += np.bincount(np.concatenate([self.piece[r] for r in rows]), np.concatenate([self.weight[r] for r in rows]), self.size)
        for row in full[full >= 0].tolist():
            scores += self.full[row]
        left, portion = np.flatnonzero((scores > 0) & unused), 4 * NEIGHBOURS
        while len(left):
            order = np.argpartition(-scores[left], portion) if len(left) > portion else np.arange(len(left))
            best, left = left[order[:portion]], left[order[portion:]]
            yield from best[np.lexsort((best, -scores[best]))].tolist()
            portion *= 4


class _Packer:
    """Turns the documents of one partition into placed pieces."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.out: list[tuple] = []

    def emit(self, parts: list[tuple]) -> None:
        """Place parts (row, start, ids, document's tokens) one after the other in a new sequence."""
        offset = 0
        for row, start, ids, total in parts:
            self.out.append((row, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def pack(self, documents: list[tuple], carried: list[tuple]) -> list[tuple]:
        """Fill windows from ``carried`` and the documents; returns what is left, under a window."""
        pieces = []
        for row, ids in documents:
            whole = len(ids) // self.window * self.window
            for start in range(0, whole, self.window):
                self.emit([(row, start, ids[start : start + self.window], len(ids))])
            if whole < len(ids):
                pieces.append((row, whole, ids[whole:], len(ids)))
        if not pieces:
            return carried
        index = _Index([p[2] for p in pieces])
        unused = np.ones(len(pieces), bool)
        following = 0
        filled, room = carried, self.window - sum(len(p[2]) for p in carried)
        while True:
            options = index.related(filled[0][2], unused) if filled else iter(())
            rest: list[tuple] = []
            while room:
                # Whole pieces that fit, best first, then the best of the rest to close the window.
                near = [*islice(options, NEIGHBOURS)]
                for i in near:
                    if len(pieces[i][2]) <= room:
                        filled.append(pieces[i])
                        room -= len(pieces[i][2])
                        unused[i] = False
                closing = next((i for i in near if unused[i]), None)
                if not room or near and closing is None:
                    continue
                if closing is None:
                    # Nothing unused is like the seed; the next piece in order becomes another one.
                    while following < len(pieces) and not unused[following]:
                        following += 1
                    if following == len(pieces):
                        return filled
                    closing = following
                    options = index.related(pieces[closing][2], unused)
                row, start, ids, total = pieces[closing]
                unused[closing] = False
                filled.append((row, start, ids[:room], total))
                if len(ids) > room:
                    rest = [(row, start + room, ids[room:], total)]
                room -= len(filled[-1][2])
            self.emit(filled)
            filled, room = rest, self.window - sum(len(p[2]) for p in rest)

    def close(self, parts: list[tuple]) -> None:
        """Cut the last parts into sequences whose lengths are powers of two."""
        while parts:
            room = 1 << (sum(len(p[2]) for p in parts).bit_length() - 1)
            taken, rest = [], []
            for row, start, ids, total in parts:
                now, room = ids[:room], room - min(room, len(ids))
                if len(now):
                    taken.append((row, start, now, total))
                if len(now) < len(ids):
                    rest.append((row, start + len(now), ids[len(now) :], total))
            self.emit(taken)
            parts = rest

    def drain(self) -> list[tuple]:
        out, self.out = self.out, []
        return out


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every token of every document in exactly one sequence of at most ``window`` tokens.

    Returns one row per piece: the document's id, ``start`` (the document's tokens before the
    piece), ``length``, ``token_ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every document ends with the id 0, so an
    empty or null text is one token.  Repeated rows are packed as often as they occur.  Other
    columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _ids(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        packer = _Packer(window, TaskContext.get().partitionId() << 36)
        names: list = []
        waiting: list[tuple] = []
        carried: list[tuple] = []
        tokens = 0

        def placed() -> Iterator[pa.RecordBatch]:
            rows = packer.drain()
            for i in range(0, len(rows), 8192):
                columns = [*zip(*rows[i : i + 8192])]
                columns[0] = [names[r] for r in columns[0]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], fields)

        fields = [id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
        types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            types[0] = batch.schema.field(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(ids_of(text or ""), np.uint32(END_ID))
                waiting.append((len(names), ids))
                names.append(name)
                tokens += len(ids)
                if tokens >= SHARD_TOKENS:
                    carried = packer.pack(waiting, carried)
                    waiting, tokens = [], 0
                    yield from placed()
            return_freed_memory()
        carried = packer.pack(waiting, carried)
        packer.close(carried)
        yield from placed()
        return_freed_memory()

    return docs.select(id_col, text_col).mapInArrow(shard, f"`{id_col}` {id_type}, {PIECES}")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
