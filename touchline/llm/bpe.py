"""Byte-level BPE encoding and decoding by public rank files.

Texts are cut by a split pattern; each distinct piece is encoded once per
task.  Pieces of similar length lie in one padded matrix of token ids, and
every round merges the leftmost pair of lowest rank in each row, looks up the
two new neighbour pairs in a hash table and closes the gap.
"""

import base64
import hashlib
from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import DataFrame

from touchline.llm.text import map_rows

# The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1 << 40)
LONG_PIECE = 256


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(2 * len(left) + 1).bit_length())
        keys = left.astype(np.int64) << 32 | right
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int64)
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = self.keys[slot[todo]] == -1
            # Of several keys that want one free slot, the last one written wins.
            self.keys[slot[todo[free]]] = keys[todo[free]]
            todo = todo[self.keys[slot[todo]] != keys[todo]]
            slot[todo] = (slot[todo] + 1) & ((1 << self.bits) - 1)
        at = self._find(keys)
        self.merged[at] = merged

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or of a free slot for keys that are not there."""
        slot = self._slot(keys)
        held = self.keys[slot]
        todo = np.flatnonzero((held != keys) & (held != -1))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[todo]]
            todo = todo[(held != keys[todo]) & (held != -1)]
        return slot

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, or ``NONE``; ids of -1 (padding) never merge."""
        keys = left.astype(np.int64) << 32 | right
        return np.where((left >= 0) & (right >= 0), self.merged[self._find(np.abs(keys))], NONE)


class ByteBPE:
    """Encoder and decoder for one table of token bytes to ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (ranks[t[:i]], ranks[t[i:]], n)
            for t, n in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.known: dict[str, bytes] = {}

    def encode_batch(self, texts: Iterable[str], at_once: int = 4_000_000, most_known: int = 400_000):
        """Ids of each text as little-endian unsigned 32-bit integers.

        Texts of about ``at_once`` characters are cut up together, so that
        their new pieces fill large matrices."""
        held, size = [], 0
        for text in texts:
            held.append(self.pattern.findall(text))
            size += len(text)
            if size >= at_once:
                yield from self._encode_cut(held, most_known)
                held, size = [], 0
        yield from self._encode_cut(held, most_known)

    def _encode_cut(self, texts: list[list[str]], most_known: int):
        pieces = set().union(*texts)
        if len(self.known) > most_known:
            self.known = {}
        self.known.update(self.encode_pieces(pieces - self.known.keys()))
        for cut in texts:
            yield b"".join(map(self.known.__getitem__, cut))

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        out, buckets = {}, {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                out[piece] = np.uint32(self.ranks[raw]).astype("<u4").tobytes()
            elif len(raw) > LONG_PIECE:
                out[piece] = self._merge_long(raw)
            else:
                buckets.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, rows in buckets.items():
            most = max(1, (1 << 20) >> width)
            for i in range(0, len(rows), most):
                part = rows[i : i + most]
                out.update(zip((p for p, _ in part), self._merge_matrix([r for _, r in part])))
        return out

    def _merge_matrix(self, rows: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(rows)
        # One column of padding more than the longest row, so that every id has a right neighbour.
        ids = np.full((len(rows), max(map(len, rows)) + 1), -1, np.int64)
        for row, raw in zip(ids, rows):
            row[: len(raw)] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        rank = np.full(ids.shape, NONE)
        rank[:, :-1] = self.pairs.lookup(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), -1)
        who = np.arange(len(rows))
        while len(who):
            at = rank.argmin(axis=1)
            merged = rank[np.arange(len(who)), at]
            ended = merged == NONE
            if ended.any():
                for i, row in zip(who[ended].tolist(), ids[ended]):
                    out[i] = row[row >= 0].astype("<u4").tobytes()
                go = ~ended
                who, ids, rank, at, merged = who[go], ids[go], rank[go], at[go], merged[go]
                if not len(who):
                    break
            n, row = len(who), np.arange(len(who))
            ids[row, at] = merged
            stays = np.ones(ids.shape, bool)
            stays[row, at + 1] = False
            ids, rank = ids[stays].reshape(n, -1), rank[stays].reshape(n, -1)
            right = np.where(at + 1 < ids.shape[1], ids[row, np.minimum(at + 1, ids.shape[1] - 1)], -1)
            rank[row, at] = self.pairs.lookup(merged, right)
            inner = np.flatnonzero(at > 0)
            rank[inner, at[inner] - 1] = self.pairs.lookup(ids[inner, at[inner] - 1], merged[inner])
        return out

    def _merge_long(self, raw: bytes) -> bytes:
        """One long row: a round merges all pairs of lowest rank from the left,
        up to the first merge whose new neighbour pair has a lower rank still."""
        ids = self.byte_ids[np.frombuffer(raw, np.uint8)]
        while len(ids) > 1:
            rank = self.pairs.lookup(ids[:-1], ids[1:])
            best = rank.min()
            if best == NONE:
                break
            at = np.flatnonzero(rank == best)
            starts = np.r_[True, np.diff(at) > 1]
            at = at[(at - at[starts][np.cumsum(starts) - 1]) % 2 == 0]
            after_merge = np.r_[False, np.diff(at) == 2]
            left = np.where(after_merge, best, np.where(at > 0, ids[at - 1], -1))
            right = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            token = np.full(len(at), best)
            first = (self.pairs.lookup(left, token) < best) | (self.pairs.lookup(token, right) < best)
            if first.any():
                at = at[: first.argmax() + 1]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids.astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (base64, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


_encoders: dict[str, ByteBPE] = {}


def _encoder(key: str, ranks: dict[bytes, int]) -> ByteBPE:
    """The task process's encoder, kept between the tasks it runs."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteBPE(ranks)
    return _encoders[key]


def encode_documents(docs: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per row: ``doc_id``, ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers; null unless ``with_ids``), ``ids_sha256`` and
    ``decoded_sha256``, the digest of the bytes that the ids decode to.  Null
    and empty texts have no tokens.  The rank file is read where the job is
    submitted and sent to the tasks.
    """
    ranks = read_ranks(rank_file)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows_of(batch):
        bpe = _encoder(key, shared.value)
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for doc_id, ids in zip(batch.column(0).to_pylist(), bpe.encode_batch(texts)):
            yield (
                doc_id, len(ids) // 4, ids if with_ids else None,
                hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest(),
            )

    return map_rows(
        docs.select("doc_id", "text"), rows_of,
        "doc_id long, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string", chunk=500,
    )
