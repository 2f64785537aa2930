"""Encode text with a SentencePiece vocabulary by looking up all pieces at once.

The different words of a batch are written one after another and indexed by a
suffix array, in which every piece of the vocabulary has a range found by binary
search: its occurrences.  These are the edges of a graph over the text, laid out
by position.  Relaxing the graph joins neighbouring edges in the order of the
vocabulary's scores, as byte-pair encoding does, until none can be joined.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters of different words indexed at a time, and words remembered by a worker.
INDEX_CHARS = 400_000
REMEMBERED = 300_000
TEXTS_AT_A_TIME = 500


@dataclass
class Vocabulary:
    """Pieces by id, their place in the order of joining, and the ids of single bytes."""

    pieces: list[str]
    order: np.ndarray
    byte_ids: np.ndarray
    pattern: str
    _known: dict[str, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a byte-pair model with byte fallback and no text normalisation."""
        with open(path, "rb") as f:
            model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        ids = range(model.get_piece_size())
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        pieces = ["" if i in special else model.id_to_piece(i) for i in ids]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that span words are not supported")
        scores = np.array([model.get_score(i) for i in ids])
        _, order = np.unique(-scores, return_inverse=True)
        # Words begin at a space after another character.  A long run of spaces is cut at the longest such piece.
        run = max((len(p) for p in pieces if p and not p.strip(SPACE)), default=1)
        breaks = "" if any("\n" in p for p in pieces) else "\n"
        pattern = f"{SPACE}{{{run}}}(?={SPACE})|{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + ("|\n" if breaks else "")
        return cls(pieces, order.astype(np.int64), byte_ids, pattern)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty one."""
        split = self._split
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        new = {w for t in marked for w in split(t)}
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._known.update(self._encode_words([w for w in new if w not in self._known]))
        get = self._known.__getitem__
        return [np.frombuffer(b"".join(map(get, split(t))), np.int32) for t in marked]

    def _split(self, marked: str) -> list[str]:
        """Words of a text, with the spaces before them, as ``pattern`` says."""
        if 2 * SPACE in marked or "\0" in marked or not self.pattern.endswith("\n"):
            return re.findall(self.pattern, marked)
        # The same for single spaces, at a fraction of the time.
        return marked.replace(SPACE, "\0" + SPACE).replace("\n", "\0\n\0").split("\0")

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded as ``ids``."""
        values = self._bytes()
        text = b"".join([values[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]

    def _bytes(self) -> list[bytes]:
        if not hasattr(self, "_values"):
            self._values = [p.encode() for p in self.pieces]
            for b, i in enumerate(self.byte_ids):
                self._values[i] = bytes([b])
        return self._values

    def _search_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """Number of each character used in pieces, piece ids, their search keys and lengths."""
        if not hasattr(self, "_keys"):
            ids = np.array([i for i, p in enumerate(self.pieces) if p])
            length = np.array([len(self.pieces[i]) for i in ids])
            width = int(length.max())
            codes = np.zeros((len(ids), width), np.uint32)
            for row, i in zip(codes, ids):
                row[: len(self.pieces[i])] = np.frombuffer(self.pieces[i].encode("utf-32-le"), np.uint32)
            number = np.zeros(0x110000, np.uint16)
            used = np.unique(codes[codes > 0])
            number[used] = np.arange(1, len(used) + 1)
            self._keys = number, ids, number[codes].astype(">u2"), length, width
        return self._keys

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """For each position and length the piece found there, else -1."""
        number, ids, keys, length, width = self._search_keys()
        half = 8
        padded = np.concatenate([number[codes], np.zeros(width + half, np.uint16)]).astype(">u2")
        eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, half))
        pair = eight.view(">u8").astype(np.uint64)
        order = np.lexsort((pair[: len(codes), 1], pair[: len(codes), 0]))
        text = eight.view("S16").ravel()
        low = np.searchsorted(text[order], keys[:, :half].copy().view("S16").ravel(), "left")
        after = np.where(np.arange(half) < length[:, None], keys[:, :half], 0xFFFF).astype(">u2")
        count = np.searchsorted(text[order], after.view("S16").ravel(), "right") - low
        place = order[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
        found = np.repeat(np.arange(len(ids)), count)
        for k in range(half, width):  # the array is sorted by eight characters; longer pieces are compared to their end
            longer = length[found] > k
            if not longer.any():
                break
            same = ~longer
            same[longer] = padded[place[longer] + k] == keys[found[longer], k]
            place, found = place[same], found[same]
        edges = np.full((len(codes), width + 1), -1, np.int32)
        edges[place, length[found]] = ids[found]
        return edges

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        i = 0
        while i < len(words):
            j, size = i, 0
            while j < len(words) and (j == i or size + len(words[j]) <= INDEX_CHARS):
                size += len(words[j]) + 1
                j += 1
            yield from zip(words[i:j], self._relax(words[i:j]))
            i = j

    def _relax(self, words: list[str]) -> list[bytes]:
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        # A zero after each word keeps pieces from reaching into the next one.
        apart = np.insert(codes, ends, 0)
        edges = self._edges(apart)
        width = edges.shape[1] - 1
        start = np.delete(np.arange(len(apart)), ends + np.arange(len(ends)))
        word, length = np.repeat(np.arange(len(words)), sizes), np.ones(len(start), np.int64)
        tied = np.bincount(self.order)[self.order] > 1
        never = np.iinfo(np.int64).max
        done = []
        while len(start):
            joined = length[:-1] + length[1:]
            fits = (word[:-1] == word[1:]) & (joined <= width)
            piece = np.where(fits, edges[start[:-1], np.minimum(joined, width)], -1)
            rank = np.append(np.where(piece >= 0, self.order[piece], never), never)
            piece = np.append(piece, -1)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            active = best < never
            done.append((start[~active], length[~active]))
            # Of overlapping pairs the left one is joined; pieces with equal scores are joined one at a time.
            chosen = np.flatnonzero(active & (rank == best))
            run = np.flatnonzero(np.append(True, np.diff(chosen) > 1)) if len(chosen) else chosen
            offset = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
            leftmost = np.append(True, word[chosen][1:] != word[chosen][:-1]) if len(chosen) else np.zeros(0, bool)
            chosen = chosen[np.where(tied[piece[chosen]], leftmost, offset % 2 == 0)]
            length[chosen] += length[chosen + 1]
            active[chosen + 1] = False
            start, length, word = start[active], length[active], word[active]
        start, length = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(start)
        start, length = start[order], length[order]
        found = edges[start, length]
        cuts = np.searchsorted(start, ends + np.arange(len(ends)))
        unknown = np.flatnonzero(found < 0)
        out, i = [], 0
        missing = set(np.searchsorted(cuts, unknown, "right").tolist())
        for k, j in enumerate(cuts.tolist()):
            ids = found[i:j]
            if k in missing:  # characters without a piece are spelled in bytes
                ids = np.concatenate([
                    [x] if x >= 0 else self.byte_ids[list(chr(apart[s]).encode("utf-8", "replace"))] for x, s in zip(ids, start[i:j])
                ]).astype(np.int32)
            out.append(ids.tobytes())
            i = j
        return out


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary at ``path``, by default the 32,000-piece model in ``TOKENIZER_DIR``."""
    return Vocabulary.load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``pieces``, the text's piece ids, and ``restored``, whether decoding gives the text back.

    A null or empty text has no pieces.  Texts that hold the space mark U+2581
    itself come back with a space in its place and are not ``restored``.  Input
    columns of these names are replaced.
    """
    def encode(texts: pa.Array) -> pa.Array:
        ids, same = [np.zeros(0, np.int32)], []
        for i in range(0, len(texts), TEXTS_AT_A_TIME):
            part = [t or "" for t in texts[i : i + TEXTS_AT_A_TIME].to_pylist()]
            found = vocabulary.encode(part)
            same += [vocabulary.decode(x) == t for x, t in zip(found, part)]
            ids += found
        ends = np.cumsum([len(x) for x in ids])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["pieces", "restored"])

    coded = docs.withColumn("pieces", F.arrow_udf(encode, "struct<pieces:array<int>,restored:boolean>")(F.col(text)))
    return coded.withColumn("restored", F.col("pieces.restored")).withColumn("pieces", F.col("pieces.pieces"))


def decode_pieces(docs: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Add (or replace) ``text``, decoded from the ids in ``pieces``; null ids give an empty text."""
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([vocabulary.decode(np.array(x.as_py() or (), np.int32)) for x in lists], pa.string())

    return docs.withColumn(text, F.arrow_udf(decode, "string")(F.col(pieces)))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, load_vocabulary()).select("doc_id", F.size("pieces").alias("n_pieces"), "restored", "pieces")
