"""Encode texts with a SentencePiece BPE model, and decode ids, many texts at a time.

Texts become flat arrays of symbols.  In every round each word merges the
neighbours that form its best-scored piece, the leftmost first, and words without
such a pair drop out.  A word is cut wherever no piece spans two characters, and
each distinct word is merged once.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from routehouse.llm.common import read_corpus, text_slices
from routehouse.llm.hashing import mix

SPACE = ord("▁")  # stands for a space in pieces
NO_RANK = np.int32(2**31 - 1)
UNKNOWN = " ⁇ "  # what the unknown piece reads as
CODES = 0x110000

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def _lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths)].astype(np.int64)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all spans, one after another."""
    bounds = _lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


class PieceModel:
    """A BPE model without text normalisation, as arrays.

    Symbols are numbered like pieces; single characters that only longer pieces
    hold follow after them, then all other characters by code point.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        self.end = model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.special = np.array([model.is_control(i) or model.is_unknown(i) for i in ids])
        self.is_byte = np.array([model.is_byte(i) for i in ids])
        normal = {pieces[i]: i for i in ids if not (self.special[i] or self.is_byte[i] or model.is_unused(i))}
        symbols = dict(normal)
        for character in sorted({c for piece in normal for c in piece} - set(normal)):
            symbols[character] = len(pieces) + len(symbols) - len(normal)
        self.first_code = len(pieces) + len(symbols) - len(normal)
        self.symbol_of = np.arange(CODES, dtype=np.int32) + np.int32(self.first_code)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        self.code_of = {i: ord(piece) for piece, i in symbols.items() if i >= len(pieces)}
        self.known = len(pieces)

        # Pieces of one score share a rank, so that the leftmost wins.
        scores = -np.array([model.get_score(i) for i in ids])
        self.rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        pairs = [(symbols[p[:k]] << 32 | symbols[p[k:]], i) for p, i in normal.items() for k in range(1, len(p))
                 if p[:k] in symbols and p[k:] in symbols]
        keys, merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.pairs, self.merged = np.r_[keys, 2**63 - 1], np.r_[merged, 0].astype(np.int32)

        # Which two characters can stand inside one piece, by the characters' places among all that pieces hold.
        characters = sorted({c for piece in normal for c in piece})
        place = {c: k + 1 for k, c in enumerate(characters)}
        self.place_of = np.zeros(CODES, np.int32)
        self.place_of[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.joins = np.zeros((len(place) + 1, len(place) + 1), bool)
        for piece in normal:
            for a, b in zip(piece, piece[1:]):
                self.joins[place[a], place[b]] = True

        # Runs of spaces fill up from the left with the longest piece if all pieces of spaces rank alike.
        spaces = [i for piece, i in normal.items() if len(piece) > 1 and set(piece) == {chr(SPACE)}]
        alike = len({int(self.rank[i]) for i in spaces}) == 1 and self.rank[spaces[0]] == self.rank.max()
        self.longest_space = max(len(pieces[i]) for i in spaces) if alike else 0

        text = [b"" if self.special[i] and not model.is_unknown(i) else UNKNOWN.encode() if self.special[i]
                else bytes([int(p[3:5], 16)]) if self.is_byte[i] else p.replace(chr(SPACE), " ").encode() for i, p in enumerate(pieces)]
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        self.byte_bounds = _lengths_to_bounds(np.array([len(t) for t in text]))

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that two symbols form and its rank; the worst possible rank if there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        merged = self.merged[at]
        return merged, np.where(self.pairs[at] == keys, self.rank[merged], NO_RANK)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols as far as pieces go: (symbols, their number in each word)."""
        out = np.full(len(symbols), -1, np.int32)
        place = np.arange(len(symbols))
        word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(symbols)]))
        merged, rank = self._pairs(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[first, len(symbols)])
            best = np.minimum.reduceat(rank, first)
            done = np.repeat(best == NO_RANK, sizes)
            if done.any():
                out[place[done]] = symbols[done]
                symbols, place, word, merged, rank = (x[~done] for x in (symbols, place, word, merged, rank))
                best, sizes = best[best != NO_RANK], sizes[best != NO_RANK]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            # In a row of overlapping pairs every other one merges, from the left.
            fresh = np.flatnonzero(np.r_[True, at[1:] != at[:-1] + 1])
            at = at[(np.arange(len(at)) - np.repeat(fresh, np.diff(np.r_[fresh, len(at)]))) % 2 == 0]
            at = at[self._undisturbed(symbols, word, merged, rank, at)]
            symbols[at] = merged[at]
            gone = np.ones(len(symbols), bool)
            gone[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, place, word, merged, rank = (x[gone] for x in (symbols, place, word, merged, rank))
            changed = np.zeros(len(symbols), bool)
            changed[moved] = changed[np.maximum(moved - 1, 0)] = True
            changed = np.flatnonzero(changed)
            merged[changed], rank[changed] = self._pairs(symbols, word, changed)
        left = out >= 0
        return out[left], np.add.reduceat(left, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols ``at`` form with the next one of their word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        merged, rank = self.lookup(symbols[at], symbols[after])
        return merged, np.where((word[at] == word[after]) & (after > at), rank, NO_RANK)

    def _undisturbed(self, symbols: np.ndarray, word: np.ndarray, merged: np.ndarray, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which merges of a word may happen at once.

        If a merged piece forms a pair with a neighbour that comes before the
        word's remaining merges, those have to wait for the next round.
        """
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        follows = np.r_[False, at[1:] == at[:-1] + 2][:len(at)]
        left = np.where(follows, merged[np.maximum(at - 2, 0)], symbols[before])
        _, with_left = self.lookup(left, merged[at])
        _, with_right = self.lookup(merged[at], symbols[after])
        urgent = ((with_left <= rank[at]) & (word[before] == word[at]) & (at > 0)
                  | (with_right <= rank[at]) & (word[after] == word[at]) & (after == at + 2))
        earlier = np.cumsum(urgent) - urgent
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        return earlier == np.repeat(earlier[first], np.diff(np.r_[np.flatnonzero(first), len(at)]))

    def _word_starts(self, codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where words begin: at each text, where no piece spans, and inside long runs of spaces."""
        place = self.place_of[codes]
        cut = np.ones(len(codes), bool)
        cut[1:] = ~self.joins[place[:-1], place[1:]]
        cut[texts] = True
        if self.longest_space:
            space = codes == SPACE
            begins = np.flatnonzero(space & (np.r_[True, ~space[:-1]] | cut))
            steps = np.flatnonzero(space)
            since = steps - begins[np.searchsorted(begins, steps, "right") - 1]
            cut[steps[since % self.longest_space == 0]] |= since[since % self.longest_space == 0] > 0
        return np.flatnonzero(cut)

    def encode(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as code points: (ids, bounds of each text's), without an end id."""
        sizes = np.diff(bounds)
        # A text that isn't empty starts with a space of its own.
        codes = np.insert(np.where(codes == 32, SPACE, codes), bounds[:-1][sizes > 0], SPACE)
        bounds = _lengths_to_bounds(sizes + (sizes > 0))
        if not len(codes):
            return np.zeros(0, np.int32), bounds
        starts = self._word_starts(codes, bounds[:-1][sizes > 0])
        lengths = np.diff(np.r_[starts, len(codes)])
        # Equal words have equal sums of their characters' hashes, each mixed with its place in the word.
        inside = np.arange(len(codes)) - np.repeat(starts, lengths)
        hashes = mix(np.add.reduceat(mix(codes.astype(np.uint64) + (inside.astype(np.uint64) << np.uint64(21))), starts))
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        symbols = self.symbol_of[codes[_spans(starts[first], lengths[first])]]
        symbols, counts = self.merge(symbols, _lengths_to_bounds(lengths[first])[:-1])
        ids, counts = self._with_bytes(symbols, counts)
        at = _lengths_to_bounds(counts)
        found = ids[_spans(at[which], counts[which])]
        words = np.searchsorted(starts, bounds)
        return found, _lengths_to_bounds(counts[which])[words]

    def _with_bytes(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that are no pieces as UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.known)
        if not len(odd):
            return symbols, counts
        codes = [self.code_of.get(s, s - self.first_code) for s in symbols[odd].tolist()]
        spelled = [chr(c).encode("utf-8", "surrogatepass") for c in codes]
        sizes = np.ones(len(symbols), np.int64)
        sizes[odd] = [len(s) for s in spelled]
        ids = np.repeat(symbols, sizes)
        ids[_spans(_lengths_to_bounds(sizes)[odd], sizes[odd])] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.diff(_lengths_to_bounds(sizes)[_lengths_to_bounds(counts)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts of ids: (UTF-8 bytes, bounds of each text's)."""
        lengths = np.diff(self.byte_bounds)[ids]
        data = self.bytes[_spans(self.byte_bounds[ids], lengths)]
        at = _lengths_to_bounds(lengths)
        texts = at[bounds]
        # The space that encoding puts before a text goes again.
        first = np.minimum(np.searchsorted(at, texts[:-1], "right") - 1, len(ids) - 1)
        led = np.flatnonzero((np.diff(texts) > 0))
        led = led[(data[texts[led]] == 32) & ~self.is_byte[ids[first[led]]] & ~self.special[ids[first[led]]]]
        data = np.delete(data, texts[led])
        sizes = np.diff(texts)
        sizes[led] -= 1
        return data, _lengths_to_bounds(sizes)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder of vocabulary files; the environment variable TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 texts, and where each text's begin."""
    starts = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64), starts[offsets]


def _text_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts from bytes; each byte that is no UTF-8 reads as a replacement character."""
    texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.as_py().decode("utf-8", "each-byte") for t in texts], pa.string())


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            for rows, data, offsets in text_slices(pa.array(np.arange(len(batch))), batch.column(1)):
                ids, bounds = model.encode(*code_points(data, offsets))
                ids = np.insert(ids, bounds[1:], model.end)
                bounds = bounds + np.arange(len(bounds))
                decoded = _text_array(*model.decode(ids, bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows[0], len(rows)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                     decoded], ["doc_id", "ids", "decoded"])
    return run


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode every text as piece ids with an end id, and decode these again.

    ``docs`` has ``doc_id`` (may be null or repeat) and ``text``; other columns
    are ignored.  Null and empty texts are a lone end id.  ``model`` is the path
    of a BPE model with byte fallback and without normalisation, which every
    executor can read.  Returns for each row ``doc_id``, ``ids`` and ``decoded``.
    """
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    return texts.mapInArrow(_encode(model or model_path()), "doc_id bigint, ids array<int>, decoded string")


def piece_encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of the ids and of the text they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_documents(read_corpus(spark, source_dir)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
