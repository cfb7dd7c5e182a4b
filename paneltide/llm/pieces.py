"""SentencePiece encoding with a table of each prefix's last token.

In byte-pair encoding every prefix of a word ends in exactly one token.  An
Aho-Corasick automaton lists the vocabulary pieces that end at each
position.  The piece that may follow the last token of the text before it,
by the pair test of ``MergeTable.fits``, is the prefix's last token.  The
table then gives the word's tokens from its end backwards.

Merge pieces hold a space only at their start, so words are encoded on their
own and kept in a bounded cache.  The pieces made of spaces alone have the
lowest merge rank and are formed last, from runs of single spaces.  No piece
holds a line break, so words are cut there too.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.storage import spread

SPACE = "▁"


class MergeTable:
    """Merge ranks of a vocabulary: ``tokens`` maps a string to its rank-ordered id, low ids merge first."""

    def __init__(self, pieces: list[str]):
        """``pieces`` in merge order; single characters may stand anywhere."""
        self.ids = {piece: i for i, piece in enumerate(pieces)}
        self.pieces = pieces
        self.single = [len(p) == 1 for p in pieces]
        self.halves: list[tuple[int, int] | None] = [None] * len(pieces)
        self._fits: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            if self.single[i]:
                self.automaton.add_word(piece, (i, len(piece)))
        for i, piece in enumerate(pieces):
            if not self.single[i]:
                self.halves[i] = self._last_merge(piece, i)
                if self.halves[i]:
                    self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def _last_merge(self, piece: str, rank: int) -> tuple[int, int] | None:
        """The two tokens that the merges before ``rank`` leave of ``piece``; None if merges can't form it."""
        parts = [self.ids.get(c, -1) for c in piece]
        if -1 in parts:
            return None
        while len(parts) > 2:
            joined = [self.ids.get(self.pieces[a] + self.pieces[b], rank) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best >= rank:
                return None
            at = joined.index(best)
            parts[at : at + 2] = [best]
        return parts[0], parts[1]

    def fits(self, first: int, second: int) -> bool:
        """Whether the text of the two tokens is encoded as just these two.

        Undoes their merges, latest first.  The pair fails if the tokens that
        touch at the border could have merged before the one undone last.
        """
        pair = first * len(self.pieces) + second
        known = self._fits.get(pair)
        if known is not None:
            return known
        a, b, before = first, second, (len(self.pieces), 0)
        good = True
        while True:
            joined = self.ids.get(self.pieces[a] + self.pieces[b])
            # Equal ranks merge from the left, so a tie goes to a merge inside the first token.
            if joined is not None and (joined, 1) < before:
                good = False
                break
            rank_a, rank_b = (-1 if self.single[a] else a), (-1 if self.single[b] else b)
            if rank_a < 0 and rank_b < 0:
                break
            if rank_a > rank_b:
                before, a = (rank_a, 0), self.halves[a][1]
            else:
                before, b = (rank_b, 2), self.halves[b][0]
        if len(self._fits) >= 4_000_000:
            self._fits.clear()
        self._fits[pair] = good
        return good

    def encode(self, text: str) -> list[int | str]:
        """Ranks of the tokens of ``text``; a character outside the vocabulary stays as a string."""
        last = [-1] * (len(text) + 1)  # the last token of each prefix; -1: none or an unknown character
        known, fits, total = self._fits.get, self.fits, len(self.pieces)
        for end, (token, size) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - size]
            if before < 0 or (fits(before, token) if (good := known(before * total + token)) is None else good):
                last[end] = token
        out, at = [], len(text)
        while at:
            token = last[at]
            out.append(token if token >= 0 else text[at - 1])
            at -= len(self.pieces[token]) if token >= 0 else 1
        return out[::-1]


class PieceEncoder:
    """Encodes texts exactly as the sentencepiece library does with the same BPE model.

    For models that keep the text as it is, put a space in front and fall
    back to bytes for unknown characters.
    """

    def __init__(self, model_file: str, cache_words: int = 400_000):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        sp = self.library
        special = {i for i in range(len(sp)) if sp.is_unknown(i) or sp.is_control(i) or sp.is_byte(i) or sp.is_unused(i)}
        plain = [i for i in range(len(sp)) if i not in special]
        text = {i: sp.id_to_piece(i) for i in plain}
        spaces = {len(text[i]): i for i in plain if not text[i].strip(SPACE)}
        self.spaces = {n: (-sp.get_score(i), i) for n, i in spaces.items()}
        #: Neighbouring characters inside any piece; between all others a word can be cut.
        self.pairs = {p[k : k + 2] for p in text.values() for k in range(len(p) - 1)}
        merges = sorted((i for i in plain if text[i] == SPACE or text[i].strip(SPACE)), key=lambda i: (-sp.get_score(i), i))
        self.table = MergeTable([text[i] for i in merges])
        self.numbers = [np.uint32(i).astype("<u4").tobytes() for i in merges]
        self.bytes = [np.uint32(sp.piece_to_id(f"<0x{b:02X}>")).astype("<u4").tobytes() for b in range(256)]
        self.ends = tuple(np.uint32(i).astype("<u4").tobytes() for i in (sp.bos_id(), sp.eos_id()))
        self.cache_words, self.cache, self.older = cache_words, {}, {}

    def _word(self, word: str) -> bytes:
        """The ids of ``word`` after a space, or as it is after a line break, which is its first character."""
        ids = self.older.get(word)
        if ids is not None:
            return ids
        stem = len(word)
        while stem > 2 and len(word) - stem < 3 and word[stem - 2 : stem] not in self.pairs:
            stem -= 1  # punctuation at the end
        if stem == len(word):
            return b"".join(map(self._number, self.table.encode(word if word[:1] == "\n" else SPACE + word)))
        ids = self.cache.get(word[:stem])
        if ids is None:
            ids = self.cache[word[:stem]] = self._word(word[:stem])
        return ids + b"".join(map(self._number, word[stem:]))

    def _number(self, token: int | str) -> bytes:
        """The id of a merge rank or of a character, which may need its bytes' ids."""
        if isinstance(token, str):
            if token not in self.table.ids:
                return b"".join(self.bytes[b] for b in token.encode("utf-8"))
            token = self.table.ids[token]
        return self.numbers[token]

    def _space_run(self, count: int) -> list[int]:
        """The ids of ``count`` neighbouring single spaces: the best-scored merge first, from the left among equals."""
        sizes, after, before = [1] * count, list(range(1, count + 1)), list(range(-1, count - 1))
        heap: list[tuple[float, int, int, int]] = []

        def offer(at: int) -> None:
            if 0 <= at and after[at] < count and (found := self.spaces.get(sizes[at] + sizes[after[at]])):
                heapq.heappush(heap, (found[0], at, sizes[at], sizes[after[at]]))

        for at in range(count):
            offer(at)
        while heap:
            _, at, size, other = heapq.heappop(heap)
            if sizes[at] != size or after[at] >= count or sizes[after[at]] != other:
                continue
            gone = after[at]
            sizes[at], sizes[gone], after[at] = size + other, 0, after[gone]
            if after[at] < count:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [self.spaces[n][1] for n in sizes if n]

    def _join_spaces(self, ids: np.ndarray) -> bytes:
        """Form the pieces made of spaces alone from the runs of single spaces."""
        single = self.spaces[1][1]
        out, run = [], 0
        for i in [*ids.tolist(), -1]:
            if i == single:
                run += 1
                continue
            out += self._space_run(run) if run > 1 else [single] * run
            run = 0
            out.append(i)
        return np.array(out[:-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` without begin and end, as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        words = text.replace(SPACE, " ").replace("\n", " \n").split(" ")
        if len(self.cache) >= self.cache_words:  # words in use move on from the older half
            self.older, self.cache = self.cache, {}
        for word in words:
            if word not in self.cache:
                self.cache[word] = self._word(word)
        ids = b"".join(map(self.cache.__getitem__, words))
        if "" in words:  # neighbouring spaces
            ids = self._join_spaces(np.frombuffer(ids, "<u4"))
        return ids


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model file, built once in each process."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode whole texts with begin and end ids, decode them again and return digests.

    ``model_file`` must be readable on every executor; by default it is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names there.
    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8).  A null text counts as empty and has two ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        begin, end = encoder.ends
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column(1):
                ids = begin + encoder.encode(text.as_py() or "") + end
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                back = encoder.library.decode(np.frombuffer(ids, "<u4").tolist())
                decoded.append(hashlib.sha256(back.encode("utf-8")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return spread(rows).mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
