"""Encode texts as SentencePiece ids with a streaming Viterbi search, and decode them.

The search walks over a text once. For each boundary between characters it
keeps the one piece that ends there on a path that byte-pair merging would
produce, with a pointer back to where that piece starts. Later pieces can only
start within the longest piece's length, so once the paths of those boundaries
meet, everything before is settled and its ids are given out.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: A word with the spaces before it, or the spaces at the end of a text.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")

#: Words whose ids a worker remembers, and the longest that it does.
KNOWN_WORDS, KNOWN_CHARS = 150_000, 64

#: Texts whose ids a task holds before it hands them on.
TEXTS_AT_ONCE = 256


class PieceVocabulary:
    """Pieces of a byte-pair SentencePiece model that leaves texts unnormalised and falls back to bytes."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        self.ids = {model.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.surfaces = [b"" if special(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, number in enumerate(self.byte_ids):
            self.surfaces[number] = bytes([byte])
        self.longest = max(map(len, self.ids))
        self.pairs = {piece[at : at + 2] for piece in self.ids for at in range(len(piece) - 1)}

    def merge(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Byte-pair merging of a short text: the parts after each merge and its score.

        The best adjacent pair merges first, the leftmost of equals.
        """
        parts, score = list(text), np.inf
        while score > -np.inf:
            yield parts, score
            scored = [(self.scores.get(a + b, -np.inf), -at) for at, (a, b) in enumerate(pairwise(parts))]
            score, at = max(scored, default=(-np.inf, 0))
            parts = [*parts[:-at], "".join(parts[-at : 2 - at]), *parts[2 - at :]]


def meeting(ending: list[str], still_open: int) -> int:
    """The boundary at which the paths of the last boundaries meet."""
    open_ends = set(range(len(ending) - still_open, len(ending)))
    while len(open_ends) > 1:
        last = max(open_ends)
        open_ends.remove(last)
        open_ends.add(last - len(ending[last]))
    return open_ends.pop()


def path_to(ending: list[str], at: int) -> list[str]:
    """The pieces that lead to a boundary."""
    path = []
    while at:
        path.append(ending[at])
        at -= len(ending[at])
    path.reverse()
    return path


@dataclass
class Encoder:
    """Encodes texts; remembers the ids of words and how pieces come about."""

    vocabulary: PieceVocabulary
    words: dict[str, bytes] = field(default_factory=dict)
    edges: dict[str, tuple[list, list] | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.fits = lru_cache(KNOWN_WORDS)(self.can_follow)
        self.matcher = ahocorasick.Automaton()
        for piece in self.vocabulary.ids:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()

    def edges_of(self, piece: str) -> tuple[list, list] | None:
        """The first and the last part of a piece as it is merged, each with the score that formed it.

        None for a piece that merging never makes.
        """
        if piece not in self.edges:
            first, last = [], []
            for parts, score in self.vocabulary.merge(piece):
                if not first or parts[0] != first[-1][0]:
                    first.append((parts[0], score))
                if not last or parts[-1] != last[-1][0]:
                    last.append((parts[-1], score))
            self.edges[piece] = (first, last) if len(parts) == 1 else None
        return self.edges[piece]

    def can_follow(self, before: str, piece: str) -> bool:
        """True if merging the characters of two neighbours gives back just these pieces.

        It does unless, at some time, the parts that touch would rather merge
        with each other than on their own sides.
        """
        own = self.edges_of(piece)
        if own is None or not before:
            return own is not None
        if before[-1] == SPACE == piece[0]:
            for parts, _ in self.vocabulary.merge(before + piece):
                pass
            return parts == [before, piece]
        left, right = self.edges_of(before)[1], own[0]
        scores, at, to = self.vocabulary.scores, 0, 0
        while True:
            across = scores.get(left[at][0] + right[to][0], -np.inf)
            next_left = left[at + 1][1] if at + 1 < len(left) else -np.inf
            next_right = right[to + 1][1] if to + 1 < len(right) else -np.inf
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == -np.inf:
                return True
            if next_left >= next_right:
                at += 1
            else:
                to += 1

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of a text, each given out as soon as no later character can change it."""
        longest, most, fits = self.vocabulary.longest, 4 * self.vocabulary.longest, self.fits
        # The piece that ends at each boundary from the last settled one on.
        ending, settled, reached = [""], 0, 0
        for last, piece in self.matcher.iter(text):  # by their ends, the longest first
            if last >= reached:
                if last > reached:
                    ending += text[reached:last]
                    reached = last
                if fits(ending[last + 1 - len(piece) - settled], piece):
                    ending.append(piece)
                    reached += 1
                    if len(ending) > most:
                        at = meeting(ending, longest)
                        yield from path_to(ending, at)
                        ending, settled = ending[at:], settled + at
        ending += text[reached:]
        yield from path_to(ending, len(ending) - 1)

    def remembered(self, text: str, find: Callable[[str], bytes]) -> bytes:
        ids = self.words.get(text)
        if ids is None:
            ids = find(text)
            # Frequent words come early, so a full memory keeps what it has.
            if len(text) <= KNOWN_CHARS and len(self.words) < KNOWN_WORDS:
                self.words[text] = ids
        return ids

    def part_ids(self, part: str) -> bytes:
        """Ids of a part of a word, four bytes each."""
        known, byte_ids, ids = self.vocabulary.ids, self.vocabulary.byte_ids, array("i")
        for piece in self.segments(part):
            if piece in known:
                ids.append(known[piece])
            else:
                ids.extend(byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def parts_ids(self, word: str) -> bytes:
        """Ids of a word, its last character apart if no piece joins it to the one before, as with a full stop."""
        if len(word) > 1 and word[-2:] not in self.vocabulary.pairs:
            return self.remembered(word[:-1], self.part_ids) + self.remembered(word[-1], self.part_ids)
        return self.part_ids(word)

    def word_ids(self, word: str) -> bytes:
        return self.remembered(word, self.parts_ids)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text. No piece goes on into the space after a word, so paths always meet there."""
        if not text:
            return np.empty(0, np.int32)
        words = WORD.findall(SPACE + text.replace(" ", SPACE))
        # Most words are known, and those need no call of their own.
        ids = list(map(self.words.get, words))
        if None in ids:
            ids = [self.word_ids(word) if own is None else own for own, word in zip(ids, words)]
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def load_vocabulary(model_file: str | None = None) -> PieceVocabulary:
    """Read a model file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return PieceVocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, restored)``, one row per input row.

    ``restored`` tells whether decoding the ids gives the text back, which fails
    only for texts that hold the model's own mark for a space. Null and empty
    texts have no ids. Texts are encoded whole. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                own_ids, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                texts = texts.to_pylist()
                ids = [encoder.encode(text) for text in texts]
                restored = [encoder.decode(own) == (text or "") for own, text in zip(ids, texts)]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([own_ids, lists, pa.array(restored)], [id_col, "ids", "restored"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>, restored boolean"
    return docs.select(id_col, F.col(text_col).cast("string").alias("encoded_text")).mapInArrow(encode, schema)


def decode_ids(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """The texts of a column of id arrays; null stays null."""

    @F.pandas_udf("string")
    def of(arrays: pd.Series) -> pd.Series:
        encoder = Encoder(vocabulary)
        return pd.Series([None if own is None else encoder.decode(np.asarray(own)) for own in arrays], dtype=object)

    return of(ids)
