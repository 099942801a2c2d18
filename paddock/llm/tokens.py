"""Encoding into, and decoding from, the ids of a SentencePiece BPE model.

BPE is defined by merging the best-scored pair again and again.  The same ids
come out of a search from the left: a sequence of pieces is the merged one if
and only if every two neighbours, joined and merged anew, fall apart into the
same two pieces.  So each position takes the longest piece that fits its left
neighbour, and steps back to a shorter one where nothing can follow; positions
from which nothing can follow are marked and never tried again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from paddock.llm.frames import map_texts, slices
from paddock.llm.memo import Memo, worker_tables
from paddock.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
BLOCK = 4096  # characters whose matches are held at a time
NO_IDS = np.empty(0, dtype=np.int32)


def read_pieces(model: str) -> tuple[tuple[str, float, str], ...]:
    """The vocabulary of a model file in order of ids: piece, score, and kind."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_file=model)

    def kind(i: int) -> str:
        return "byte" if m.is_byte(i) else "mark" if m.is_control(i) or m.is_unknown(i) or m.is_unused(i) else "text"

    return tuple((m.id_to_piece(i), m.get_score(i), kind(i)) for i in range(m.get_piece_size()))


class PieceCodec:
    """Encodes and decodes by one vocabulary (a BPE model with byte fallback and a leading space)."""

    def __init__(self, pieces: Iterable[tuple[str, float, str]]):
        import ahocorasick

        self.pieces = list(pieces)
        self.ids = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind == "text"}
        self.scores = {p: s for p, s, kind in self.pieces if kind == "text"}
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(self.pieces) if kind == "byte"}
        self.finder = ahocorasick.Automaton()
        for p in self.ids:
            self.finder.add_word(p, (len(p) - 1, p))
        self.finder.make_automaton()
        self.longest = max(map(len, self.ids))
        self.fits = Memo(lambda pair: self.merged(pair[0] + pair[1]) == [p for p in pair if p])
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None) for p in self.ids}
        self.cut = re.compile(self._parts())
        self.names = {p: str(i) for p, i in self.ids.items()}
        self.parts = Memo(self._encode, 200_000)
        self.words = Memo(self._word, 80_000)

    def _parts(self) -> str:
        """A pattern that cuts a text where no piece can reach across, so that each part is encoded by itself.

        Characters that stand side by side in some piece belong to one group.
        A part is a run of one group with the spaces before it.
        """
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return r"(?s).+"
        groups: dict[str, set[str]] = {}
        for p in (p.lstrip(SPACE) for p in self.ids):
            if len(p) < 2:
                continue
            own = set(p)
            for other in {id(groups[c]): groups[c] for c in own if c in groups}.values():
                own |= other
            groups.update(dict.fromkeys(own, own))
        runs = sorted({"".join(sorted(g)) for g in groups.values()})
        return "(?s) *(?:" + "".join(f"[{re.escape(r)}]+|" for r in runs) + "[^ ])| +"

    def merged(self, text: str) -> list[str]:
        """BPE by its definition, for one or two pieces: join the best pair, leftmost first, until none is left."""
        score, none = self.scores.get, float("-inf")
        parts = list(text)
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > none:
            i = gains.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], none)
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], none)
        return parts

    def _longest(self, text: str, start: int) -> list[str]:
        """The longest piece at each position of the block at ``start``; a character of no piece stands alone."""
        part = text[start:start + BLOCK + self.longest]
        found = list(part)
        for end, (back, piece) in self.finder.iter(part):  # by end, so the longest comes last
            found[end - back] = piece
        return found

    def _encode(self, text: str) -> str:
        """The comma-joined ids of one part."""
        text = text.replace(" ", SPACE)
        blocks = {0: self._longest(text, 0)}

        def longest(at: int) -> str:
            start = at - at % BLOCK
            if start not in blocks:
                for old in [b for b in blocks if abs(b - start) > BLOCK]:
                    del blocks[old]
                blocks[start] = self._longest(text, start)
            return blocks[start][at - start]

        fits, shorter, size = self.fits, self.shorter, len(text)
        near = blocks[0] if size <= BLOCK else None
        out: list[str] = []
        failed = bytearray(size + 1)
        at, last, piece = 0, "", longest(0)
        while True:
            while piece and (failed[at + len(piece)] or not fits[last, piece]):
                piece = shorter.get(piece)
            if piece:
                out.append(piece)
                at += len(piece)
                if at == size:
                    break
                last, piece = piece, near[at] if near else longest(at)
            else:
                failed[at] = 1
                wrong = out.pop()
                at -= len(wrong)
                last, piece = out[-1] if out else "", shorter.get(wrong)
        names = self.names
        return ",".join([names[p] if p in names else ",".join(str(self.bytes[b]) for b in p.encode()) for p in out])

    def _word(self, word: str) -> tuple[str, str]:
        """The ids of a word, with the space before it unless a line begins there, and their text."""
        ids = ",".join(map(self.parts.__getitem__, self.cut.findall(word if word[:1] == "\n" else " " + word)))
        return ids, self._decode(map(int, ids.split(",")))

    def _decode(self, ids: Iterable[int]) -> str:
        found = [self.pieces[i] for i in ids]
        if any(kind != "text" for _, _, kind in found):
            return b"".join(bytes([int(p[3:5], 16)]) if kind == "byte" else b"" if kind == "mark" else p.encode()
                            for p, _, kind in found).decode("utf-8", "replace").replace(SPACE, " ")
        return "".join([p for p, _, _ in found]).replace(SPACE, " ")

    def round_trip(self, text: str) -> tuple[str, str]:
        """The comma-joined ids of ``text``, and the text decoded from them."""
        if not text:
            return "", ""
        text = text.replace(SPACE, " ").replace("\n", " \n")
        if "  " in text or text[0] == " ":  # runs of spaces are encoded together
            parts = self.cut.findall(" " + text.replace(" \n", "\n"))
            found = [(ids, self._decode(map(int, ids.split(",")))) for ids in map(self.parts.__getitem__, parts)]
        else:
            found = map(self.words.__getitem__, text.split(" "))
        ids, texts = zip(*found)
        return ",".join(ids), "".join(texts)[1:]

    def encode(self, text: str) -> list[int]:
        ids = self.round_trip(text)[0]
        return [int(i) for i in ids.split(",")] if ids else []

    def decode(self, ids: list[int]) -> str:
        return self._decode(ids)[1:]


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with the ids of each text in the column token_ids, without begin or end ids.

    Null and empty texts have no ids.  Each row stands alone, so repeated rows
    and null keys need no care; a column named token_ids is replaced.
    """
    pieces = read_pieces(model)
    docs = docs.drop("token_ids")
    at = docs.columns.index("text")
    schema = StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = worker_tables(PieceCodec, pieces)
        for batch in batches:
            for part in slices(batch, 100):  # ids are held as numbers, and for few texts at a time
                texts = (c.round_trip(t.as_py() or "")[0] for t in part.column(at))
                ids = [np.fromstring(t, dtype=np.int32, sep=",") if t else NO_IDS for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([NO_IDS, *ids])))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=schema.names)

    return docs.mapInArrow(encoded, schema)


def digest_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text and decode its ids again: their number and both digests, for comparing tokenisations."""
    pieces = read_pieces(model)

    def make():
        c = worker_tables(PieceCodec, pieces)

        def digest(data: bytes) -> tuple:
            ids, text = c.round_trip(data.decode("utf-8", "replace"))
            return (ids.count(",") + 1 if ids else 0, sha256(ids.encode()).hexdigest(),
                    sha256(text.encode()).hexdigest())

        return digest

    return map_texts(docs, ["doc_id"], "text", make, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of all documents, to size a training run and prove it repeatable."""
    return digest_tokens(read_table(spark, root, "documents"), default_model())
