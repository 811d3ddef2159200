"""SentencePiece encoding as shortest paths through a weighted transducer.

A model file is compiled into three parts that are composed with each text:

* the normaliser, which puts a space in front and writes spaces as ``▁``;
* the pieces, each an arc from its characters to its id;
* byte fallback, which writes a character without a piece as its UTF-8 bytes.

A text's encoding is the path of least total weight (tropical semiring: weights
add along a path, the smallest path wins). In a unigram model an arc weighs the
negative score of its piece. A merge (BPE) model does not rank whole paths but
merges, so there the weight sits between arcs: two neighbouring pieces weigh
nothing if merging could have left that boundary, and infinitely much
otherwise. Exactly one path is then finite, the one that merging produces.

No piece holds a space after another character, a line break beside one, or
anything but a letter after a Latin letter, so a path passes every such place.
Texts are cut there into short parts, and frequent parts are solved once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Parts of texts whose paths a worker remembers, some three hundred bytes each.
REMEMBERED = 1 << 18
#: Documents encoded before their ids are handed on.
SLICE_ROWS = 256

_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
_UNIGRAM, _BPE = 1, 2
#: Weights that the SentencePiece library gives to characters and pieces without a score of their own.
_UNKNOWN_PENALTY, _USER_PENALTY = 10.0, 0.1

_LATIN = "A-Za-z\u00c0-\u024f"
_CROSSING = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.|[{_LATIN}][^{_LATIN}]")
_PARTS = re.compile(f"\n|{SPACE}*[^{_LATIN}{SPACE}\n]*[{_LATIN}]+|{SPACE}*[^{_LATIN}{SPACE}\n]+|{SPACE}+").findall


class PieceTransducer:
    """A compiled SentencePiece model (unigram or BPE, identity normaliser)."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models with an identity normaliser that escapes spaces can be compiled")
        if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models can be compiled")
        self.merges = proto.trainer_spec.model_type == _BPE
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids, self.scores, self.bytes, self.texts, self.unknown = {}, {}, {}, [], 0
        for i, piece in enumerate(proto.pieces):
            text = b""
            if piece.type in (_NORMAL, _USER):
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
                text = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == _BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = i
                text = bytes([int(piece.piece[1:-1], 16)])
            elif piece.type == _UNKNOWN:
                self.unknown, text = i, " ⁇ ".encode()
            self.texts.append(text)
        if any(_CROSSING.search(p) for p in self.ids):
            raise ValueError("a piece spans a place where texts are cut")
        self.longest = max(map(len, self.ids), default=1)
        normal = [p.score for p in proto.pieces if p.type == _NORMAL] or [0.0]
        #: A character without a piece costs more than any piece does.
        self.missing = min(normal) - _UNKNOWN_PENALTY
        if not self.merges:
            # Pieces that the model's user named come before others, however rare.
            named = (p.piece for p in proto.pieces if p.type == _USER)
            self.scores |= {p: len(p.encode()) * max(normal) - _USER_PENALTY for p in named}
        #: Lengths of pieces by their first three characters, longest first.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for size in range(3, self.longest + 1):
            for start in {p[:3] for p in self.ids if len(p) == size}:
                self.lengths[start] = (size, *self.lengths.get(start, (2, 1)))
        #: How merging builds a piece: its last two parts.
        self.parts: dict[str, tuple[str, str]] = {}
        if self.merges:
            for piece in sorted(self.ids, key=lambda p: (-self.scores[p], len(p))):
                for cut in range(1, len(piece)):
                    left, right = piece[:cut], piece[cut:]
                    if self._built(left) and self._built(right) and self._boundary(left, right, piece):
                        self.parts[piece] = (left, right)
                        break
        self._prepare()

    def _built(self, piece: str) -> bool:
        return len(piece) == 1 or piece in self.parts

    def _boundary(self, left: str, right: str, whole: str = "") -> bool:
        """Whether merging leaves ``left`` and ``right`` apart (or, for ``whole``, joins them only at the end).

        It does not if, at some stage, the end of ``left`` and the start of
        ``right`` form a piece that is merged before either grows on its own
        side. Of equal scores the leftmost merge comes first.
        """
        end, end_grows = left, -math.inf
        while True:
            start, start_grows = right, -math.inf
            while True:
                score = self.scores.get(end + start)
                if score is not None and end + start != whole and score > end_grows and score >= start_grows:
                    return False
                if start not in self.parts:
                    break
                start, start_grows = self.parts[start][0], self.scores[start]
            if end not in self.parts:
                return True
            end, end_grows = self.parts[end][1], self.scores[end]

    def path(self, word: str) -> tuple[int, ...]:
        """Ids of the least-weight path through one word."""
        found: list[int] = []
        for piece in self._merged(word) if self.merges else self._lightest(word):
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.bytes:
                found += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            else:
                found.append(self.unknown)
        return tuple(found)

    def _merged(self, word: str) -> list[str]:
        """The one finite path of a merge model.

        It is walked with the longest piece first. A place from which no piece
        leads on is closed: every start of a word has one finite path only, so
        another way to the same place cannot do better.
        """
        parts, apart, lengths = self.parts, self._apart, self.lengths
        n, at, last = len(word), 0, ""
        path: list[str] = []
        closed: set[int] = set()
        while at < n:
            for size in lengths.get(word[at : at + 3], (2, 1)):
                end = at + size
                piece = word[at:end]
                if (piece in parts or size == 1) and end <= n and end not in closed and (not last or apart(last, piece)):
                    path.append(piece)
                    at, last = end, piece
                    break
            else:
                closed.add(at)
                at -= len(path.pop())
                last = path[-1] if path else ""
        return path

    def _lightest(self, word: str) -> list[str]:
        """The lightest path of a unigram model; of equally light ones, that with the longest last piece."""
        n = len(word)
        weights, last = [0.0] + [math.inf] * n, [""] * (n + 1)
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in self.ids or end - start == 1:
                    weight = weights[start] - self.scores.get(piece, self.missing)
                    if weight < weights[end]:
                        weights[end], last[end] = weight, piece
        path = []
        while n:
            path.append(last[n])
            n -= len(last[n])
        return path[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; an empty text has none."""
        words = _PARTS(self.prefix + text.replace(" ", SPACE)) if text else []
        ids = np.fromiter(chain.from_iterable(map(self._remembered, words)), dtype=np.int32)
        if self.bytes or not len(ids):
            return ids
        unknown = ids == self.unknown
        return ids[~np.append(False, unknown[1:] & unknown[:-1])]  # neighbouring unknown characters are one piece

    def decode(self, ids: Sequence[int]) -> str:
        """The text of piece ids, without the space that the normaliser put in front."""
        text = b"".join([self.texts[i] for i in ids])
        return (text.removeprefix(b" ") if self.prefix else text).decode("utf-8", "replace")

    def _prepare(self) -> None:
        self._remembered = lru_cache(REMEMBERED)(self.path)
        self._apart = lru_cache(REMEMBERED)(self._boundary)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_remembered", "_apart")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()


def load_transducer(model_path: str | None = None) -> PieceTransducer:
    """Compile the model at ``model_path``, by default the merge model in the folder TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        return PieceTransducer(file.read())


def with_pieces(
    df: DataFrame,
    transducer: PieceTransducer,
    text_col: str = "text",
    ids_col: str = "piece_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add ``ids_col``: the piece ids of the whole text; null for a null text, empty for an empty one.

    ``decoded_col`` also adds the text read back from those ids. The compiled
    model (about a megabyte) is broadcast, so only the driver needs the model
    file. Columns that already have these names are replaced, the others pass
    through.
    """
    added_names = {c.lower() for c in (ids_col, decoded_col) if c}
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in added_names])
    shared = df.sparkSession.sparkContext.broadcast(transducer)
    place = df.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                ids = [None if t is None else compiled.encode(t) for t in rows.column(place).to_pylist()]
                added = [pa.array(ids, pa.list_(pa.int32()))]
                if decoded_col:
                    added.append(pa.array([None if i is None else compiled.decode(i.tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=names)

    schema = StructType([*df.schema.fields, StructField(ids_col, ArrayType(IntegerType()))])
    if decoded_col:
        schema = schema.add(decoded_col, StringType())
    names = schema.names
    return df.mapInArrow(encode, schema)


def encode_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the piece ids of their texts and how many there are."""
    return with_pieces(docs, load_transducer()).withColumn("n_pieces", F.size("piece_ids"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id, piece_ids, decoded``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_pieces(docs, load_transducer(), decoded_col="decoded").drop("text")
