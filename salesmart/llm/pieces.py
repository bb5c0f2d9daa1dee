"""Encode texts with the vocabulary of a SentencePiece model, and decode them exactly.

The best segmentation of a text is that of its marked words (a word with the spaces before
it), since no piece reaches over a word's end.  The distinct words of many texts are sorted,
which walks the trie of their prefixes depth first: the best scores up to the end of a
prefix are kept for all words that share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.parts import PartEncoder, Ragged, encode_parts
from salesmart.llm.words import slices

#: Stands for a space in the pieces of a model.
MARK = "▁"
#: Bytes of text that are encoded together, and of words and ids that are remembered.  In memory
#: remembered words take about ten times as much.
SLICE_BYTES, KNOWN_BYTES = 4 << 20, 12 << 20
_SPACE = 0x20


def _begins_word(data: np.ndarray) -> np.ndarray:
    spaces = data == _SPACE
    spaces[1:] &= data[:-1] != _SPACE
    return spaces


@dataclass
class PieceModel:
    """Pieces by their text (with real spaces), their scores, and the bytes of every id."""

    pieces: dict[str, tuple[int, float]]
    bytes_: list[int]
    decoded: Ragged
    lengths: dict[str, list[int]]  # of the pieces that end in two given characters, longest first
    unknown: float

    def __post_init__(self):
        self.encoder = PartEncoder(self._encode_words, "i", KNOWN_BYTES)

    @staticmethod
    def load(path: str, *, as_stored: bool = False) -> PieceModel:
        """Read a model file without a normaliser whose vocabulary has all 256 bytes.

        A BPE vocabulary stores the rank of each merge in place of a log probability.  Ranks
        follow frequency, so by Zipf's law the log of the rank takes its place;
        ``as_stored`` keeps what the file says.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, bytes_, decoded = {}, [0] * 256, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_[int(piece[3:5], 16)] = i
                decoded.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                decoded.append(b"")
            else:
                text = piece.replace(MARK, " ")
                if " " in text.lstrip(" "):
                    raise ValueError(f"piece {i} reaches over the end of a word")
                pieces[text] = (i, model.get_score(i))
                decoded.append(text.encode())
        if 0 in bytes_[1:]:
            raise ValueError("the vocabulary has no pieces for single bytes")
        scores = np.array([s for _, s in pieces.values()])
        if not as_stored and (scores == np.round(scores)).all():
            scores = -np.log(len(scores)) * (1 + np.log(2 - scores) / np.log(2 + len(scores)))
        pieces = {p: (i, float(s)) for (p, (i, _)), s in zip(pieces.items(), scores, strict=True)}
        lengths: dict[str, set[int]] = {}
        for piece in pieces:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        ordered = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        return PieceModel(pieces, bytes_, Ragged.of(decoded, np.uint8), ordered, float(scores.min()) - 10)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The best pieces of each distinct word; of equally good ones, those with the earlier start."""
        order = sorted(range(len(words)), key=words.__getitem__)
        found: list[list[int]] = [[]] * len(words)
        best, back = [0.0], [(0, -1)]  # for each prefix: its score, and the start and id of its last piece
        previous = ""
        get, lengths = self.pieces.get, self.lengths.get
        for k in order:
            word = words[k]
            shared = len(commonprefix((previous, word)))
            del best[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                score, last = best[end - 1] + self.unknown, (end - 1, -1)
                for length in lengths(word[max(end - 2, 0) : end], (1,)):
                    start = end - length
                    piece = get(word[start:end]) if start >= 0 else None
                    if piece and best[start] + piece[1] > score:
                        score, last = best[start] + piece[1], (start, piece[0])
                best.append(score)
                back.append(last)
            ids, end = [], len(word)
            while end:
                start, piece_id = back[end]
                if piece_id < 0:
                    ids.extend(self.bytes_[b] for b in reversed(word[start:end].encode()))
                else:
                    ids.append(piece_id)
                end = start
            found[k] = ids[::-1]
            previous = word
        return found

    def encode(self, texts: pa.Array) -> Ragged:
        """Piece ids of each text; none for NULL and empty ones.  A space is put before each text."""
        texts = pa.array([f" {t}" if t else "" for t in texts.to_pylist()], pa.large_string())
        return encode_parts(texts, _begins_word, self.encoder)

    def decode(self, ids: Ragged) -> list[str]:
        """The texts that the ids stand for, without the space put before them."""
        data = self.decoded.take(ids.values).joined(ids.first)
        held = data.values.tobytes()
        return [held[a + 1 : b].decode() if b > a else "" for a, b in zip(data.first, data.first[1:], strict=False)]


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, piece_ids, n_pieces and round_trip for every row of ``documents``.

    ``round_trip`` says whether decoding gives back the text; it is false for a NULL text,
    which has no pieces like an empty one.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            ids = model.encode(batch["text"])
            same = [a == b for a, b in zip(model.decode(ids), batch["text"].to_pylist(), strict=True)]
            listed = pa.ListArray.from_arrays(pa.array(ids.first.astype(np.int32)), pa.array(ids.values))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], listed, pa.array(np.diff(ids.first)), pa.array(same)],
                ["doc_id", "piece_ids", "n_pieces", "round_trip"],
            )

    schema = "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
