"""Encoders against their libraries and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from salesmart.llm.elias_fano import EliasFano
from salesmart.llm.pieces import PieceModel, encode_documents
from salesmart.llm.tables import new_folder
from salesmart.llm.token_files import _joined_encoder, read_token_files, write_token_files
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_decoding_pieces_gives_back_every_text(documents, texts, piece_file):
    found = encode_documents(documents, PieceModel.load(piece_file)).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id for r in found if not r.round_trip} == {0}
    assert all(r.n_pieces == len(r.piece_ids) for r in found)
    assert {r.doc_id for r in found if not r.n_pieces} == {0, 1}
    assert {r.doc_id for r in found} == set(texts)


def test_pieces_have_the_best_total_score(piece_file):
    model = PieceModel.load(piece_file, as_stored=True)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)

    def best(word: str) -> float:
        scores = [0.0]
        for end in range(1, len(word) + 1):
            ways = [scores[k] + model.pieces[word[k:end]][1] for k in range(end) if word[k:end] in model.pieces]
            scores.append(max(ways, default=-np.inf))
        return scores[-1]

    words = ["international", "internal", "interest", "in", "banana", "bananas", "the"]
    ids = model.encode(pa.array(words))
    for word, a, b in zip(words, ids.first, ids.first[1:], strict=False):
        assert sum(library.get_score(int(i)) for i in ids.values[a:b]) == best(" " + word)


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    path = new_folder(spark, "token-files-test")
    write_token_files(documents.dropDuplicates(["doc_id"]), path, file, end_id=2)
    start, expected = 0, []
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == expected


def test_parts_are_encoded_together_but_keep_their_own_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    given = []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(tokenizer, name)

    # Made-up parts, with white space at either end.
    parts = ["Head", " word", " tail\n", " \n", " é\u2009", " 漢字", " ", "  ", " it's", "\n\n", " <|endoftext|>x", *(f" w{k}" for k in range(200))]
    ids = [np.frombuffer(x, np.uint32).tolist() for x in _joined_encoder(Counted())(parts)]
    assert ids == [x.ids for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
    assert len(given) < 15


def test_elias_fano_selects_every_number():
    rng = np.random.default_rng(3)
    for n, most in ((1, 0), (5, 3), (700, 10**7), (5000, 300)):
        numbers = np.sort(rng.integers(0, most + 1, n))
        coded = EliasFano.encode(numbers)
        assert (coded.decode() == numbers).all()
        assert [coded.select(i) for i in range(0, n, 7)] == list(numbers[::7])
        assert len(coded.low) + len(coded.high) < n * (np.log2(most / n + 1) + 3) / 8 + 16
    with pytest.raises(IndexError):
        coded.select(n)
