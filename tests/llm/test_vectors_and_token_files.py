"""Whitening, vector codes and token files against plain versions of what they compute."""

import hashlib
import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetline.llm import packed_words, packing, token_files, token_ids, vector_codes, whitening

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "vec_id long, embedding array<float>, label int, n int, component string, x long, code string"


def usable(vector):
    return bool(vector) and None not in vector and bool(np.isfinite(vector).all())


def made_up_vectors(n=400, width=16):
    """Made up for the test: correlated vectors with copies, and some that can't be used."""
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) / 9).round(3).tolist()
    rows[50:90] = [rows[7]] * 40
    rows[3], rows[20], rows[21], rows[22] = None, [], [None] + rows[0][1:], [float("nan")] + rows[0][1:]
    rows[23], rows[24] = [float("inf")] + rows[0][1:], [1.0, 2.0]
    return [(i * 2, row, None if i % 7 == 0 else i % 3, 5, "c", 1, "d") for i, row in enumerate(rows)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(), SCHEMA)


@pytest.fixture(scope="module")
def kept():
    return [r for r in made_up_vectors() if usable(r[1]) and len(r[1]) == 16]


def test_whitening_matches_eigenvectors_of_the_covariance(vectors, kept):
    x = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = (n * distinct - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = (n * x - sums) / n @ directions / np.sqrt(values)
    found = whitening.whiten(vectors, components=5).toPandas()
    assert len(found) == 5 * len(kept) and set(found.n) == {n}
    assert dict(zip(found.vec_id, found.deviation)) == dict(zip([r[0] for r in kept], ((n * x - sums) ** 2).sum(1)))
    table = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in kept]].to_numpy()
    signs = np.sign((table * expected[:, :5]).sum(0))
    assert np.abs(table * signs - expected[:, :5]).max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), values[:5] / values.sum(), rtol=1e-9)
    assert found.identity_error.max() < 1e-9


def test_whitening_leaves_out_directions_without_spread(spark):
    rng = np.random.default_rng(1)
    plane = rng.normal(size=(200, 2)).round(2)
    flat = np.hstack([plane, plane[:, :1], np.full((200, 2), 3)]).tolist()
    found = whitening.whiten(spark.createDataFrame(list(enumerate(flat)), "vec_id long, embedding array<double>"))
    assert {r.component for r in found.collect()} == {1, 2}
    assert found.first().identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_whitening_keeps_its_digits_in_badly_conditioned_vectors(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(300, 4)) * [5_000, 1, 1, 0.1]).tolist()
    found = whitening.whiten(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    assert found.count() == 1_200 and found.first().identity_error < 1e-9


def plain_codes(kept, parts=8, entries=16, rounds=6):
    """K-means that compares every part with every entry."""
    x = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 4096).astype(int).reshape(len(kept), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()

    def distances():
        return np.stack([((x[:, p, None] - books[p]) ** 2).sum(-1) for p in range(parts)], 1)

    for _ in range(rounds):
        nearest = distances().argmin(-1)
        for p, e in itertools.product(range(parts), range(books.shape[1])):
            own = nearest[:, p] == e
            if own.any():
                books[p, e] = x[own, p].sum(0) // own.sum()
    found = distances()
    errors, by_label = found.min(-1).sum(1), Counter()
    for row, error in zip(kept, errors):
        by_label[row[2]] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {(r[0], "".join(f"{c:02x}" for c in codes), int(error), by_label[r[2]], digest)
            for r, codes, error in zip(kept, found.argmin(-1), errors)}


@pytest.mark.parametrize("chunk", [1_000_000, 700])
def test_codes_match_plain_k_means(vectors, kept, chunk, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_NUMBERS", chunk)
    assert set(map(tuple, vector_codes.code_digest(vectors).collect())) == plain_codes(kept)


def test_codes_of_few_vectors_and_none(spark, kept):
    few = spark.createDataFrame(kept[:3], SCHEMA)
    assert set(map(tuple, vector_codes.code_digest(few).collect())) == plain_codes(kept[:3])
    assert vector_codes.code_digest(few.limit(0)).count() == 0


@pytest.mark.parametrize("axes,bits", [(1, 4), (2, 3), (3, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    place = vector_codes.hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 3, 50_000, 2**33, 2**63])
def test_packed_words_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
    if n > 1030:
        ids[100:900], ids[7], ids[1023], ids[-1] = 0, 2**64 - 1, 2**60, 2**60 - 1
    packed = packed_words.encode(ids)
    assert (packed_words.decode(packed) == ids).all()
    for lo, hi in [(0, n), (5, 9), (1000, 1030), (n - 1, n + 5), (3, 2)]:
        assert (packed_words.decode_range(packed, lo, hi) == ids[max(lo, 0) : max(hi, 0)]).all()


# Made up for the test: signs, digits and scripts that meet without white space, and text that looks like special tokens.
TEXTS = [
    None, "", " \n", "It's the DOG'S; they'll've 3rd-rate x2y3 ... 'tis ''s \"'re\"", "<|endoftext|>a<|ENDOFTEXT|> b|c<d>",
    "Éléphant éléphant ÅNGSTRÖM Straße STRASSE İstanbul ŒUVRE Åb ªº", "日本語のテキスト、です。abc日本 12３４", "a b c\x1cd̸ ≮ 5́",
    "word " * 3000, "x" * 5000, "naïve café—déjà vu… “quoted” 100% #tag @you", "'", "''", "a'", "'s", "\U0001f600\U0001f600 ok\U0001f44d",
]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def encoded(texts):
    raw = [(t or "").encode() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    ids, at = token_ids.ChunkIds(VOCABULARY).encode(np.frombuffer(b"".join(raw), np.uint8), starts)
    return [ids[lo:hi].tolist() for lo, hi in zip(at, at[1:])]


def test_chunked_encoding_matches_the_tokenizer():
    assert encoded(TEXTS) == plain_ids(TEXTS)
    assert encoded(["", None]) == [[], []]


def test_token_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 500)
    rows = [(1000 - i, text, "clash") for i, text in enumerate(TEXTS * 3)] + [(None, "no id", None)]
    folder = os.path.join(scratch, "files")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, words string"), folder, VOCABULARY, 1)
    rows.sort(key=lambda r: (r[0] is None, r[0]))
    expected, start = [], 0
    for row, ids in zip(rows, plain_ids([r[1] for r in rows])):
        expected.append((row[0], start, len(ids) + 1, [*ids, 1]))
        start += len(ids) + 1
    read = sorted(map(tuple, token_files.read_token_files(spark, folder).collect()), key=lambda r: r[1])
    assert read == expected
    digest = {r.start: r.ids_crc32 for r in token_files.token_digest(spark, folder).collect()}
    assert digest == {at: zlib.crc32(np.array(ids, "<u4").tobytes()) for _, at, _, ids in expected}


def test_token_files_of_an_empty_table(spark, scratch):
    folder = os.path.join(scratch, "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, VOCABULARY, 1)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_packing_uses_the_same_ids(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = {(r.id, r.piece): r.ids_crc32 for r in packing.tokenised_pieces(docs, VOCABULARY).collect()}
    expected = {}
    for i, ids in enumerate(plain_ids(TEXTS)):
        for piece, at in enumerate(range(0, len(ids) + 1, 2048)):
            expected[i, piece] = zlib.crc32(np.array([*ids, 0][at : at + 2048], "<u4").tobytes())
    assert pieces == expected
