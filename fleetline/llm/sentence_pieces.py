"""Encode texts into SentencePiece ids with seeded merge-dropout, and decode them.

Encoding joins neighbouring symbols into ever longer pieces, the best-ranked
candidate first.  With dropout, each candidate is skipped if a hash of the seed,
the document, the word's place in it and the places it joins falls below the rate,
so that every occurrence of a word is cut in its own way and yet every run gives
the same ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm import marks
from fleetline.llm.text import document_id

#: Text that is encoded at once.  Dropout holds some hundred times as much while it draws.
PIECE_BYTES = 1_000_000
NONE = np.int64(2**31 - 1)
SPACE = 0x2581
_loaded: dict[str, Vocabulary] = {}


class Vocabulary:
    """The pieces of a model file, ready for looking up many pairs at once."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.bytes = np.array([i for i in ids if model.is_byte(i)], np.int64)
        plain = {self.text[i]: i for i in ids
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        order = sorted(plain.values(), key=lambda i: -model.get_score(i))
        self.rank = np.full(len(self.text), NONE)
        self.rank[order] = np.arange(len(order))
        self.ranked = np.array(order, np.int64)
        self.char = np.full(0x110000, -1, np.int64)
        for text, i in plain.items():
            if len(text) == 1:
                self.char[ord(text)] = i
        pairs = {(plain[t[:k]] << 20 | plain[t[k:]]): i for t, i in plain.items()
                 for k in range(1, len(t)) if t[:k] in plain and t[k:] in plain}
        # Open addressing, filled to a quarter at most.
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.joined = np.zeros(1 << self.bits, np.int64)
        for key, i in pairs.items():
            slot = int(self._slot(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.joined[slot] = key, i
        spelt = [bytes([self.bytes.tolist().index(i)]) if model.is_byte(i)
                 else self.text[i].replace("▁", " ").encode() if self.rank[i] < NONE else b"" for i in ids]
        self.sizes = np.array([len(x) for x in spelt])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.spelling = np.frombuffer(b"".join(spelt), np.uint8)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key.astype(np.uint64) * np.uint64(marks.BASE) >> np.uint64(64 - self.bits)).astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two pieces make together, or -1."""
        found = np.full(len(left), -1)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        key = left[todo] << 20 | right[todo]
        slot = self._slot(key)
        while len(todo):
            there = self.keys[slot]
            hit = there == key
            found[todo[hit]] = self.joined[slot[hit]]
            on = ~hit & (there >= 0)
            todo, key, slot = todo[on], key[on], (slot[on] + 1) % len(self.keys)
        return found


def vocabulary(path: str) -> Vocabulary:
    if path not in _loaded:
        _loaded[path] = Vocabulary(path)
    return _loaded[path]


def _skipped(keys: np.ndarray, joins: np.ndarray, rate: float) -> np.ndarray:
    """Whether words with these keys skip these candidates."""
    return marks.mix(keys ^ joins) < np.uint64(min(rate, 1 - 2**-50) * 2.0**64)


def first_joins(points: np.ndarray, sizes: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of many words: its symbol, what it makes with the next one (or -1), and a hash of that join."""
    ends = np.cumsum(sizes)
    symbol = known.char[points]
    symbol = np.where(symbol < 0, -points.astype(np.int64) - 1, symbol)
    inner = np.ones(len(points), bool)
    inner[ends[sizes > 0] - 1] = False
    a = np.flatnonzero(inner)
    joined = np.full(len(points), -1)
    joined[a] = known.join(symbol[a], symbol[a + 1])
    places = np.arange(sizes.max(initial=0))
    hashes = marks.mix((places << 32 | places + 1).astype(np.uint64))
    return symbol, joined, hashes[np.arange(len(points)) - np.repeat(ends - sizes, sizes)] ^ joined.astype(np.uint64)


def segment(opening: tuple[np.ndarray, np.ndarray, np.ndarray], sizes: np.ndarray, keys: np.ndarray, rate: float,
            known: Vocabulary, seen: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of many words (their ``first_joins``, word sizes, a key per word), and how many each word has.

    All words go through their agendas side by side: in each round every word
    makes the best join it has left.  A symbol stays at the place where it starts and knows
    its neighbours' places, so that a round only touches what it joins.
    ``seen`` collects all candidates: words, and hashes of what they join.
    """
    ends = np.cumsum(sizes)
    first = ends - sizes
    symbol = opening[0].copy()
    here = np.ones(len(symbol), bool)
    after = np.arange(1, len(symbol) + 1)
    before = after - 2
    # Rank and place of each join, at the place where it starts; only for the words still going.
    agenda = np.full(len(symbol), NONE << 32)

    def enter(a: np.ndarray, w: np.ndarray, moved: np.ndarray | int, joined: np.ndarray, joins: np.ndarray) -> None:
        """Put the joins at ``a`` that their words don't skip into the agenda."""
        if seen is not None:
            seen.append((w, joins))
        slot = a + moved
        if rate:
            taken = np.flatnonzero(~_skipped(keys[w], joins, rate))
            a, slot, joined = a[taken], slot[taken], joined[taken]
        agenda[slot] = known.rank[joined] << 32 | a

    def renew(a: np.ndarray, b: np.ndarray, w: np.ndarray, moved: np.ndarray) -> None:
        """Enter what the neighbours at ``a`` and ``b`` make now."""
        joined = known.join(symbol[a], symbol[b])
        some = np.flatnonzero(joined >= 0)
        a, b, w, moved, joined = a[some], b[some], w[some], moved[some], joined[some]
        start = first[w]
        enter(a, w, moved, joined, marks.mix((a - start << 32 | b - start).astype(np.uint64)) ^ joined.astype(np.uint64))

    some = np.flatnonzero(opening[1] >= 0)
    enter(some, np.repeat(np.arange(len(sizes)), sizes)[some], 0, opening[1][some], opening[2][some])
    word = np.flatnonzero(sizes)
    begin = first[word]
    while len(word):
        best = np.minimum.reduceat(agenda, begin)
        going = best < NONE << 32
        if 4 * np.count_nonzero(going) < 3 * len(going):
            agenda = agenda[np.repeat(going, sizes[word])]
            word, best = word[going], best[going]
            begin = np.cumsum(sizes[word]) - sizes[word]
            going = slice(None)
        w, moved, best = word[going], (begin - first[word])[going], best[going]
        if not len(w):
            break
        at = best & 0xFFFFFFFF
        gone = after[at]
        symbol[at] = known.ranked[best >> 32]
        here[gone] = False
        right = after[at] = after[gone]
        left = before[at]
        agenda[gone + moved] = agenda[at + moved] = NONE << 32
        more = np.flatnonzero(right < ends[w])
        before[right[more]] = at[more]
        renew(at[more], right[more], w[more], moved[more])
        more = np.flatnonzero(left >= first[w])
        agenda[left[more] + moved[more]] = NONE << 32
        renew(left[more], at[more], w[more], moved[more])
    counts = np.zeros(len(sizes), np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        counts[full] = np.add.reduceat(here, first[full], dtype=np.int64)
    return symbol[here], counts


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of slices that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after the other."""
    return values[_slices(starts, sizes)]


def _spellings(words: pa.StringArray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points and sizes of words, each given as twice its place in ``words``, plus 1 if it gets a blank in front.

    Blanks are spelt "▁", and a "▁" of the text itself as a character that no piece holds.
    """
    size = pc.sum(pc.binary_length(words)).as_py() or 0
    points = np.frombuffer(str((words.buffers()[2] or b"")[:size], "utf-8").encode("utf-32-le"), "<u4").copy()
    points[points == SPACE] = 0x10FFFF
    points[points == 32] = SPACE
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    starts, blank = (np.cumsum(sizes) - sizes)[kinds >> 1], kinds & 1
    sizes = sizes[kinds >> 1] + blank
    at = _slices(starts - blank, sizes)
    spelt = points[at]
    spelt[(np.cumsum(sizes) - sizes)[blank == 1]] = SPACE
    return spelt, sizes


def _bytewise(symbols: np.ndarray, counts: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Characters outside the vocabulary as one piece per byte."""
    odd = np.flatnonzero(symbols < 0)
    if not len(odd):
        return symbols, counts
    spelt = [known.bytes[list(chr(-int(s) - 1).encode())] for s in symbols[odd]]
    n = np.ones(len(symbols), np.int64)
    n[odd] = [len(x) for x in spelt]
    out = np.repeat(symbols, n)
    out[out < 0] = np.concatenate(spelt)
    word = np.repeat(np.arange(len(counts)), counts)
    return out, np.bincount(word, n, minlength=len(counts)).astype(np.int64)


def encode_texts(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, rate: float, seed: int,
                 known: Vocabulary) -> Iterator[np.ndarray]:
    """Piece ids of each text.  Pieces never hold a blank after another character, so words are cut apart there."""
    blank = data == 32
    new = blank.copy()
    new[1:] &= ~blank[:-1]
    new[starts[:-1][starts[:-1] < len(data)]] = True
    begin = np.flatnonzero(new)
    first = np.searchsorted(begin, starts)
    opening = np.zeros(len(begin), np.uint64)  # the first word of a text gets a blank in front
    opening[first[:-1][first[:-1] < first[1:]]] = 1
    offsets = np.append(begin, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = words.dictionary_encode()
    kinds, which = np.unique(coded.indices.to_numpy().astype(np.int64) * 2 + opening.astype(np.int64), return_inverse=True)
    points, sizes = _spellings(coded.dictionary, kinds)
    opening_joins = first_joins(points, sizes, known)
    seen = [] if rate else None
    symbols, counts = segment(opening_joins, sizes, np.zeros(len(kinds), np.uint64), 0, known, seen)
    if seen:
        doc = np.repeat(np.arange(len(ids)), np.diff(first))
        place = (np.arange(len(begin)) - first[doc]).astype(np.uint64)
        own = marks.mix(ids[:, 0].astype(np.uint64) + np.uint64(seed) * np.uint64(marks.BASE))
        keys = marks.mix(own[doc] + place)
        # Occurrences that skip no candidate share the plain cut of their word; all others are cut one by one.
        word, joins = (np.concatenate(x) for x in zip(*seen))
        joins, n = joins[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(kinds))
        tries = n[which]
        skips = _skipped(np.repeat(keys, tries), _spread(joins, (np.cumsum(n) - n)[which], tries), rate)
        varied = np.unique(np.repeat(np.arange(len(which)), tries)[skips])
        kind = which[varied]
        at = _slices((np.cumsum(sizes) - sizes)[kind], sizes[kind])
        more, more_counts = segment(tuple(x[at] for x in opening_joins), sizes[kind], keys[varied], rate, known)
        which[varied] = len(counts) + np.arange(len(varied))
        symbols, counts = np.concatenate([symbols, more]), np.concatenate([counts, more_counts])
    symbols[symbols == -0x10FFFF - 1] = -SPACE - 1  # a "▁" of the text itself is spelt in bytes
    symbols, counts = _bytewise(symbols, counts, known)
    sizes = counts[which]
    out = _spread(symbols, (np.cumsum(counts) - counts)[which], sizes).astype(np.int32)
    total = np.concatenate([[0], np.cumsum(sizes)])
    for lo, hi in zip(total[first[:-1]], total[first[1:]]):
        yield out[lo:hi]


def _encode(path: str, rate: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for keys, data, starts in marks.pieces(batches, PIECE_BYTES):
            ids = list(encode_texts(data, starts, keys, rate, seed, known))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))], ["id", "ids"])
    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = part.column("ids")
                flat, offsets = ids.flatten().to_numpy(), ids.offsets.to_numpy()
                raw = _spread(known.spelling, known.starts[flat], known.sizes[flat])
                ends = np.concatenate([[0], np.cumsum(known.sizes[flat])])[offsets - offsets[0]]
                texts = [raw[lo:hi].tobytes()[1:].decode(errors="replace") for lo, hi in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, pa.array(texts, pa.string())], ["id", "ids", "text"])
    return run


def encode_documents(docs: DataFrame, model: str, rate: float = 0.1, seed: int = 0, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """id and ``ids`` of every row.  A null or empty text has no ids.  ``rate`` 0 gives the model's own ids."""
    none = F.lit(0).cast("long")
    return docs.select(document_id(id_column).alias("id"), none.alias("version"), none.alias("home"),
                       F.coalesce(text_column, F.lit("")).alias("text")).mapInArrow(
        _encode(model, rate, seed), "id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """id, ids and the text that the ids spell."""
    return encoded.select("id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        _decode(model), "id long, ids array<int>, text string")
