"""Token ids of many texts at once, for tokenizers that drop white space and never join letters with anything else.

Texts are cut into chunks where white space stands or where letters, digits and
other signs meet.  Every distinct chunk is tokenised once and its ids looked up
afterwards, so the cost follows the vocabulary of a text and not its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetline.llm import marks

#: Chunks whose ids a worker remembers before it starts over.
REMEMBERED = 1_500_000
#: Letters that case folding and normalising leave one character each.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
_SPACE, _LETTER, _DIGIT, _SIGN, _STICKY = range(5)


class ChunkIds:
    """Ids of every chunk met so far, for one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        kinds = np.full(256, _STICKY, np.uint8)
        for c in range(128):
            kinds[c] = _LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _SIGN
        kinds[marks.SPACES] = _SPACE
        # Apostrophes join what stands around them ("it's"); so do the signs of special tokens.
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        kinds[[ord(c) for c in "'" + special if ord(c) < 128 and not c.isalnum()]] = _STICKY
        self.kinds = kinds
        cuts = np.ones((5, 5), bool)
        cuts[_STICKY, 1:] = cuts[1:, _STICKY] = cuts[range(5), range(5)] = False
        cuts[_SPACE] = True
        self.cuts = cuts.ravel()
        self.letters = self._letters()
        self.forget()

    def forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.flat, self.used = np.zeros(1 << 20, np.uint32), 0
        self.start, self.length = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int32)

    def _letters(self) -> dict[int, str] | None:
        """What the model sees for each letter, or None if a word of letters isn't one unit of the model."""
        def units(text: str) -> list[str]:
            text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            splitter = self.tokenizer.pre_tokenizer
            return [unit for unit, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        seen = {c: units(c) for c in LETTERS}
        whole = units(LETTERS) == ["".join(u[0] for u in seen.values() if u)]
        upper = [c for c in LETTERS if c.upper() in LETTERS or len(c.upper()) > 1 or units(c.upper()) != seen[c]]
        return {ord(c): u[0] for c, u in seen.items() if c not in upper or c == "ß"} if whole else None

    def _tokenise(self, chunks: list[bytes]) -> list[list[int]]:
        """Ids of new chunks.  Plain words go straight to the model, the rest through the whole tokenizer."""
        out: list[list[int] | None] = [None] * len(chunks)
        rest = []
        model, plain = self.tokenizer.model, self.letters
        letters = frozenset(map(chr, plain or ()))
        for i, chunk in enumerate(chunks):
            word = chunk.decode().lower()
            if letters.issuperset(word):
                out[i] = [t.id for t in model.tokenize(word.translate(plain))]
            else:
                rest.append(i)
        for at in range(0, len(rest), 10_000):
            part = rest[at : at + 10_000]
            found = self.tokenizer.encode_batch_fast([chunks[i].decode() for i in part], add_special_tokens=False)
            for i, encoding in zip(part, found):
                out[i] = encoding.ids
        return out

    def places(self, chunks: list[bytes]) -> np.ndarray:
        """Where the ids of each chunk are kept."""
        index = self.index
        new = [c for c in chunks if c not in index]
        if new:
            found = self._tokenise(new)
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            n, total = len(index), int(lengths.sum())
            while n + len(new) > len(self.start):
                self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length))
            while self.used + total > len(self.flat):
                self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
            self.flat[self.used : self.used + total] = [i for ids in found for i in ids]
            self.start[n : n + len(new)] = self.used + np.cumsum(lengths) - lengths
            self.length[n : n + len(new)] = lengths
            self.used += total
            index.update(zip(new, range(n, n + len(new))))
        return np.fromiter(map(index.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start among them.

        ``data`` holds the texts' bytes, ``starts`` where each begins and the last ends.
        """
        if len(self.index) > REMEMBERED:
            self.forget()
        kinds = self.kinds[data]
        inside = kinds != _SPACE
        first = inside.copy()
        first[1:] &= self.cuts[kinds[:-1] * np.uint8(5) + kinds[1:]]
        opening = starts[:-1][starts[:-1] < starts[1:]]
        first[opening] = inside[opening]
        begin = np.flatnonzero(first)
        if not len(begin):
            return self.flat[:0], np.zeros(len(starts), np.int64)
        kept = data[inside]
        offsets = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int32)
        chunks = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
        coded = chunks.dictionary_encode()
        place = self.places(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        n = self.length[place][codes]
        total = np.concatenate([[0], np.cumsum(n, dtype=np.int64)])
        shift = self.start[place][codes] - total[:-1]
        ids = self.flat[np.repeat(shift, n) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begin, starts)]


_known: dict[str, ChunkIds] = {}


def chunk_ids(path: str) -> ChunkIds:
    """This worker's memory for a tokenizer file."""
    if path not in _known:
        _known[path] = ChunkIds(path)
    return _known[path]


def encoded_texts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys (id, version, home), ids and where each text's ids start, for some texts at a time."""
    for keys, data, starts in marks.pieces(batches):
        yield keys, *chunk_ids(path).encode(data, starts)
