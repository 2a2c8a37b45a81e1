"""Token ids of whole texts, encoding each distinct word once.

Byte-level tokenizers cut a text into runs of letters, digits or other marks,
each with the space before it, and encode every run on its own.  Runs repeat,
so their ids are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_GROUP = 1 << 22  # characters cut at once
_JOINED = 200  # words encoded in one call
_WHITE, _UNKNOWN = 0, 255  # kinds of characters; letters, digits and marks lie between


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_names() -> np.ndarray:
    """The character by which byte-level vocabularies write each byte."""
    names = np.arange(256, dtype=np.uint16)
    hidden = (names < 33) | (names > 126) & (names < 161) | (names == 173)
    names[hidden] = 256 + np.arange(hidden.sum())
    return names


class WordEncoder:
    """Encodes texts with a byte-level tokenizer file of the ``tokenizers`` library.

    ``encode`` gives exactly the ids that the library gives for each whole
    text without added special tokens.  About ``kept`` words are remembered:
    once half as many are new, those not used since the last time are forgotten.
    """

    def __init__(self, tokenizer_file: str, kept: int = 400_000):
        # A task has one core: more threads would only hold memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kept = kept
        vocabulary, self.names = self.tokenizer.get_vocab(with_added_tokens=False), _byte_names()
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        #: Bytes of text that each id stands for.
        self.lengths = np.zeros(max([*vocabulary.values(), *added]) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for i, content in added.items():
            self.lengths[i] = len(content.encode())
        self.added = list(added.values())
        cutter = self.tokenizer.pre_tokenizer
        #: False for tokenizers that cut texts in another way; they get whole texts.
        self.cuts = (isinstance(cutter, pre_tokenizers.ByteLevel) and cutter.use_regex and not cutter.add_prefix_space
                     and not (self.tokenizer.normalizer or self.tokenizer.truncation or self.tokenizer.padding)
                     and all(chr(c) in vocabulary for c in self.names))
        self.words = Tokenizer(self.tokenizer.model)  # takes words that are cut and written in byte names
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        return list(self.stream(texts))

    def stream(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """As ``encode``, reading texts as they are needed, a few million characters at once."""
        group, size = [], 0
        for text in texts:
            if group and size + len(text) > _GROUP:
                yield from self._encode(group)
                group, size = [], 0
            group.append(text)
            size += len(text)
        if group:
            yield from self._encode(group)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = {i for i, t in enumerate(texts) if not self.cuts or any(a in t for a in self.added)}
        cut = ["" if i in whole else t for i, t in enumerate(texts)]
        joined, ends = "".join(cut), np.cumsum([len(t) for t in cut])
        starts = self._starts(joined, ends)
        raw = joined.encode()
        # Arrow counts in bytes: bytes from -64 up begin a character.
        places = starts if len(raw) == len(joined) else np.flatnonzero(np.frombuffer(raw, np.int8) >= -64)[starts]
        offsets = np.append(places, len(raw)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw)).dictionary_encode()
        found = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = pieces.indices.to_numpy()
        counts = sizes[codes]  # ids of each piece
        after = np.concatenate([[0], np.cumsum(counts)])
        shifts = (np.cumsum(sizes) - sizes)[codes] - after[:-1]
        ids = np.frombuffer(b"".join(found), np.uint32)[np.repeat(shifts, counts) + np.arange(after[-1])]
        out = np.split(ids, after[np.searchsorted(starts, ends[:-1])])
        for i in whole:
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return out

    def _starts(self, joined: str, ends: np.ndarray) -> np.ndarray:
        """Where pieces start that can be encoded on their own."""
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[points]
        if (kinds == _UNKNOWN).any():
            for point in np.unique(points[kinds == _UNKNOWN]).tolist():
                self.kinds[point] = self._kind(chr(point))
            kinds = self.kinds[points]
        white, start = kinds == _WHITE, np.ones(len(points), bool)
        # An apostrophe may belong to the letters after it.
        start[1:] = (kinds[1:] != kinds[:-1]) & ~white[:-1] & (white[1:] | (points[:-1] != ord("'")))
        # A single line break stands alone; of more white space, the last character depends on what follows.
        start[2:] |= ~white[:-2] & white[1:-1] & (points[1:-1] != ord(" ")) & ~white[2:]
        start[ends[ends < len(points)]] = True
        return np.flatnonzero(start)

    def _kind(self, character: str) -> int:
        """What the tokenizer takes a character for: it stays with its own kind."""
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return next((kind for kind, other in enumerate("a0-", _WHITE + 1) if len(cut(other + character)) == 1), _WHITE)

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > self.kept // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        new = [p for p in pieces if p not in known]
        known.update((p, older[p]) for p in new if p in older)
        self._learn([p for p in new if p not in older])
        return [known[p] for p in pieces]

    def _learn(self, pieces: list[str]) -> None:
        words, others = [], []
        for p in pieces:
            (words if p.isalnum() or p[0] == " " and p[1:].isalnum() else others).append(p)
        for p, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[p] = np.array(found.ids, np.uint32).tobytes()
        names = self.names.copy()
        names[ord("\n")] = ord(" ")
        runs = [words[i:i + _JOINED] for i in range(0, len(words), _JOINED)]
        raw = [np.frombuffer("\n".join(run).encode(), np.uint8) for run in runs]
        texts = [names[r].tobytes().decode("utf-16-le") for r in raw]
        for run, r, found in zip(runs, raw, self.words.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            # A word's ids end where their bytes add up to its own.
            breaks = np.append(np.flatnonzero(r == ord("\n")), len(r))
            ends = (np.searchsorted(np.cumsum(self.lengths[ids]), breaks - np.arange(len(breaks))) + 1) * 4
            packed, ends = ids.tobytes(), ends.tolist()
            self.known.update(zip(run, [packed[a:b] for a, b in zip([0, *ends], ends)]))
