"""Byte-level BPE token ids of many texts.

A byte-level tokenizer with the usual split pattern never merges across the start of a
word, so a text's ids are its words' ids in a row.  Words repeat: each distinct one is
encoded by the tokenizers library once per worker, and texts are put together from those
ids with array lookups.
"""

from __future__ import annotations

import os

import numpy as np

from policylens.llm.text import Block, hash_spans

#: Distinct words remembered by a worker before it starts afresh.
REMEMBERED_WORDS = 400_000

_b = np.arange(256)
_LETTER = ((_b | 32) >= 0x61) & ((_b | 32) <= 0x7A) & (_b < 0x80)
_VISIBLE = (_b > 0x20) & (_b < 0x7F)
_MARK = _VISIBLE & ~_LETTER & ~((_b >= 0x30) & (_b <= 0x39))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteLevelEncoder:
    """Encodes blocks of texts exactly as ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[int, bytes] = {}
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and the number of ids of each text."""
        data, offsets, n = block.data, block.offsets, len(block.offsets) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(n, np.int64)
        raw = data.tobytes()
        if any(word in raw for word in self.special):  # these strings are tokens of their own, wherever they stand
            ids = self._ids([raw[a:b].decode() for a, b in zip(offsets, offsets[1:], strict=False)])
            return np.frombuffer(b"".join(ids), np.uint32), np.array([len(x) // 4 for x in ids], np.int64)
        cut = np.zeros(len(data) + 1, bool)
        # A space belongs to the word after it; marks never join the letters before them.
        cut[1:-2] = (data[1:-1] == 0x20) & (_VISIBLE[data[2:]] | _VISIBLE[data[:-2]])
        cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        found, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        keys = found.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            at = first[new]
            words = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            self.known.update(zip([keys[k] for k in new], self._ids(words), strict=True))
        ids = [self.known[key] for key in keys]
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        pool, begins = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(lengths) - lengths
        own = lengths[which]
        done = np.concatenate([[0], np.cumsum(own)])
        out = pool[np.repeat(begins[which] - done[:-1], own) + np.arange(done[-1])]
        return out, np.diff(done[np.searchsorted(starts, offsets)])


_encoders: dict[str, ByteLevelEncoder] = {}


def encoder(path: str) -> ByteLevelEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = ByteLevelEncoder(path)
    return _encoders[path]
