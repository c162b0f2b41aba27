"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Byte-level BPE never merges across the start of a word: a space followed by a
visible character always begins a new piece. Texts are therefore cut at those
spaces, each distinct word is encoded once per worker process, and a text's ids
are the concatenation of its words' ids.
"""

from __future__ import annotations

import os
import re

import numpy as np

#: A space before a visible character; a cut here never changes the ids.
WORD_START = re.compile(r" (?=[!-~\w])")
#: A space before anything else.
_OTHER_SPACE = re.compile(r" (?![!-~\w])")
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: Words kept per worker process, about 150 bytes each; further words are encoded whenever they occur.
CACHED_WORDS = 1_000_000
#: Longer words are rare, and are not kept.
CACHED_LENGTH = 40

_encoders: dict = {}


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's contents, read where the job starts and sent to the executors."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does without adding special tokens."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Which ids start with a space, as the first id of a word does and no other.
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for t, i in vocabulary.items() if t.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}

    def _direct(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _word_ids(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word with the space before it; many words are encoded as one text."""
        single = [w for w in words if " " not in w]
        out = dict(zip(rest := [w for w in words if " " in w], self._direct([f" {w}" for w in rest]), strict=True))
        groups = [single[at:at + 1000] for at in range(0, len(single), 1000)]
        for group, ids in zip(groups, self._direct([f" {' '.join(g)}" for g in groups]), strict=True):
            starts = (4 * np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")])).tolist()
            if len(starts) == len(group):
                out.update((w, ids[a:b]) for w, a, b in zip(group, starts, [*starts[1:], len(ids)], strict=True))
            else:
                out.update(zip(group, self._direct([f" {w}" for w in group]), strict=True))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [WORD_START.split(t) if _OTHER_SPACE.search(t) else t.split(" ") for t in texts]
        firsts = self._direct([w[0] for w in words])
        new = set()
        for w in words:
            del w[0]
            new.update(w)
        ids = self._word_ids(list(new.difference(self.known)))
        if len(self.known) + len(ids) <= CACHED_WORDS:
            self.known.update((w, x) for w, x in ids.items() if len(w) <= CACHED_LENGTH)
            rest = {w: x for w, x in ids.items() if len(w) > CACHED_LENGTH}
        else:
            rest = ids
        if not rest:
            look = self.known.__getitem__
            return [first + b"".join(map(look, w)) for first, w in zip(firsts, words, strict=True)]
        known = self.known
        return [first + b"".join([known[x] if x in known else rest[x] for x in w])
                for first, w in zip(firsts, words, strict=True)]


def encoder(spec: str) -> WordEncoder:
    """The worker process's encoder for this tokenizer; its words stay known from task to task."""
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = WordEncoder(spec)
    return _encoders[spec]
