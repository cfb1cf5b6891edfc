"""Fast whole-text encoding with a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import os
import re

import numpy as np

BYTE_BPE = "byte_bpe_50k.json"
#: Pieces whose ids a worker remembers, at about 130 bytes each.
KNOWN_WORDS = 1 << 20
# Unicode white space, and the letters up to U+024F.
_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
# Cuts a text only where the tokenizer's own splitter always cuts it too, so that pieces encode alone as
# they do in place: Latin words; runs of signs and digits; white space; anything else up to the next space.
_PIECES = re.compile(
    rf" ?[{_LETTER}]++(?![^\x00-ɏ])"
    rf"|[{_SPACE}]*+[^{_SPACE}{_LETTER}ɐ-\U0010ffff]++(?<!')(?![^\x00-ɏ])"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[\t-\r](?=[{_LETTER}])"
    rf"|[{_SPACE}]*[^{_SPACE}]+"
)


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_BPE)


class PieceEncoder:
    """Encodes texts as little-endian 32-bit ids, remembering the ids of pieces seen before.

    Natural text repeats most of its words, so a worker runs the BPE merges once per
    distinct piece. The memory is emptied when it holds ``most_pieces``.
    """

    def __init__(self, path: str, most_pieces: int = KNOWN_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_pieces = most_pieces
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self.ids
        if len(known) > self.most_pieces:
            known.clear()
        # A text that spells out a special token is encoded whole, as its pieces don't show the token.
        marked = {i: self.tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts) if any(m in t for m in self.marks)}
        cut = [() if i in marked else _PIECES.findall(text) for i, text in enumerate(texts)]
        new = list({piece for pieces in cut for piece in pieces if piece not in known})
        if new:
            encoded = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            raw = np.array(encoded.ids, "<u4").tobytes()
            ends = (np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(new) + 1)) * 4).tolist()
            known.update((piece, raw[ends[i] : ends[i + 1]]) for i, piece in enumerate(new))
        return [np.array(marked[i], "<u4").tobytes() if i in marked else b"".join([known[piece] for piece in pieces]) for i, pieces in enumerate(cut)]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str, most_pieces: int = KNOWN_WORDS) -> PieceEncoder:
    """One encoder per worker process and file, shared by its tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    _encoders[path].most_pieces = most_pieces
    return _encoders[path]


def batches_of(texts: list[str], most_chars: int = 1 << 20):
    """Slices of ``texts`` holding about ``most_chars`` characters each, so that memory stays bounded."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most_chars:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]
