"""Token ids of whole texts by a public tokenizer file."""

from __future__ import annotations

import json
import os
from array import array
from zlib import crc32

#: Pieces whose ids a worker remembers; beyond that it starts afresh.
KNOWN_PIECES = 600_000

_ENCODERS: dict[tuple[int, int], TokenEncoder] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file, read where the job is planned so that executors need no local copy.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()


def encoder(content: str) -> TokenEncoder:
    """The process's encoder for a tokenizer file; reused by later tasks of the same worker."""
    key = (len(content), crc32(content.encode()))
    if key not in _ENCODERS:
        _ENCODERS[key] = TokenEncoder(content)
    return _ENCODERS[key]


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "}
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Pieces(dict):
    """Ids of each piece between lone spaces or line breaks, worked out when first asked for.

    A piece that starts with a line break stands for itself, any other for a
    space and itself. KeyError: white space at an edge could merge with that
    of the next piece, so the text must be encoded whole.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _byte_letters()
        self.line_break = self._slow("\n")

    def _slow(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, text: str) -> bytes:
        """Ids of an optional space and letters, which the tokenizer never splits before merging."""
        spelled = text.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        starts_line = piece[:1] == "\n"
        inner = piece[1:] if starts_line else piece
        if not inner or inner[0].isspace() or inner[-1].isspace():
            raise KeyError(piece)
        # Letters up to U+024F are letters in every version of Unicode.
        word, mark = (inner[:-1], inner[-1]) if inner[-1] in ".,;:!?" else (inner, "")
        if word.isalpha() and max(word) < "\u0250":
            ids = self._word(word if starts_line else f" {word}") + (self._word(mark) if mark else b"")
            ids = self.line_break + ids if starts_line else ids
        else:
            ids = self._slow(piece if starts_line else f" {piece}")
        self[piece] = ids
        return ids


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does on the whole text.

    A byte-level tokenizer without normaliser never merges across a space or
    line break that stands alone between words, so such texts are cut there
    and each distinct piece is encoded once per worker. Texts with runs of
    white space, and other kinds of tokenizer, are encoded whole. Strings of
    special tokens within a text are ordinary text.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        config = json.loads(content)
        pre = config.get("pre_tokenizer") or {}
        by_piece = (not config.get("normalizer") and pre.get("type") == "ByteLevel"
                    and pre.get("use_regex", True) and not pre.get("add_prefix_space", True))
        self.known = _Pieces(self.tokenizer) if by_piece else None

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; a null text has none."""
        if not text:
            return b""
        if self.known is None:
            return self.whole(text)
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        # A leading line break makes the first piece like any other; its own id is cut off again.
        pieces = f"\n{text}".replace("\n", " \n").split(" ")[1:]
        try:
            return b"".join(map(self.known.__getitem__, pieces))[4:]
        except KeyError:
            return self.whole(text)
