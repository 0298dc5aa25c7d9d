"""Encode texts piece by piece, remembering the ids of pieces already seen.

Byte-level tokenizers never merge across the border between a word and the
white space before it, so a text's ids are those of its pieces in order. Most
pieces of a corpus repeat, and looking one up is far cheaper than encoding it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from riverscore.llm.worker_memory import kept

_SPACE = r"\t-\r \x85\xa0  -     　"

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

#: Letters with the one space before them, up to punctuation or white space; else all up to
#: white space; else white space up to a word. None of these cuts runs through a pre-token.
_PIECES = re.compile(
    f" ?[{_LETTERS}]+(?![^{_SPACE}.,;:!?'\"()#$%&*-])|"
    f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
).findall

#: A word that is one pre-token wherever words are split at white space and marks.
_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch

#: Pieces of one generation in a worker's memory, which holds two. A full one replaces the
#: older, so frequent pieces stay known; results don't depend on it.
REMEMBERED = 500_000

#: A pre-token of its own, one token that no word of letters has, and how many words go together.
_BORDER, _TOGETHER = "|", 1000

#: Longer pieces are encoded each time, so that the memory's size stays bounded.
LONGEST = 200


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class RememberingEncoder:
    """Packs the ids of each text.

    ``encode_pieces`` takes distinct pieces and returns the packed ids of each.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_pieces = encode_pieces
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        found = {piece: self._older[piece] for piece in pieces if piece in self._older}
        new = [piece for piece in pieces if piece not in found]
        found.update(zip(new, self._encode_pieces(new)))
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [_PIECES(text) for text in texts]
        found = self._learn(set().union(*split).difference(self._known))
        if len(self._known) + len(found) > REMEMBERED:
            found |= {piece: self._known[piece] for piece in set().union(*split) if piece in self._known}
            self._older, self._known = self._known, {}
        self._known |= found
        packed = [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]
        for piece in found:
            if len(piece) > LONGEST:
                del self._known[piece]
        return packed


def _takes_words(tokenizer: Tokenizer) -> bool:
    """Whether the model gets a word just as its bytes spell it, with the space before it."""
    split = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(split, pre_tokenizers.ByteLevel)
        and split.use_regex
        and not split.add_prefix_space
        and all(token.special for token in tokenizer.get_added_tokens_decoder().values())
    )


def library_encoder(path: str) -> RememberingEncoder:
    """An encoder for a tokenizer file of the ``tokenizers`` library, without special tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    border = tokenizer.encode(_BORDER, add_special_tokens=False).ids

    def encode_all(texts: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    model, spelling = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    direct, space = _takes_words(tokenizer), spelling.pre_tokenize_str(" ")[0][0]

    def spelled(words: list[str]) -> list[str]:
        """The words with a character for each byte, as the model knows them."""
        text = _BORDER.join(words)
        return (text.replace(" ", space) if text.isascii() else spelling.pre_tokenize_str(text)[0][0]).split(_BORDER)

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        found = {}
        if direct:
            # The model alone takes less time than the whole way through the tokenizer.
            words = sorted(filter(_WORD, pieces), key=str.isascii)
            for start in range(0, len(words), _TOGETHER):
                some = words[start : start + _TOGETHER]
                ids = [pack([token.id for token in model.tokenize(word)]) for word in spelled(some)]
                found.update(zip(some, ids))
        # Other words of letters only are encoded many at a time, with a border between them.
        others = [piece for piece in pieces if piece not in found]
        words = [piece for piece in others if piece.removeprefix(" ").isalpha()]
        for start in range(0, len(words), _TOGETHER):
            some = words[start : start + _TOGETHER]
            ids = np.array(encode_all([_BORDER.join([*some, ""])])[0], dtype="<u4")
            ends = np.flatnonzero(ids == border[0]).tolist()
            packed = ids.tobytes()
            found.update((word, packed[4 * a : 4 * b]) for word, a, b in zip(some, [0, *(x + 1 for x in ends)], ends))
        others = [piece for piece in others if piece not in found]
        found.update((piece, pack(ids)) for piece, ids in zip(others, encode_all(others)))
        return [found[piece] for piece in pieces]

    return RememberingEncoder(encode_pieces)


def worker_encoder(path: str) -> RememberingEncoder:
    """The encoder for ``path``, kept by the worker process from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kept(("encoder", path), lambda: library_encoder(path))
