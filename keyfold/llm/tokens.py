"""Token ids of many texts at once, from public tokenizer files."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = "▁"
#: What byte-level BPE vocabularies of this kind are split by before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space at an end of a text or beside another one.
LOOSE_SPACE = "^ |  | $|^$"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    size = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, size.sum()), size


class ByteTokens:
    """A byte-level BPE tokenizer file (JSON). Strings of special tokens in a text are plain text."""

    def __init__(self, content: bytes) -> None:
        import tiktoken

        model = json.loads(content)
        special = {token["content"] for token in model["added_tokens"]}
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
        ranks = {bytes(map(byte_of.get, text)): i for text, i in model["model"]["vocab"].items() if text not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(model["model"]["vocab"].values()) + 1)
        for text, i in ranks.items():
            self.bytes[i] = text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        return _flat(list(map(self.encoding.encode_ordinary, texts.to_pylist())))


class PieceTokens:
    """A SentencePiece model file whose pieces hold no space after another character."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.source = source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        text = [source.id_to_piece(i) for i in ids]
        self.bytes = [bytes([int(text[i][3:5], 16)]) if source.is_byte(i) else text[i].replace(SPACE, " ").encode() for i in ids]
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in text)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flat(self.source.encode(texts.to_pylist(), num_threads=1))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each.

        No piece reaches over the start of a word, so each distinct word is encoded once. Texts with
        several spaces in a row are encoded whole.
        """
        if not self.by_word:
            return self._encode(texts)
        loose = pc.match_substring_regex(texts, LOOSE_SPACE)
        words = pc.split_pattern(texts.filter(pc.invert(loose)), " ")
        known = words.flatten().dictionary_encode()
        table, length = self._encode(known.dictionary)
        at = known.indices.to_numpy()
        size = length[at]
        end = np.concatenate([[0], np.cumsum(size)])
        start = (np.cumsum(length) - length)[at] - end[:-1]
        found = table[np.repeat(start, size) + np.arange(end[-1])]
        whole, whole_size = self._encode(texts.filter(loose))

        loose = loose.to_numpy(zero_copy_only=False)
        total = np.zeros(len(texts), np.int64)
        total[~loose] = np.diff(end[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])])
        total[loose] = whole_size
        ids, from_whole = np.empty(total.sum(), np.int64), np.repeat(loose, total)
        ids[~from_whole], ids[from_whole] = found, whole
        return ids, total
