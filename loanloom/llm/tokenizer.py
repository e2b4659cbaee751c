"""Pre-tokenize whole Arrow batches, so the tokenizer library encodes each distinct pre-token only once.

A tokenizer never merges across pre-token boundaries. Text is split only where the library is guaranteed to split
it too, and the library encodes the parts, so the token IDs are identical to those of the whole text.
"""

import codecs
import json
import re
import unicodedata
from itertools import count, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanloom.llm.arrays import slice_batches

_OTHER, _LETTER, _NUMBER, _SPACE, _UNSURE = range(5)
# Pre-tokenization uses about 30 times as much memory as the input text.
_PRETOKENIZE_CHUNK_BYTES = 1 << 18
# SentencePiece represents a space as U+2581.
_SPACE_AFTER_WORD = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)
_PROBE_WORDS = ("the", "Of", "7", ".", "'s", "é", "東", "\n", " x")


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_codes = count(256)
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_codes)
        )
        for byte in range(256)
    )


_BYTE_ALPHABET = _build_byte_alphabet()


def _character_class(character: str) -> int:
    """Classify a character; ``_UNSURE`` if unassigned or changed since Unicode 3.2, as the library's version may differ."""
    category = unicodedata.category(character)
    if category == "Cn" or category[0] != unicodedata.ucd_3_2_0.category(character)[0]:
        return _UNSURE
    if category[0] == "Z" or character in "\t\n\v\f\r\x85":
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER}.get(category[0], _OTHER)


def _supports_pretokenization(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            token["content"].strip().isalpha() for token in config["added_tokens"]
        )
    )


def _load_without_length_limits(config_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        if not _supports_pretokenization(config):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._library = _load_without_length_limits(config_json)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._classes = np.array(
            [_character_class(chr(code)) for code in range(0x10000)], np.uint8
        )
        self._word = re.compile(
            f" ?[{''.join(map(chr, np.flatnonzero(self._classes == _LETTER)))}]+"
        )

    def _cuts(self, text: str) -> np.ndarray:
        """Return a mask of pre-token starts, with one entry per character and one for the end of the text."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        classes = self._classes.take(code_points, mode="clip")
        before, after = classes[:-1], classes[1:]
        joins_next = (code_points[:-1] == ord(" ")) | (
            (code_points[:-1] == ord("'")) & (after == _LETTER)
        )
        is_unambiguous = (before != _UNSURE) & (after != _UNSURE) | (after == _SPACE)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = (before != after) & is_unambiguous & ~joins_next
        is_boundary[:-2] |= (before == _SPACE) & (after != _SPACE)
        for special_token in self._special:
            for match in re.finditer(re.escape(special_token), text):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        return is_boundary

    def pretokens(self, texts: pa.Array) -> pa.ListArray:
        """Split texts, which must be non-null, into pre-tokens. A special token stays attached to adjacent text."""
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _PRETOKENIZE_CHUNK_BYTES
        )
        return pa.concat_arrays(
            [
                self._cut([]),
                *(self._cut(batch["text"].to_pylist()) for batch in batches),
            ]
        )

    def _cut(self, texts: list[str]) -> pa.ListArray:
        # Trailing whitespace is a single pre-token and must not be split as if the next text followed it.
        ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        is_boundary = np.delete(self._cuts("\n".join([*texts, ""])), ends - 1)
        text_offsets = np.append(0, ends - np.arange(1, len(ends) + 1))
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)

        utf8_bytes = "".join(texts).encode()
        is_lead_byte = np.append(
            np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80, True
        )
        offsets = np.flatnonzero(is_lead_byte)[starts].astype(np.int32)
        values = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_offsets).astype(np.int32), values
        )

    def count_pieces(self, pretoken: str) -> int:
        """Return the number of tokens the pre-token encodes to."""
        return len(
            self._pieces_of_word(pretoken)
            or self._library.encode(pretoken, add_special_tokens=False)
        )

    def ids(self, pretoken: str) -> list[int]:
        """Encode the pre-token as token IDs."""
        pieces = self._pieces_of_word(pretoken)
        return [piece.id for piece in pieces] or self._library.encode(
            pretoken, add_special_tokens=False
        ).ids

    def _pieces_of_word(self, pretoken: str) -> list:
        """Run a plain word, which needs no splitting, directly through the BPE model (3x faster); otherwise return []."""
        if not self._word.fullmatch(pretoken):
            return []
        return self._library.model.tokenize(
            codecs.charmap_decode(pretoken.encode(), "strict", _BYTE_ALPHABET)[0]
        )


class WordTokenizer:
    """A SentencePiece or ``tokenizers`` JSON tokenizer that encodes a word the same way alone and after a space."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            self._library = SentencePieceProcessor(model_file=path)
            vocab = map(self._library.id_to_piece, range(len(self._library)))
        else:
            self._library = _load_without_length_limits(
                Path(path).read_text(encoding="utf-8")
            )
            vocab = self._library.get_vocab()
        has_multiword_tokens = any(
            " " in piece.replace("▁", " ").lstrip(" ") for piece in vocab
        )
        pairs = product(_PROBE_WORDS, repeat=2)
        if has_multiword_tokens or any(
            self.ids(f"{left} {right}") != self.ids(left) + self.ids(right)
            for left, right in pairs
        ):
            raise ValueError(
                f"{path} is no plain byte-level tokenizer, and does not encode words on their own"
            )

    def pretokens(self, texts: pa.Array) -> pa.ListArray:
        """Split texts, which must be non-null, into words, dropping the single separating space after each word."""
        return pa.array(
            (_SPACE_AFTER_WORD.split(text.as_py()) for text in texts),
            pa.list_(pa.string()),
        )

    def count_pieces(self, pretoken: str) -> int:
        """Return the number of tokens the pre-token encodes to."""
        return len(self.ids(pretoken))

    def ids(self, pretoken: str) -> list[int]:
        """Encode the pre-token as token IDs."""
        if isinstance(self._library, Tokenizer):
            return self._library.encode(pretoken, add_special_tokens=False).ids
        return self._library.encode(pretoken)


AnyTokenizer = ByteLevelTokenizer | WordTokenizer


def load_tokenizer(path: str) -> AnyTokenizer:
    """Load a tokenizer from a ``.json`` or ``.model`` file. Only the driver reads the file."""
    is_byte_level = not path.endswith(".model") and _supports_pretokenization(
        json.loads(Path(path).read_bytes())
    )
    return ByteLevelTokenizer(path) if is_byte_level else WordTokenizer(path)
