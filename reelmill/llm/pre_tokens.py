"""Read ``tokenizers`` files and split text into pre-tokens, the units BPE merges apply within."""

import json
import os
import re
from pathlib import Path

import pyarrow as pa
import regex
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Prefix for special tokens. Unambiguous because regular pre-tokens never contain a literal space.
SPECIAL = " "

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SYMBOLS = {
    byte: 0x100 + i for i, byte in enumerate(sorted({*range(256)} - _VISIBLE_BYTES))
}
# Normalizer config of tokenizers that lowercase text and collapse whitespace.
_FOLDING_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_FIRST_COMBINING_MARK = chr(0x300)


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file as a string, defaulting to the one in ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_byte_level_bpe(config: dict) -> bool:
    return "merges" in config["model"] and "ByteLevel" in json.dumps(
        config["pre_tokenizer"]
    )


def drops_white_space(config: dict) -> bool:
    """Return whether the tokenizer discards whitespace, so words can be encoded independently."""
    has_folding_normalizers = (config["normalizer"] or {}).get(
        "normalizers"
    ) == _FOLDING_NORMALIZERS
    return (
        has_folding_normalizers
        and is_byte_level_bpe(config)
        and bool(config["model"].get("end_of_word_suffix"))
    )


class PreTokenizer:
    """Normalises and splits texts as a byte-level BPE tokenizer does before it merges."""

    def __init__(self, config: dict):
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        empty_vocab_config = {
            "model": config["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._word_pattern = None
        if drops_white_space(config):
            split_config = config["pre_tokenizer"]["pretokenizers"][0]
            self._word_pattern = regex.compile(split_config["pattern"]["Regex"])

    def split_each(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into byte-level pre-tokens, prefixing special tokens with ``SPECIAL``."""
        pre_tokens, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for i, segment in enumerate(self._special.split(text)):
                pre_tokens += [SPECIAL + segment] if i % 2 else self._split(segment)
            offsets.append(len(pre_tokens))
        return pa.ListArray.from_arrays(offsets, pa.array(pre_tokens, pa.string()))

    def _split(self, text: str) -> list[str]:
        # Fast path: below the combining marks, NFC is a no-op and all Unicode versions agree.
        if self._word_pattern and (text.isascii() or max(text) < _FIRST_COMBINING_MARK):
            text = text.lower()
            matches = [text] if text.isalpha() else self._word_pattern.findall(text)
            if text.isascii() and text.isprintable():
                return matches
            return [
                pre_token.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                for pre_token in matches
            ]
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]
