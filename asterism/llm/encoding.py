"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from asterism.llm.arrays import lengths_to_offsets
from asterism.llm.texts import text_bytes
from asterism.llm.word_cache import WordCache, split_before_spaces, follows_any

# Characters that the byte-level pre-tokenizer regex may treat as whitespace.
UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Maximum uncached words concatenated per tokenizer call, as call overhead exceeds per-word cost.
_WORDS_PER_CALL = 128


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Byte-level tokenizers always start a new token at a space that follows a word, so each distinct
    word is encoded once and cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, special_tokens_as_text: bool) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_tokens_as_text
        self.blanks = (
            UNICODE_WHITESPACE
            if _splits_at_spaces(json.loads(tokenizer_json))
            else None
        )
        self.token_bytes = _token_lengths(self.tokenizer)
        self.cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        words = split_before_spaces(texts, self.blanks)
        encoded = self.cache(words.distinct).take(words.codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.offsets]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = text_bytes(words)
        can_merge = np.zeros(len(offsets), bool)
        if self.blanks and len(words):
            starts = offsets[:-1]
            can_merge[:-1] = (data[starts] == ord(" ")) & ~follows_any(
                data, starts, self.blanks
            )
            can_merge[::_WORDS_PER_CALL] = False
        chunks = [
            self._ids(str(data[lo:hi], "utf-8"))
            for lo, hi in pairwise(offsets[~can_merge])
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *chunks])
        if can_merge.any():
            token_offsets = np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), offsets
            )
        else:
            token_offsets = lengths_to_offsets(np.fromiter(map(len, chunks), np.int64))
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the decoded length in bytes of each token id of a byte-level tokenizer."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )
