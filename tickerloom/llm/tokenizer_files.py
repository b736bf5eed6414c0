"""Load a byte-level BPE file from the `tokenizers` library into `tiktoken` for faster encoding.

When token ids follow merge order, they serve as merge ranks and both libraries produce the same
ids. `tokenizers` is slower because it spends most of its time tracking offsets.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from tickerloom.llm.arrays import build_binary_column, byte_strings
from tickerloom.llm.tokenizing import ID_TYPE, SPLIT_PATTERN

# Appended to each word to encode a batch in one call. It contains a space, so no word contains it.
_SEPARATOR = "<| |>"


def word_encoder(tokenizer_file: str | Path) -> Callable[[list[str]], Sequence[bytes]]:
    """Build an encoder for `WordCache`. Raise ValueError if the token ids cannot be reproduced."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    model = json.loads(tokenizer.to_str())["model"]
    merged_tokens = ["".join(pair) for pair in model.get("merges", ())]
    if not _is_supported_tokenizer(tokenizer, model) or merged_tokens != sorted(
        merged_tokens, key=model["vocab"].get
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")

    char_to_byte = _byte_alphabet()
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
    special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
    encoding = tiktoken.Encoding(
        str(tokenizer_file),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return partial(_encode_words, encoding)


def _is_supported_tokenizer(tokenizer: Tokenizer, model: dict) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
    )


def _byte_alphabet() -> dict[str, int]:
    """Map each character in the byte-level alphabet to its byte value.

    Printable bytes keep their code points; the rest are assigned higher code points in order.
    """
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable_first = sorted(range(256), key=lambda byte: chr(byte) not in alphabet)
    return dict(zip(alphabet, printable_first))


def _encode_words(encoding: tiktoken.Encoding, words: Sequence[str]) -> Sequence[bytes]:
    token_ids = encoding.encode_to_numpy(
        _SEPARATOR.join([*words, ""]), allowed_special="all"
    )
    separator_indices = np.flatnonzero(token_ids == encoding.max_token_value)
    offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    return byte_strings(
        build_binary_column(
            offsets, np.delete(token_ids, separator_indices).astype(ID_TYPE, copy=False)
        )
    )
