"""Encode texts with a pretrained tokenizer file, using a per-task cache to avoid re-encoding words."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from viewrec.functions.batches import (
    from_ragged,
    offsets,
    pack_ragged,
    to_ragged,
    to_vector,
    unpack_ragged,
)

ENCODE_BYTES = 8 << 20
MAX_REMEMBERED_BYTES = 64 << 20

_WORDS_PER_STRING = 32
_STRINGS_PER_CALL = 64

# Two tokenizer configurations in which tokens never cross a word boundary: byte-level BPE, and
# lowercasing BPE that drops whitespace.
_BYTE_LEVEL = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
}
_WORD_LEVEL = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_WHITE_SPACE = _byte_class(b" \t\n\r")
_PERIOD_OR_COMMA = _byte_class(b".,")
_LETTER = _byte_class(bytes(byte for byte in range(128) if chr(byte).isalpha()))
# Leading bytes of possible whitespace characters and of special tokens.
_MAY_JOIN_SPACE = _byte_class(bytes(range(33)) + b"\xc2\xe1\xe2\xe3<")


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` (.json) or `sentencepiece` (.model) file, serialized with each task."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load the file `name` from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer file")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A hash identifying this tokenizer version. It changes with the file contents or the library version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @property
    def drops_white_space(self) -> bool:
        """Whether token ids are known to be independent of the type and amount of whitespace between words."""
        return self.has_layout(_WORD_LEVEL)

    def has_layout(self, layout: dict) -> bool:
        """Check that the config matches `layout`, with deterministic BPE and only plain `<|name|>` special tokens."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        has_plain_special_tokens = all(
            token["content"] == f"<|{token['content'][2:-2]}|>"
            and token["content"][2:-2].isalnum()
            and not any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            for token in config["added_tokens"]
        )
        model = config["model"]
        is_standard_bpe = (
            "merges" in model
            and not model.get("dropout")
            and not model.get("ignore_merges")
        )
        return (
            has_plain_special_tokens
            and is_standard_bpe
            and layout.items() <= config.items()
        )


def _word_starts(content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which `content` can be split without changing its tokenization.

    These are the start of each text, the last whitespace before a word, and a period or comma after a letter.
    """
    candidates = np.flatnonzero(content[1:-1] <= ord("."))
    before = content[:-2].take(candidates)
    current = content[1:-1].take(candidates)
    after = content[2:].take(candidates)
    is_safe = _WHITE_SPACE.take(current) & ~_MAY_JOIN_SPACE.take(
        after
    ) | _PERIOD_OR_COMMA.take(current) & _LETTER.take(before)
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1:][candidates] = is_safe
    # Never split at a text's last byte, because its lookahead byte belongs to the next text.
    is_start[text_starts - 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def _encode_to_ids(model: tokenizers.Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _disable_word_splitting(model: tokenizers.Tokenizer) -> tokenizers.Tokenizer:
    """Return a byte-level tokenizer without regex word splitting. Ids are unchanged unless a token spans two words."""
    tokenizer = tokenizers.Tokenizer(model.model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return tokenizer


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer library, without added special tokens, truncation or padding.

    For the known tokenizer configurations, only uncached words are passed to the library. The word cache
    is cleared when it exceeds `MAX_REMEMBERED_BYTES`.
    """

    def __init__(self, tokenizer_file: TokenizerFile):
        self._byte_level = tokenizer_file.has_layout(_BYTE_LEVEL)
        self._by_words = False
        if tokenizer_file.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(
                model_proto=tokenizer_file.content
            )
            self.vocabulary = model.vocab_size()
            self._library_ids = lambda texts: model.encode(texts, num_threads=1)
        else:
            # Disable tokenizer parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = tokenizers.Tokenizer.from_buffer(tokenizer_file.content)
            model.no_truncation()
            model.no_padding()
            if isinstance(model.model, tokenizers.models.BPE):
                # The library never frees its word cache, so worker memory would grow with every task.
                model.model._resize_cache(0)
            self.vocabulary = max(model.get_vocab().values()) + 1
            self._library_ids = partial(_encode_to_ids, model)
            self._joined_ids = partial(
                _encode_to_ids,
                _disable_word_splitting(model) if self._byte_level else model,
            )
            # Input consumed by each token: bytes for byte-level BPE, otherwise completed words.
            tokens = [
                model.id_to_token(token_id) or "" for token_id in range(self.vocabulary)
            ]
            self._advance = np.array(
                [
                    len(token) if self._byte_level else token.endswith("</w>")
                    for token in tokens
                ]
            )
            self._by_words = self._byte_level or tokenizer_file.drops_white_space
        self._id_type = np.min_scalar_type(self.vocabulary)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        texts = texts.fill_null("").cast(pa.binary())
        if not self._by_words:
            return to_ragged(self._encode_each(texts))
        content, sizes = unpack_ragged(texts, np.uint8)
        word_starts = _word_starts(content, offsets(sizes))
        words = pack_ragged(content, np.diff(word_starts)).dictionary_encode()
        ids_per_word = self._recall(words.dictionary).take(words.indices)
        text_starts = to_vector(ids_per_word.offsets)[
            np.searchsorted(word_starts, offsets(sizes))
        ]
        return to_vector(ids_per_word.flatten()), np.diff(text_starts)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = self._encode_each(self._words)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_idx = to_vector(pc.index_in(self._words, words).fill_null(-1))
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        can_join = to_vector(
            pc.match_substring_regex(words.cast(pa.string()), r"^ \p{L}+$")
        )
        joined_idx = np.flatnonzero((cache_idx < 0) & can_join)
        single_idx = np.flatnonzero((cache_idx < 0) & ~can_join)
        miss_idx = np.concatenate([joined_idx, single_idx])
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        new_ids = [
            self._encode_joined(words.take(joined_idx)),
            self._encode_each(words.take(single_idx)),
        ]
        self._words = pa.concat_arrays([self._words, words.take(miss_idx)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _encode_each(
        self, texts: pa.Array, encode_fn: Callable | None = None
    ) -> pa.ListArray:
        encode_fn = encode_fn or self._library_ids
        id_chunks = [np.empty(0, self._id_type)]
        lengths = []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            id_lists = encode_fn(
                texts[start : start + _STRINGS_PER_CALL].cast(pa.string()).to_pylist()
            )
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), self._id_type))
            lengths += map(len, id_lists)
        return from_ragged(np.concatenate(id_chunks), np.array(lengths, np.int64))

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Concatenate space-prefixed words for faster encoding, then split the token ids by word."""
        content, sizes = unpack_ragged(words, np.uint8)
        joined_words = pack_ragged(
            content, np.add.reduceat(sizes, np.arange(0, len(sizes), _WORDS_PER_STRING))
        )
        ids = to_vector(self._encode_each(joined_words, self._joined_ids).flatten())
        token_offsets = offsets(self._advance[ids])
        word_offsets = offsets(sizes if self._byte_level else np.ones_like(sizes))
        bounds = np.searchsorted(token_offsets, word_offsets)
        # Ids cannot be aligned if normalization splits a word or a token spans two, so fall back to per-word encoding.
        if (
            token_offsets[-1] != word_offsets[-1]
            or (token_offsets[bounds] != word_offsets).any()
        ):
            return self._encode_each(words)
        return from_ragged(ids, np.diff(bounds))
