"""Tokenizer loading, and encoding of arbitrarily long texts in size-bounded segments."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

SEGMENT_CHARS = 1 << 13

# Matches a single space between words. SentencePiece represents a space as U+2581.
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
# Matches a token that spans a space, in SentencePiece or byte-level vocabulary notation.
_MULTIWORD_TOKEN_PATTERN = re.compile("[^▁ĠĉĊč ][▁Ġ ]")
# Delimits words that are encoded together in a single call.
_SEPARATOR, _SEPARATOR_ID = "\0", (1 << 32) - 2
_PROBE_TEXT = "It's 12 o'clock, said Zoë.\nA line,  then\tmore: 東京 and (all) the rest"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` .json or SentencePiece .model file, shipped to tasks."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(
            os.environ["TOKENIZER_DIR"] if directory is None else directory, name
        )
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())


class Encoder:
    """Base class for encoders that produce the same ids as the tokenizer's native library.

    No special tokens are added, and no truncation or padding is applied.
    """

    vocabulary_size: int
    keeps_words_apart: bool

    def encode(self, segments: list[str]) -> list[Sequence[int]]:
        """Return the token ids of each segment."""
        raise NotImplementedError

    def split(
        self, text: str | None, segment_chars: int = SEGMENT_CHARS
    ) -> Iterator[str]:
        """Split text into segments whose concatenated token ids match those of the full text.

        Each segment ends at the first safe boundary after ``segment_chars``; if there is none, the
        remaining text is not split. Null is treated as empty text.
        """
        if self._spaces_dropped is None:
            return iter([text or ""])
        return _split_at_spaces(text or "", segment_chars, self._spaces_dropped)

    @cached_property
    def _spaces_dropped(self) -> int | None:
        """1 if the tokenizer adds its own leading space, 0 if not, None if splitting is unsafe."""
        expected_ids = list(self.encode([_PROBE_TEXT])[0])
        for spaces_dropped in (0, 1) if self.keeps_words_apart else ():
            encoded_segments = self.encode(
                list(_split_at_spaces(_PROBE_TEXT, 1, spaces_dropped))
            )
            if [
                token_id for ids in encoded_segments for token_id in ids
            ] == expected_ids:
                return spaces_dropped
        return None


@lru_cache(maxsize=2)
def load_encoder(file: TokenizerFile) -> Encoder:
    """Return the encoder for a tokenizer file, cached per process."""
    return (
        _SentencePieceEncoder(file.content)
        if file.suffix == ".model"
        else _JsonEncoder(file.content)
    )


def _split_at_spaces(
    text: str, segment_chars: int, spaces_dropped: int
) -> Iterator[str]:
    start = 0
    while boundary := _WORD_BOUNDARY_PATTERN.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start() + spaces_dropped
    yield text[start:]


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = self._model.vocab_size()
        pieces = self._model.id_to_piece(list(range(self.vocabulary_size)))
        self.keeps_words_apart = not any(map(_MULTIWORD_TOKEN_PATTERN.search, pieces))

    def encode(self, segments: list[str]) -> list[Sequence[int]]:
        return self._model.encode(segments, num_threads=1)


class _JsonEncoder(Encoder):
    """Encoder for .json tokenizers. Plain byte-level BPE uses tiktoken: same merges, 5x faster.

    Falls back to ``tokenizers`` for input that tiktoken would handle differently or slowly: added
    tokens, the separator, recent Unicode characters that the two libraries classify differently,
    and long runs without a space.
    """

    def __init__(self, content: bytes) -> None:
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        vocabulary = self._library.get_vocab()
        self._added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._ranked = _to_tiktoken_encoding(self._library)
        self.vocabulary_size = max(vocabulary.values()) + 1
        multiword_candidates = self._added if self._ranked else vocabulary
        self.keeps_words_apart = not any(
            map(_MULTIWORD_TOKEN_PATTERN.search, multiword_candidates)
        )

    def encode(self, segments: list[str]) -> list[Sequence[int]]:
        fast_path_segments = [
            segment
            for segment in segments
            if self._ranked and self._is_ordinary(segment)
        ]
        ids_by_segment = dict(
            zip(
                fast_path_segments,
                _encode_each_word_once(self._ranked, fast_path_segments),
            )
        )
        for segment in set(segments).difference(ids_by_segment):
            ids_by_segment[segment] = self._library.encode(
                segment, add_special_tokens=False
            ).ids
        return [ids_by_segment[segment] for segment in segments]

    def _is_ordinary(self, segment: str) -> bool:
        return (
            len(segment) <= 2 * SEGMENT_CHARS
            and not any(token in segment for token in (_SEPARATOR, *self._added))
            and (segment.isascii() or segment.replace("\n", "").isprintable())
        )


def _encode_each_word_once(
    encoding: tiktoken.Encoding, segments: list[str]
) -> list[np.ndarray]:
    """Encode each distinct word once and reuse its ids, as most words in a batch are duplicates.

    Splitting before a space is safe unless the space is inside a run of whitespace. A segment
    containing such a space is treated as a single word.
    """
    if not segments:
        return []
    texts = pa.array(segments)
    has_whitespace_run = pc.match_substring_regex(texts, r"[\s\v] ([\s\v]|$)")
    delimited = pc.if_else(
        has_whitespace_run, texts, pc.replace_substring(texts, " ", f"{_SEPARATOR} ")
    )
    split_texts = pc.split_pattern(delimited, _SEPARATOR)
    words = split_texts.flatten().dictionary_encode()

    distinct_words = pa.ListArray.from_arrays(
        [0, len(words.dictionary)], words.dictionary
    )
    joined = pc.binary_join(distinct_words, _SEPARATOR)[0].as_py() + _SEPARATOR
    ids = encoding.encode_to_numpy(joined, allowed_special="all")
    separator_indices = np.flatnonzero(ids == _SEPARATOR_ID)
    word_offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    ids_per_word = pa.ListArray.from_arrays(
        word_offsets, np.delete(ids, separator_indices)
    ).take(words.indices)
    segment_offsets = ids_per_word.offsets.take(split_texts.offsets).to_numpy()
    return np.split(ids_per_word.values.to_numpy(), segment_offsets[1:-1])


def _to_tiktoken_encoding(tokenizer: tokenizers.Tokenizer) -> tiktoken.Encoding | None:
    """Convert a tokenizer to a tiktoken encoding, or return None if their output could differ.

    They are equivalent if ids increase in merge order and each token's text encodes to that token.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if config["normalizer"] or not required_options.items() <= pre_tokenizer.items():
        return None
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        return None

    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), start=0x100)
    )
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    tokens = [*map(chr, [*printable_bytes, *codepoint_to_byte]), *merged_tokens]
    if any(
        [part.value for part in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    if merged_tokens != sorted(set(merged_tokens), key=vocabulary.get):
        return None
    return tiktoken.Encoding(
        "byte-level",
        # The split pattern used by the byte-level pre-tokenizer.
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={
            token.translate(codepoint_to_byte).encode("latin-1"): vocabulary[token]
            for token in tokens
        },
        special_tokens={_SEPARATOR: _SEPARATOR_ID},
    )
