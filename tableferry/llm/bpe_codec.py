"""Byte-pair encoding of a batch of texts: the part of tokenizing that runs inside a task.

Texts are cut into words, and words into the pieces that a tokenizer file prescribes. Each distinct
piece is merged once, and its ids are then copied to wherever it occurs.
"""

from __future__ import annotations

import json
import string
import struct
import zlib
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tableferry.llm.batches import (
    get_data_buffer,
    binary_array_from_offsets,
    list_array_from_offsets,
    get_offsets,
)

# How a byte-level pre-tokenizer splits text when its file names no pattern of its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The split of vocabularies with word ends, which drops white space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The steps that are known to treat each word on its own, with the settings they must have.
_PER_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)

# Nearly all words of Latin script are one piece, in which normalising can only lower A to Z.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zß-öø-ÿ]+$"

_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# In UTF-8, any other white space starts with one of these four bytes.
_MAY_START_SPACE = _IS_ASCII_SPACE | np.isin(np.arange(256), list(b"\xc2\xe1\xe2\xe3"))

_REMOVED_SYMBOL = -1
MEMO_BYTES = 16 * 2**20
_KEY_BATCH_SIZE = 2**15


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged: list[int]
) -> list[int]:
    """Apply merges, lowest rank first and leftmost among equals, in O(n log n).

    The symbols form a doubly linked list. A heap holds the rank and place of each mergeable pair;
    an entry is stale, and skipped, if that pair no longer stands there. ``ranks[left][right]`` is
    the rank of a pair, and ``ranks[_GONE]`` is empty.
    """
    queue = [
        (ranks[a][b], at)
        for at, (a, b) in enumerate(pairwise(symbols))
        if b in ranks[a]
    ]
    heapify(queue)
    symbols = [*symbols, _REMOVED_SYMBOL]
    before = list(range(-1, len(symbols)))
    after = list(range(1, len(symbols) + 1))
    while queue:
        rank, left = heappop(queue)
        right = after[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        symbol = symbols[left] = merged[rank]
        symbols[right] = _REMOVED_SYMBOL
        previous, following = before[left], after[right]
        after[left], before[following] = following, left
        if (rank := ranks[symbols[previous]].get(symbol)) is not None:
            heappush(queue, (rank, previous))
        if (rank := ranks[symbol].get(symbols[following])) is not None:
            heappush(queue, (rank, left))
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` for a tokenizer file that ``Codec`` would not follow exactly."""
    model, steps = spec["model"], _steps(spec)
    kinds = {step["type"] for step in steps}
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    demands = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, options)),
        "byte-level symbols": "ByteLevel" in kinds,
        "steps that work word by word": all(
            any(known.items() <= step.items() for known in _PER_WORD_NORMALIZERS)
            for step in steps
        ),
        "exactly one split": ("Split" in kinds)
        != any(step.get("use_regex") for step in steps),
        "no replacing of white space that is kept": "Split" in kinds
        or "Replace" not in kinds,
        "literal added tokens without white space": not any(
            any(map(token.get, flags)) or regex.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        ),
        "a byte-level decoder or none": not spec["decoder"]
        or spec["decoder"]["type"] == "ByteLevel",
    }
    if unmet := [demand for demand, met in demands.items() if not met]:
        raise ValueError(f"the tokenizer file needs {', '.join(unmet)}")


class Codec:
    """Encodes and decodes by the content of one tokenizer file.

    The ids of a text are packed into a byte string as little-endian unsigned 32-bit integers.
    """

    def __init__(self, file_content: str):
        spec = json.loads(file_content)
        _validate_tokenizer_spec(spec)
        model, alphabet = spec["model"], _byte_alphabet()
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = _build_rank_table(ids, pairs)
        self._merged = [ids[left + right] for left, right in pairs]
        self._inner_ids = [ids[letter] for letter in alphabet]
        self._final_ids = [ids[letter + word_end] for letter in alphabet]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._splitter = _PreTokenizer(spec, added)
        # White space before an added token is cut as at the end of a text, so it stays in one word.
        firsts = [text.encode()[0] for text in added]
        self._starts_word = ~(_MAY_START_SPACE | np.isin(np.arange(256), firsts))
        marks = set(string.punctuation).difference(*added)
        self._ends_letters = np.isin(np.arange(256), list(map(ord, marks)))
        self._words = _BoundedCache(share=0.25)
        self._pieces = _BoundedCache(share=0.75)

        self._joins_bytes = spec["decoder"] is not None
        to_bytes = {ord(letter): byte for byte, letter in enumerate(alphabet)}
        spellings = {
            number: (
                token.translate(to_bytes).encode("latin-1")
                if self._joins_bytes and token not in added
                else token.encode()
            )
            for token, number in (ids | added).items()
        }
        self._spellings = pa.array(
            map(spellings.get, range(max(spellings) + 2)), pa.binary()
        )

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """The packed ids of each text."""
        data = get_data_buffer(texts)
        text_starts = get_offsets(texts)
        # A word starts with the last character of a run of white space: no piece spans that cut.
        cuts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] <= ord(" "))
        cuts[spaces] = (
            _IS_ASCII_SPACE[data[spaces]] & self._starts_word[data[spaces + 1]]
        )
        cuts[text_starts - 1] = (
            False  # What follows a text's last byte belongs to the next text.
        )
        cuts[text_starts] = True
        # Nor does a piece go on from a letter to a punctuation mark, unless an added token does.
        marks = np.flatnonzero(self._ends_letters[data[1:]]) + 1
        cuts[marks] |= _IS_ASCII_LETTER[data[marks - 1]]
        word_starts = np.flatnonzero(cuts)
        words = binary_array_from_offsets(data, word_starts).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return _concat_runs(ids, np.searchsorted(word_starts, text_starts))

    def decode(self, packed: pa.BinaryArray) -> pa.Array:
        """The text for each string of packed ids. Ids outside the vocabulary are left out."""
        ids = np.minimum(get_data_buffer(packed).view("<u4"), len(self._spellings) - 1)
        tokens = self._spellings.take(ids)
        starts = get_offsets(packed) // 4
        if tokens.null_count:
            starts = np.append(0, np.cumsum(tokens.is_valid()))[starts]
            tokens = tokens.drop_null()
        if not self._joins_bytes:
            return pc.binary_join(list_array_from_offsets(tokens, starts), b" ").view(
                pa.string()
            )
        joined = _concat_runs(tokens, starts).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        is_plain = np.asarray(
            pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD_PATTERN)
        )
        plain = self._splitter.plain_pieces(words.filter(is_plain))
        found = [
            self._words.get(words.filter(~is_plain), self._split_and_encode),
            self._pieces.get(plain, self._encode_pieces),
        ]
        places = (
            np.where(
                is_plain, len(found[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(found).take(places)

    def _split_and_encode(self, words: list[bytes]) -> pa.BinaryArray:
        split = [self._splitter.pieces(word.decode(errors="replace")) for word in words]
        pieces = pa.array(split, pa.list_(pa.binary()))
        ids = self._pieces.get(pieces.flatten(), self._encode_pieces)
        return _concat_runs(ids, get_offsets(pieces))

    def _encode_pieces(self, pieces: list[bytes]) -> pa.BinaryArray:
        return pa.array([self._encode_piece(piece) for piece in pieces], pa.binary())

    def _encode_piece(self, piece: bytes) -> bytes:
        if piece.startswith(_PreTokenizer.ADDED):
            return piece[1:]
        symbols = [self._inner_ids[byte] for byte in piece]
        symbols[-1] = self._final_ids[piece[-1]]
        ids = merge_symbols(symbols, self._ranks, self._merged)
        return struct.pack(f"<{len(ids)}I", *ids)


class _PreTokenizer:
    """Normalises a word and cuts it into the pieces within which symbols merge."""

    # Starts a piece that is the packed id of an added token. UTF-8 never holds this byte.
    ADDED = b"\xff"

    def __init__(self, spec: dict, added: dict[str, int]):
        kinds = {step["type"] for step in _steps(spec)}
        self._lowers = "Lowercase" in kinds
        self._drops_spaces = "Split" in kinds
        self._pattern = regex.compile(
            _WORD_PATTERN if self._drops_spaces else _BYTE_LEVEL_PATTERN
        )
        self._added = {
            text: self.ADDED + struct.pack("<I", n) for text, n in added.items()
        }
        any_added = (
            "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        )
        self._around_added = regex.compile(f"({any_added})")
        # Below the combining marks nothing composes, and all versions of Unicode agree.
        self._unusual = regex.compile(f"[^\x00-\u02ff]|{any_added}")
        no_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._steps = Tokenizer.from_str(json.dumps(spec | no_model))

    def plain_pieces(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """The one piece of each word that matches ``_PLAIN_WORD``."""
        pieces = words.view(pa.string())
        if self._drops_spaces:
            pieces = pc.ascii_ltrim_whitespace(pieces)
        return (pc.ascii_lower(pieces) if self._lowers else pieces).view(pa.binary())

    def pieces(self, word: str) -> list[bytes]:
        if self._unusual.search(word):
            return [
                piece
                for part in self._around_added.split(word)
                for piece in self._cut(part)
            ]
        return list(
            map(
                str.encode,
                self._pattern.findall(word.lower() if self._lowers else word),
            )
        )

    def _cut(self, part: str) -> Iterator[bytes]:
        """Use the Unicode tables of the library that defines the format, which are not Python's."""
        if part in self._added:
            yield self._added[part]
            return
        if self._steps.normalizer is not None:
            part = self._steps.normalizer.normalize_str(part)
        for _, (start, end) in self._steps.pre_tokenizer.pre_tokenize_str(part):
            yield part[start:end].encode()


class _BoundedCache:
    """Remembers a function of byte strings. When it is full, it forgets the half used least.

    It does not hold that function: a reference back to the codec would keep both in a worker's
    memory after their job, until a full garbage collection.
    """

    def __init__(self, share: float = 1.0):
        self._share = share
        self._keys = self._values = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)
        # An index: the hashes of the keys in ascending order, and the slot of each.
        self._hashes = np.zeros(0, np.uint32)
        self._slots = np.zeros(0, np.int32)

    def get(
        self, keys: pa.BinaryArray, compute: Callable[[list[bytes]], pa.BinaryArray]
    ) -> pa.BinaryArray:
        coded = keys.dictionary_encode()
        asked = np.asarray(coded.dictionary)
        hashes = np.fromiter(map(zlib.crc32, asked), np.uint32, len(asked))
        slots = self._find(coded.dictionary, hashes)
        self._uses[slots[slots >= 0]] += 1
        new = np.flatnonzero(slots < 0)
        for start in range(0, len(new), _KEY_BATCH_SIZE):
            part = new[start : start + _KEY_BATCH_SIZE]
            values = compute(asked[part].tolist())
            slots[part] = self._add(coded.dictionary.take(part), hashes[part], values)
        found = self._values.take(slots).take(coded.indices)
        room = self._share * MEMO_BYTES
        while len(self._keys) and self._keys.nbytes + self._values.nbytes > room:
            self._forget_half()
        return found

    def _find(self, keys: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1. Keys are compared, so a shared hash costs only a miss."""
        if not len(self._keys):
            return np.full(len(keys), -1)
        slots = self._slots.take(self._hashes.searchsorted(hashes), mode="clip")
        return np.where(pc.equal(self._keys.take(slots), keys), slots, -1)

    def _add(
        self, keys: pa.BinaryArray, hashes: np.ndarray, values: pa.BinaryArray
    ) -> np.ndarray:
        slots = len(self._keys) + np.arange(len(keys))
        order = np.argsort(hashes)
        places = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, places, hashes[order])
        self._slots = np.insert(self._slots, places, slots[order])
        self._keys = pa.concat_arrays([self._keys, keys])
        self._values = pa.concat_arrays([self._values, values])
        self._uses = np.pad(self._uses, (0, len(keys)))
        return slots

    def _forget_half(self) -> None:
        """Past uses lose half their weight, so the memo follows a change of language or topic."""
        chosen = np.sort(np.argsort(-self._uses[self._slots])[: len(self._slots) // 2])
        kept = self._slots[chosen]
        self._hashes, self._slots = self._hashes[chosen], np.arange(
            len(kept), dtype=np.int32
        )
        self._keys, self._values = self._keys.take(kept), self._values.take(kept)
        self._uses = (self._uses[kept] + 1) // 2


def _build_rank_table(
    ids: dict[str, int], pairs: list[list[str]]
) -> list[dict[int, int]]:
    """For each symbol, its partners to the right and their ranks. The last entry has none."""
    table: list[dict[int, int]] = [{}] * (max(ids.values()) + 2)
    for rank, (left, right) in enumerate(pairs):
        partners = table[ids[left]] = table[ids[left]] or {}
        partners[ids[right]] = rank
    return table


def _concat_runs(parts: pa.BinaryArray, starts: np.ndarray) -> pa.BinaryArray:
    """Join each run of parts, from one start up to the next."""
    return binary_array_from_offsets(get_data_buffer(parts), get_offsets(parts)[starts])


def _steps(spec: dict) -> list[dict]:
    """The steps of the normaliser and the pre-tokenizer, in order."""
    stages = {"normalizers": spec["normalizer"], "pretokenizers": spec["pre_tokenizer"]}
    return [
        step
        for parts, stage in stages.items()
        if stage
        for step in stage.get(parts, [stage])
    ]


def _byte_alphabet() -> list[str]:
    """The letter that stands for each byte: itself if it is visible, else one from U+0100 on."""
    spare = map(chr, range(256, 512))
    letters = map(chr, range(256))
    return [own if own.isprintable() and own != " " else next(spare) for own in letters]
