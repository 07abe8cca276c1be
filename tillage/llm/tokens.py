"""Token ids of whole texts, word by word.

Tokenizers that drop white space and never join across it give a text the ids
of its words in turn, and a word those of its letters, digits and marks.  Each
distinct piece is encoded once per task, however many words it is part of; the
rest is array operations.  Files with other rules are encoded text by text.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from itertools import compress, repeat

import numpy as np

#: The normaliser and splitting rules under which a text's ids are those of its words.
BY_WORD_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
BY_WORD_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"

#: Printable ASCII but for "<", which starts special tokens, and Latin-1
#: letters: words for which the splitting rule needs no Unicode tables.
PLAIN_WORD = "[!-;=-~À-ÖØ-öø-ÿ]+"
PLAIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PLAIN_PIECES = "('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+)"
LATIN_LETTERS = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

#: Distinct pieces of words a task remembers before it keeps only frequent ones; bounds memory, not results.
REMEMBERED_WORDS = 150_000


@functools.cache
def text_encoder(tokenizer_file: str, remembered: int = REMEMBERED_WORDS) -> TextEncoder:
    """One encoder for each file and Python worker, so that pieces of words are
    remembered from task to task."""
    return TextEncoder(tokenizer_file, remembered)


def word_pieces(words):
    """An Arrow array of words with the pieces of each set apart by spaces, in
    lower case.  Words that are not plain stay as they are."""
    import pyarrow.compute as pc

    plain = pc.match_substring_regex(words, f"^{PLAIN_WORD}$")
    lowered = pc.if_else(plain, pc.utf8_lower(words), words)
    mixed = pc.and_not(plain, pc.match_substring_regex(words, f"^{PLAIN_LETTERS}$"))
    apart = pc.replace_substring_regex(lowered.filter(mixed), PLAIN_PIECES, "\\1 ")
    return pc.replace_with_mask(lowered, mixed, pc.ascii_rtrim_whitespace(apart))


def slices(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``pool`` with these starts and sizes, one after the other."""
    upto = np.cumsum(sizes, dtype=np.int32)
    return pool[np.repeat(starts - upto + sizes, sizes) + np.arange(sizes.sum(), dtype=np.int32)]


class TextEncoder:
    """Encodes batches of UTF-8 texts with one tokenizer file."""

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.split_piece = self.tokenizer.model.tokenize
        self.is_plain = re.compile(PLAIN_WORD).fullmatch
        self.remembered = remembered
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = str.maketrans({x: byte_level.pre_tokenize_str(x)[0][0] for x in LATIN_LETTERS})
        rules = json.loads(self.tokenizer.to_str())
        splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = (rules["normalizer"] == BY_WORD_NORMALIZER
                        and splits[0].get("pattern") == {"Regex": BY_WORD_SPLIT}
                        and [s["type"] for s in splits] == ["Split", "ByteLevel"] and rules["model"]["type"] == "BPE")
        self.by_word &= all("<" in t["content"] for t in rules["added_tokens"])
        self.slots: dict[str, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.starts, self.sizes, self.uses = (np.zeros(0, np.int32) for _ in range(3))

    def _forget(self) -> None:
        """Keep pieces that came up in several batches, the most frequent ones and
        half of what may be remembered at most."""
        if not self.slots:
            return
        half = min(len(self.uses), max(1, self.remembered // 2))
        kept = self.uses > max(1, np.partition(self.uses, -half)[-half])
        self.slots = {piece: i for i, piece in enumerate(compress(self.slots, kept.tolist()))}
        sizes = self.sizes[kept]
        self.pool = slices(self.pool, self.starts[kept], sizes)
        self.starts, self.sizes = np.cumsum(sizes, dtype=np.int32) - sizes, sizes
        self.uses = np.ones(len(sizes), np.int32)

    def _piece_ids(self, piece: str) -> bytes:
        """A piece's ids, four bytes each."""
        if piece.isascii() and piece.isalpha():
            return array("I", [t.id for t in self.split_piece(piece)]).tobytes()
        if self.is_plain(piece):
            return array("I", [t.id for t in self.split_piece(piece.translate(self.as_bytes))]).tobytes()
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        new = [self._piece_ids(piece) for piece in pieces]
        self.slots.update(zip(pieces, range(len(self.slots), len(self.slots) + len(pieces))))
        sizes = np.fromiter(map(len, new), np.int32, len(new)) // 4
        ends = len(self.pool) + np.cumsum(sizes, dtype=np.int32)
        self.starts = np.concatenate([self.starts, ends - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.pool = np.concatenate([self.pool, np.frombuffer(b"".join(new), np.uint32)])

    def _slots_of(self, pieces: list[str]) -> np.ndarray:
        """Where distinct pieces stand among the remembered ones; new ones are learnt."""
        slots = np.fromiter(map(self.slots.get, pieces, repeat(-1)), np.int32, len(pieces))
        if len(self.slots) + np.count_nonzero(slots < 0) > self.remembered:
            self._forget()
            slots = np.fromiter(map(self.slots.get, pieces, repeat(-1)), np.int32, len(pieces))
        new = np.flatnonzero(slots < 0)
        slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
        if len(new):
            self._learn([pieces[i] for i in new.tolist()])
        self.uses[slots] += 1
        return slots

    def encode(self, texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of an Arrow array of texts in turn, each text (null: empty)
        followed by ``end_id``, and the number of ids of each with that end."""
        import pyarrow.compute as pc

        texts = texts.fill_null("")
        if not self.by_word:
            found = self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)
            parts = [np.array([*x.ids, end_id], np.uint32) for x in found]
            return np.concatenate([np.zeros(0, np.uint32), *parts]), np.array([len(p) for p in parts], np.int64)
        split = pc.ascii_split_whitespace(texts)
        ends = split.offsets.to_numpy()[1:].astype(np.int64) - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        pieces = pc.ascii_split_whitespace(word_pieces(coded.dictionary))
        known = pieces.flatten().dictionary_encode()
        slots = self._slots_of(known.dictionary.to_numpy(zero_copy_only=False).tolist())[known.indices.to_numpy()]
        # The ids of each distinct word, and after them the one that ends a text.
        sizes = self.sizes[slots]
        pool = np.append(slices(self.pool, self.starts[slots], sizes), np.uint32(end_id))
        upto = np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        upto = np.append(upto, np.int32(len(pool)))
        words = np.insert(coded.indices.to_numpy(), ends, len(coded.dictionary))
        sizes = np.diff(upto)[words]
        counts = np.cumsum(sizes, dtype=np.int64)[ends + np.arange(len(ends))]
        return slices(pool, upto[words], sizes), np.diff(counts, prepend=0)


def text_chunks(column, limit: int = 1_000_000):
    """(first row, slice) of an Arrow string column, in runs of about
    ``limit`` bytes so that working memory doesn't follow the batch."""
    import pyarrow as pa
    import pyarrow.compute as pc

    upto = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        done = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, done + limit, "right")))
        yield first, column.slice(first, last - first)
        first = last
    pa.default_memory_pool().release_unused()
