"""Token ids of whole texts with a public tokenizer file, distinct word by distinct word.

Words repeat far more often than texts do.  Where a vocabulary splits texts at white
space before anything else, a text's ids are those of its words in order, so each
portion of texts has its distinct words encoded once and looked up afterwards.  A worker
keeps a limited number of their pieces, in flat arrays, for its next portions and tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

VOCABULARY = "word_bpe_49k.json"
#: Id that ends every document.
END_ID = 1
END_IDS = END_ID.to_bytes(4, "little")
#: Bytes of text whose distinct words are encoded together; a longer text is a portion of its own.
BYTES_AT_ONCE = 16_000_000
#: Pieces of words given to the tokenizer in one call.
PIECES_AT_ONCE = 20_000
#: Pieces that a worker keeps, about 50 bytes each; beyond them it keeps those of the last portion.
KEPT_PIECES = 1_000_000
#: How a vocabulary splits texts for its words to be encoded apart, and the mark of its last pieces.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_END = "</w>"
#: Words of Latin letters, then ASCII punctuation: two pieces that are encoded apart.
PLAIN_WORD = r"^(?P<letters>[a-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


def tokenizer_json(path: str | None = None) -> str:
    """Contents of the tokenizer file at ``path``; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text()


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file for :func:`worker_tokenizer`."""
    return spark.sparkContext.broadcast((tokenizer_json(path), []))


def worker_tokenizer(shared: Broadcast) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps what it was sent from task to task."""
    vocabulary, made = shared.value
    if not made:
        made.append(WordTokenizer(vocabulary))
    return made[0]


def _encodes_words_apart(vocabulary: str) -> bool:
    """Whether a text's ids are those of its white-space-separated words, for any text."""
    spec = json.loads(vocabulary)
    normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return (
        normalizers == NORMALIZERS
        and splits[0].get("pattern") == {"Regex": WORD_SPLIT}
        and spec["model"].get("end_of_word_suffix") == WORD_END
    )


def gather_runs(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` numbered by ``rows``, one after the other, and where each ends."""
    sizes = np.diff(ends, prepend=0)[rows]
    new_ends = np.cumsum(sizes)
    return values[np.repeat(ends[rows] - new_ends, sizes) + np.arange(sizes.sum())], new_ends


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    A vocabulary that does not encode words apart is given whole texts, which is slower.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self._tokenizer = Tokenizer.from_str(vocabulary)
        # For pieces that need neither normalizing nor splitting; it shares the model.
        self._piece_tokenizer = Tokenizer(self._tokenizer.model)
        self._piece_tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self._by_word = _encodes_words_apart(vocabulary)
        self._known = pa.array([], pa.large_string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)
        if self._by_word:
            self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
            self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` and where each text's end."""
        whole = [t.decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).to_pylist()]
        ids = [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, "<u4"), *ids]), np.cumsum([len(i) for i in ids], dtype=np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode_whole`, for distinct texts that the vocabulary does not split."""
        texts, ids, ends = self._known
        # The portion's own pieces are the fewer, so the kept ones are looked up among them.
        there = pc.index_in(texts, value_set=pieces).fill_null(-1).to_numpy()
        again = np.flatnonzero(there >= 0)
        rows = np.full(len(pieces), -1, np.int64)
        rows[there[again]] = again
        fresh = pieces.filter(pa.array(rows < 0))
        rows[rows < 0] = len(texts) + np.arange(len(fresh))
        fresh_ids, fresh_ends = self._encode_joined(fresh)
        texts, ids, ends = pa.concat_arrays([texts, fresh]), np.concatenate([ids, fresh_ids]), np.concatenate([ends, fresh_ends + len(ids)])
        made = gather_runs(ids, ends, rows)
        self._known = (texts, ids, ends) if len(texts) <= KEPT_PIECES else (pieces, *made)
        return made

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``pieces`` in few calls; their ids are told apart by the mark of a word's end."""
        made = [np.zeros(0, "<u4")]
        for first in range(0, len(pieces), PIECES_AT_ONCE):
            joined = " ".join(pieces.slice(first, PIECES_AT_ONCE).to_pylist()).lower()
            made.append(np.array(self._piece_tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4"))
        ids = np.concatenate(made)
        return ids, np.flatnonzero(self._ends_word[ids]) + 1

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode_whole`, for distinct words: each run of letters or marks is encoded once."""
        parts = pc.extract_regex(pc.ascii_lower(words), PLAIN_WORD)
        plain = parts.is_valid()
        pieces = pa.concat_arrays([parts.filter(plain).field(name) for name in ("letters", "marks")]).dictionary_encode()
        # Words without marks have an empty second piece, which has no ids.
        texts, codes = pieces.dictionary, pieces.indices.to_numpy()
        filled = pc.not_equal(texts, "")
        sizes = np.zeros(len(texts), np.int64)
        ids, ends = self._encode_pieces(texts.filter(filled))
        sizes[filled.to_numpy(zero_copy_only=False)] = np.diff(ends, prepend=0)
        plain_ids, plain_ends = gather_runs(ids, np.cumsum(sizes), codes.reshape(2, -1).T.ravel())
        other_ids, other_ends = self._encode_whole(words.filter(pc.invert(plain)))
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        return gather_runs(np.concatenate([plain_ids, other_ids]), np.concatenate([plain_ends[1::2], other_ends + len(plain_ids)]), order)

    def _encode_portion(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._encode_whole(texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, ends = gather_runs(*self._encode_words(words.dictionary), words.indices.to_numpy())
        n_words = np.cumsum(pc.list_value_length(split).to_numpy())
        return ids, np.concatenate(([0], ends))[n_words]

    def encode(self, texts: pa.Array, bytes_at_once: int = BYTES_AT_ONCE) -> Iterator[bytes]:
        """Ids of each text and the end id, four bytes each; a null text has the end id alone."""
        texts = texts.cast(pa.large_string()).fill_null("")
        portions = np.cumsum(pc.binary_length(texts).to_numpy()) // bytes_at_once
        for _, rows in groupby(range(len(texts)), key=portions.__getitem__):
            rows = list(rows)
            ids, ends = self._encode_portion(texts.slice(rows[0], len(rows)))
            for first, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                yield ids[first:end].tobytes() + END_IDS
