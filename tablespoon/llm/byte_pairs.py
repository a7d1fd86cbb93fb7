"""Byte-level BPE encoding and decoding of texts.

A vocabulary file ranks byte strings, one base64 string and its rank a line. The encoder
writes each byte as a printable character and merges pairs of them, lowest rank first, within
each match of the split pattern. Decoding reverses the byte table. A token may hold only part
of a character; its span then covers the whole character, and ids cut off within one decode
to a replacement character.

Words come back often, so each worker keeps the ids of those it has met lately. Texts are cut
for this only where white space follows another character, where no match can go on, so the
ids are those of the whole text.
"""

from __future__ import annotations

import array
import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The characters with the Unicode property White_Space.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_KEPT_CHARACTERS = 2_000_000
_CHUNK_IDS = 1 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each of the 256 bytes.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, ranks_file: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_file, "rb") as lines:
            self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._pattern = pattern
        self._ascii_matches = regex.compile(pattern).findall
        self._written = dict(enumerate(byte_characters()))
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._sizes = np.zeros(max(self._tokens) + 1, dtype=np.int64)
        for rank, token in self._tokens.items():
            self._sizes[rank] = len(token)
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}
        self._known_characters = 0

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        ranks = self._ranks

        def written(token: bytes) -> str:
            return token.decode("latin-1").translate(self._written)

        # Any two neighbours merge if the vocabulary holds their union, however it was cut.
        merges = []
        for token in sorted(ranks, key=ranks.get):
            halves = [(token[:i], token[i:]) for i in range(1, len(token))]
            halves = [h for h in halves if h[0] in ranks and h[1] in ranks]
            halves.sort(key=lambda h: (ranks[h[0]], ranks[h[1]]))
            merges += [(written(left), written(right)) for left, right in halves]
        vocabulary = {written(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(self._pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return tokenizer

    @functools.cached_property
    def _model(self) -> models.Model:
        return self._tokenizer.model

    def _word_ids(self, word: str) -> list[int]:
        if not word.isascii():
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        # Every library agrees on the classes of ASCII characters, and merging alone is quicker.
        return [
            token.id
            for match in self._ascii_matches(word)
            for token in self._model.tokenize(match.translate(self._written))
        ]

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, as little-endian unsigned 32-bit integers."""
        words, known = _WORD.findall(text), self._known
        for word in set(words).difference(known):
            ids = self._known_before.get(word)
            known[word] = ids or array.array("I", self._word_ids(word)).tobytes()
            self._known_characters += len(word)
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.uint32)
        if self._known_characters > _KEPT_CHARACTERS:
            self._known_before, self._known, self._known_characters = known, {}, 0
        return ids.astype("<u4", copy=False)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last character (exclusive) of each token, as positions in the decoded text."""
        data = np.frombuffer(self.decode(ids), dtype=np.uint8)
        # Characters begun before or at each byte: every byte but the continuing ones begins one.
        character = np.cumsum((data & 0xC0) != 0x80)
        ends = np.cumsum(self._sizes[ids])
        return character[ends - self._sizes[ids]] - 1, character[ends - 1]


@functools.lru_cache(maxsize=2)
def load_byte_pairs(ranks_file: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The encoder for a vocabulary file, built once in each worker."""
    return BytePairs(ranks_file, pattern)


def default_ranks_file() -> str:
    """The English vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(ends, pa.array(values, kind))


def encode_texts(docs: DataFrame, ranks_file: str | None = None, spans: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs`` (``doc_id``, ``text``).

    With ``spans``, also ``starts`` and ``ends``: the characters of the text that each token
    covers, the end exclusive. ``ranks_file`` is a path that every executor can open; by default
    each takes the file of ``default_ranks_file``. A null text counts as empty and has no tokens.
    Equal rows stay apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_byte_pairs(ranks_file or default_ranks_file())

        def chunk(batch: pa.RecordBatch, first: int, ids: list[np.ndarray]) -> pa.RecordBatch:
            columns = [batch.column("doc_id").slice(first, len(ids)), _lists(ids, pa.int32())]
            if spans:
                columns += [_lists(list(side), pa.int32()) for side in zip(*map(coder.spans, ids))]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            first, held, ids = 0, 0, []
            for text in batch.column("text"):
                ids.append(coder.encode(text.as_py() or ""))
                held += len(ids[-1])
                if held > _CHUNK_IDS:
                    yield chunk(batch, first, ids)
                    first, held, ids = first + len(ids), 0, []
            if ids:
                yield chunk(batch, first, ids)

    names = ["doc_id", "token_ids", *(["starts", "ends"] if spans else [])]
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {key}", *(f"{name} array<int>" for name in names[1:])])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """The texts that ``token_ids`` stand for: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded``, ``text``.

    ``decoded`` holds the bytes, ``text`` the same as characters; where the ids begin or end
    within a character, it holds a replacement character. ``ids_sha256`` is the hash of the ids as
    little-endian unsigned 32-bit integers. Null ids count as none; an id that the vocabulary
    lacks is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_byte_pairs(ranks_file or default_ranks_file())

        def chunk(batch: pa.RecordBatch, first: int, rows: list[tuple]) -> pa.RecordBatch:
            counts, hashes, decoded = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(rows)),
                    pa.array(counts, pa.int64()),
                    pa.array(hashes, pa.string()),
                    pa.array(decoded, pa.binary()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded"],
            )

        for batch in batches:
            first, held, rows = 0, 0, []
            for tokens in batch.column("token_ids"):
                ids = tokens.values.to_numpy().astype("<u4") if tokens.is_valid else np.zeros(0, "<u4")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), coder.decode(ids)))
                held += len(ids)
                if held > _CHUNK_IDS:
                    yield chunk(batch, first, rows)
                    first, held, rows = first + len(rows), 0, []
            if rows:
                yield chunk(batch, first, rows)

    key = encoded.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_tokens long, ids_sha256 string, decoded binary"
    decoded = encoded.select("doc_id", "token_ids").mapInArrow(run, schema)
    return decoded.withColumn("text", F.make_valid_utf8(F.col("decoded").cast("string")))
