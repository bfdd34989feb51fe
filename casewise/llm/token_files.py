"""Token-id files: a wavelet matrix per shard of documents.

A shard holds the token ids of a range of documents as bit planes, highest bit first.
Each plane orders the tokens by the bits above it, zeros before ones, so rank and select
on the planes answer which token stands at a position, how often a token occurs, and
where, without unpacking the file. Planes are stored in compressed blocks with the number
of ones before each, and a reader loads only the blocks it needs.

File layout, little-endian: magic, format version, documents, tokens, planes and bits per
block; document ids and their token counts; per block its byte length and the ones
before it; then the blocks.
"""

from __future__ import annotations

import json
import os
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from casewise.llm.storage import stored
from casewise.llm.words import texts
from casewise.session import run_folder

MAGIC = b"WVMTRX01"
HEADER = struct.Struct("<8sQQII")
BLOCK_BITS = 1 << 16
SHARD_BYTES = 24 << 20
KNOWN_WORDS = 500_000
READ_TASKS = 10_000
GROUP_BYTES = 16 << 20
_SPACE, _ALNUM, _MARK = 1, 2, 4
# An apostrophe may open a word's ending ("'s"), and "|" stands within special tokens: they part nothing.
_KIND = np.array([_SPACE if chr(c) in " \t\n\v\f\r" else _ALNUM if c < 128 and chr(c).isalnum()
                  else _MARK if 32 < c < 127 and chr(c) not in "'|" else 0 for c in range(256)], np.uint8)
# Letters that neither lower-casing nor composing changes.
_SMALL_LETTERS = "^[a-zß-öø-ÿα-ώа-џ]+$"


def split_words(found: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and where each text's words begin in it.

    White space parts words, and so does a change between ASCII letters or digits and ASCII marks.
    """
    # Special tokens are spelled with "<|" and are found before letters are lower-cased.
    lowered = [t if b"<|" in t else t.lower() for t in found]
    data = np.frombuffer(b" ".join(lowered), np.uint8)
    kind = _KIND[data]
    inside = kind != _SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (kind[1:] | kind[:-1] == _ALNUM | _MARK)
    texts_at = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    first_words = np.searchsorted(np.flatnonzero(begins), texts_at)
    letters = data[inside]
    offsets = np.append(np.flatnonzero(begins[inside]), len(letters))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters)), first_words


def id_lists(ids: list[np.ndarray], lengths: np.ndarray) -> pa.Array:
    """One list of ids per word from all ids in a row."""
    return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(lengths, dtype=np.int64)),
                                         np.concatenate([np.empty(0, np.uint32), *ids]))


class WordEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer that joins neither characters across white
    space nor letters or digits with marks, and that takes a word of small letters as it is.

    Each distinct word of a group of texts is then encoded once, and not at all if it is still
    known from the texts before. Common words stay known when rare ones make room.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        # Words of small letters need no normalising and no search for word limits: half the time goes into these.
        self._letters = Tokenizer.from_str(json.dumps(json.loads(definition) | {
            "normalizer": None, "added_tokens": []}))
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._words, self._ids = pa.array([], pa.large_string()), id_lists([], np.empty(0, np.int64))

    def _encode_letters(self, words: list[str]) -> pa.Array:
        """The ids of words of small letters, encoded as a few texts and parted at word ends."""
        ids = [np.array(self._letters.encode_batch_fast([" ".join(words[at:at + 512])], add_special_tokens=False)[0].ids,
                        np.uint32) for at in range(0, len(words), 512)]
        ends = np.flatnonzero(self._ends_word[np.concatenate(ids)]) if ids else np.empty(0, np.int64)
        return id_lists(ids, np.diff(ends, prepend=-1))

    def _encode_each(self, words: list[str]) -> pa.Array:
        ids = [np.array(f.ids, np.uint32) for f in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return id_lists(ids, np.array([len(i) for i in ids], np.int64))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        at = pc.index_in(words, value_set=self._words)
        new = words.filter(pc.is_null(at))
        simple = pc.match_substring_regex(new, _SMALL_LETTERS)
        letters, others = new.filter(simple), new.filter(pc.invert(simple))
        known = pa.concat_arrays([self._words, letters, others])
        ids = pa.concat_arrays([self._ids, self._encode_letters(letters.to_pylist()), self._encode_each(others.to_pylist())])
        found = ids.take(pc.index_in(words, value_set=known))
        self._words, self._ids = (known, ids) if len(known) <= KNOWN_WORDS else (words, found)
        return found

    def encode(self, found: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of every text, worked out for groups of about ``GROUP_BYTES``."""
        start = size = 0
        for end, text in enumerate(found, 1):
            size += len(text)
            if size < GROUP_BYTES and end < len(found):
                continue
            words, first_words = split_words(found[start:end])
            coded = words.dictionary_encode()
            ids = self._look_up(coded.dictionary).take(coded.indices)
            limits, values = ids.offsets.to_numpy()[first_words], ids.values.to_numpy()
            for low, high in zip(limits[:-1].tolist(), limits[1:].tolist()):
                yield values[low:high]
            start, size = end, 0


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker."""
    return WordEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.

    It travels to the executors with the task, so they need no copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack(doc_ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> bytes:
    """The file of a shard: ``tokens`` of all its documents in order, ``counts`` per document."""
    planes = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
    tokens = tokens.astype(np.uint16 if planes <= 16 else np.uint32)
    ones_before, lengths, blocks = [], [], []
    press = zstandard.ZstdCompressor(level=1)
    for plane in reversed(range(planes)):
        ones, parted = 0, ([tokens[:0]], [])
        for start in range(0, len(tokens), BLOCK_BITS):
            part = tokens[start:start + BLOCK_BITS]
            bits = (part & part.dtype.type(1 << plane)) != 0
            blocks.append(press.compress(np.packbits(bits).tobytes()))
            lengths.append(len(blocks[-1]))
            ones_before.append(ones)
            # Taking random bits by position is several times as fast as by mask.
            parted[0].append(part[np.flatnonzero(~bits)])
            parted[1].append(part[np.flatnonzero(bits)])
            ones += len(parted[1][-1])
        tokens = np.concatenate(parted[0] + parted[1])
    ids = np.asarray(doc_ids, "<i8").tobytes() + np.asarray(counts, "<u8").tobytes()
    return b"".join([HEADER.pack(MAGIC, len(doc_ids), int(np.sum(counts, dtype=np.int64)), planes, BLOCK_BITS), ids,
                     np.asarray(lengths, "<u4").tobytes(), np.asarray(ones_before, "<u8").tobytes(), *blocks])


class TokenFile:
    """Reads a shard file given as a random-access file or buffer."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        magic, docs, self.tokens, self.planes, self._bits = HEADER.unpack(source.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids = np.frombuffer(source.read(8 * docs), "<i8")
        self.counts = np.frombuffer(source.read(8 * docs), "<u8").astype(np.int64)
        self._per_plane = -(-self.tokens // self._bits)
        blocks = self._per_plane * self.planes
        self._ends = np.cumsum(np.frombuffer(source.read(4 * blocks), "<u4"), dtype=np.int64)
        self._ones = np.frombuffer(source.read(8 * blocks), "<u8").astype(np.int64).reshape(self.planes, -1)
        self._origin = source.tell()
        self._block = lru_cache(maxsize=64)(self._read_block)
        self._zeros = [self.tokens - self._rank(plane, self.tokens) for plane in range(self.planes)]

    def _read_block(self, plane: int, number: int) -> np.ndarray:
        at = plane * self._per_plane + number
        start = int(self._ends[at - 1]) if at else 0
        self._source.seek(self._origin + start)
        data = zstandard.ZstdDecompressor().decompress(self._source.read(int(self._ends[at]) - start))
        return np.unpackbits(np.frombuffer(data, np.uint8), count=min(self._bits, self.tokens - number * self._bits))

    def _rank(self, plane: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        if not position:
            return 0
        number = (position - 1) // self._bits
        return int(self._ones[plane, number]) + int(self._block(plane, number)[:position - number * self._bits].sum())

    def _select(self, plane: int, bit: int, count: int) -> int:
        """The position of the ``count``-th (from 0) given bit of a plane."""
        before = self._ones[plane]
        if not bit:
            before = np.arange(len(before)) * self._bits - before
        number = int(np.searchsorted(before, count, "right")) - 1
        return number * self._bits + int(np.flatnonzero(self._block(plane, number) == bit)[count - int(before[number])])

    def token(self, position: int) -> int:
        """The token id at ``position``."""
        value = 0
        for plane in range(self.planes):
            number, at = divmod(position, self._bits)
            bit, ones = int(self._block(plane, number)[at]), self._rank(plane, position)
            value = 2 * value + bit
            position = self._zeros[plane] + ones if bit else position - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` within [start, end) stand below the last plane."""
        if token >> self.planes:
            return 0, 0
        for plane in range(self.planes):
            low, high = self._rank(plane, start), self._rank(plane, end)
            if token >> (self.planes - 1 - plane) & 1:
                start, end = self._zeros[plane] + low, self._zeros[plane] + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` in positions [start, end)."""
        low, high = self._range(token, start, self.tokens if end is None else end)
        return high - low

    def find(self, token: int, number: int) -> int:
        """The position of the ``number``-th (from 0) occurrence of ``token``."""
        low, high = self._range(token, 0, self.tokens)
        if not 0 <= number < high - low:
            raise IndexError(number)
        at = low + number
        for plane in reversed(range(self.planes)):
            bit = token >> (self.planes - 1 - plane) & 1
            at = self._select(plane, bit, at - self._zeros[plane] if bit else at)
        return at

    def all_tokens(self) -> np.ndarray:
        """Every token id in order, plane by plane from the last."""
        values = np.zeros(self.tokens, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in reversed(range(self.planes)):
            above, zeros, ones = np.empty_like(values), 0, self._zeros[plane]
            for number in range(self._per_plane):
                bits = self._read_block(plane, number).view(bool)
                part = above[number * self._bits:(number + 1) * self._bits]
                unset, is_set = np.flatnonzero(~bits), np.flatnonzero(bits)
                part[unset] = values[zeros:zeros + len(unset)]
                part[is_set] = values[ones:ones + len(is_set)] | values.dtype.type(1 << (self.planes - 1 - plane))
                zeros, ones = zeros + len(unset), ones + len(is_set)
            values = above
        return values


def write_token_files(docs: DataFrame, folder: str, definition: str, end_token: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files under ``folder``; return the list of files.

    The result has (first_doc, name, n_tokens) per file; files follow each other in ascending
    order of doc_id. ``definition`` is a tokenizer file's text. Every text is followed by ``end_token``; NULL is an empty text. Rows without a doc_id have
    no place in the order and are left out; rows that repeat one follow each other by
    text. Other columns are ignored. A file counts only when the list names it, so what a
    lost or repeated task leaves behind is never read.
    """
    named = docs.select("doc_id", "text").where("doc_id is not null")
    total = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(definition), np.array([end_token], np.uint32)
        ids, counts, tokens = [], [], []
        for batch in batches:
            ids.append(batch.column("doc_id").to_numpy())
            for found in encoder.encode(texts(batch)):
                counts.append(len(found) + 1)
                tokens += [found, end]
        if not counts:
            return
        ids, tokens = np.concatenate(ids), np.concatenate(tokens)
        # Arrow keeps the memory of the texts' words for later use, and a Python worker outlives its task.
        del batch, found
        pa.default_memory_pool().release_unused()
        system, base = pafs.FileSystem.from_uri(folder)
        path = posixpath.join(base, f"tokens-{uuid.uuid4().hex}.wm")
        with system.open_output_stream(path) as out:
            out.write(pack(ids, np.array(counts), tokens))
        yield pa.RecordBatch.from_pydict({"first_doc": [int(ids[0])], "name": [posixpath.basename(path)],
                                          "n_tokens": [len(tokens)]})

    system, base = pafs.FileSystem.from_uri(folder)
    system.create_dir(base)
    shards = total // SHARD_BYTES + 1
    files = (named.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(save, "first_doc long, name string, n_tokens long"))
    return stored(files, "token-files", shards)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32) for every document of the listed files.

    ``start`` counts the ids of all documents before it; the checksum covers the
    document's ids as little-endian unsigned 32-bit integers.
    """
    def load(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = pafs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, start in zip(frame.name, frame.start):
                with system.open_input_file(posixpath.join(base, name)) as source:
                    shard = TokenFile(source)
                    data = memoryview(shard.all_tokens().astype("<u4").tobytes())
                ends = np.cumsum(shard.counts)
                sums = [zlib.crc32(data[4 * (end - count):4 * end]) for end, count in zip(ends, shard.counts)]
                yield pd.DataFrame({"doc_id": shard.doc_ids, "start": start + ends - shard.counts,
                                    "n_tokens": shard.counts, "ids_crc32": sums})

    before = F.sum("n_tokens").over(Window.orderBy("first_doc")) - F.col("n_tokens")
    placed = files.withColumn("start", before).select("name", "start")
    # A fixed number keeps adaptive execution from merging the short list of large files into one task.
    return placed.repartition(min(files.count(), READ_TASKS) or 1, "name").mapInPandas(load, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer_path: str | None = None, end_token: int = 1) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and describe every document as read back."""
    folder = run_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer_definition(tokenizer_path), end_token), folder)


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read from the files."""
    return token_files(spark.read.parquet(f"{folder}/documents.parquet"))
