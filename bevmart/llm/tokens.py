"""Encode documents to token ids, and keep the ids in compressed files.

Documents are sorted by id over the whole corpus. Each task encodes its part
and writes files of consecutive documents, compressed by a grammar of their
own (see ``repair``). A file names its place in the order, so the position of
every document in the stream of all ids follows from the files alone.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bevmart.llm import repair
from bevmart.llm.common import stored, write_files
from bevmart.runtime import fresh_folder

# Ids after which a file is closed, and characters that are encoded at a time. A document is never cut.
FILE_IDS, STEP_CHARS = 4_000_000, 8_000_000
# Parts of words whose ids a worker remembers, about 200 bytes each.
KNOWN_PIECES = 1_500_000


# What a byte-level tokenizer never joins to its neighbours: letters, digits and signs, each with the blank before them,
# and a single line feed.
_PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-&(-/:-@\[-`{-~]+|\n")
_WORD = re.compile(r" ?\S+").fullmatch


_MAY_BE_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


def _pieces(word: str) -> list[str]:
    """Parts of a word that can be encoded by themselves; the whole word if it holds anything unusual."""
    found = _PIECE.findall(word)
    return found if "\n\n" not in word and len("".join(found)) == len(word) else [word]


def _cuts(text: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text begin a word: blanks, stops behind an ASCII letter or digit, and single line feeds and what follows them."""
    seen = np.zeros(256, dtype=np.uint8)  # 1 letter or digit, 2 stop, 3 other visible sign
    seen[33:127] = 3
    seen[list(b".,;:!?")] = 2
    seen[[c for c in range(128) if chr(c).isalnum()]] = 1
    kind = seen[text]
    cuts = text == 32
    cuts[1:] |= (kind[1:] == 2) & (kind[:-1] == 1)
    lines = np.flatnonzero(text[1:-1] == 10) + 1
    lines = lines[(kind[lines - 1] > 0) & (kind[lines + 1] > 0)]
    cuts[lines] = cuts[lines + 1] = True
    return cuts


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer starts a new piece at every single blank between two other
    characters, so a text's ids are those of its words (each with the blank
    before it) in a row. Words are cut further, so that one with a stop behind it
    is not a new one. Texts in which white space follows a blank, or that hold a
    control string of the tokenizer, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ids = max(vocabulary.values()) + 1
        if self.ids > repair.SYMBOLS:
            raise ValueError("the vocabulary has too many ids for two bytes")
        self.opens = np.zeros(self.ids, dtype=bool)  # ids that begin with a blank, which is written as the letter below
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.line_feed = self._encode("\n")
        self.controls = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = re.compile("|".join([r" \s", *map(re.escape, self.controls)])).search
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u2")

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, many in one text: those with a blank before them in a row, others in lines of their own."""
        joined = [p for p in pieces if p[1:].isalpha() or _WORD(p)]
        alone = set(pieces).difference(joined)
        for between, group in ((b"", [p for p in joined if p[0] == " "]), (b"\n", [p for p in joined if p[0] != " "])):
            for at in range(0, len(group), 20_000):
                part = group[at:at + 20_000]
                ids = self._encode(between.decode().join(part))
                if between:
                    ends = np.append(np.flatnonzero(ids == self.line_feed[0]), len(ids))
                    starts = np.append(0, ends[:-1] + 1)
                else:
                    starts = np.flatnonzero(self.opens[ids])
                    ends = np.append(starts[1:], len(ids))
                if len(starts) != len(part):
                    alone.update(part)
                    continue
                content = ids.tobytes()
                self.known.update(zip(part, [content[a:b] for a, b in zip((starts * 2).tolist(), (ends * 2).tolist())]))
        self.known.update((p, self._encode(p).tobytes()) for p in alone)

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        get = self.known.get
        found = list(map(get, words))
        new = [n for n, ids in enumerate(found) if ids is None]
        self._learn([words[n] for n in new if words[n][1:].isalpha()])  # most are one piece
        new = [n for n in new if words[n] not in self.known]
        parts = [_pieces(words[n]) for n in new]
        self._learn(list({p for of in parts for p in of}.difference(self.known)))
        self.known.update((words[n], b"".join(map(get, of))) for n, of in zip(new, parts) if len(of) > 1)
        return [get(word) if ids is None else ids for word, ids in zip(words, found)]

    def _suspects(self, content: bytes, starts: np.ndarray) -> list[int]:
        """The few texts that may be ``odd``, found in all at once: white space begins with a low byte or one of four others."""
        if any(control.encode() in content for control in self.controls):
            return list(range(len(starts) - 1))
        letters = np.frombuffer(content, np.uint8)
        blanks = np.flatnonzero(letters[:-1] == 32)
        blanks = blanks[_MAY_BE_SPACE[letters[blanks + 1]]]
        return np.unique(np.searchsorted(starts, blanks, side="right") - 1).tolist()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, two bytes each."""
        plain = [text.encode() for text in texts]
        content, starts = b"".join(plain), np.cumsum([0, *map(len, plain)])
        whole = {n: self._encode(texts[n]).tobytes() for n in self._suspects(content, starts) if self.odd(texts[n])}
        if whole:
            plain = [b"" if n in whole else text for n, text in enumerate(plain)]
            content, starts = b"".join(plain), np.cumsum([0, *map(len, plain)])
        if not content:
            return [whole.get(n, b"") for n in range(len(texts))]
        cuts = _cuts(np.frombuffer(content, np.uint8))
        cuts[starts[starts < len(content)]] = True
        places = np.append(np.flatnonzero(cuts), len(content))
        words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(content)).dictionary_encode()
        found, number = self._words(words.dictionary.to_pylist()), words.indices.to_numpy()

        size = np.fromiter(map(len, found), np.int32, len(found)) // 2
        first = np.cumsum(size, dtype=np.int32) - size
        sizes = size[number]
        ends = np.cumsum(sizes, dtype=np.int32)
        ids = np.frombuffer(b"".join(found), "<u2")[np.repeat(first[number] - ends + sizes, sizes) + np.arange(ends[-1], dtype=np.int32)].tobytes()
        bounds = (np.append(0, ends)[np.searchsorted(places, starts)] * 2).tolist()
        if len(self.known) > KNOWN_PIECES:
            self.known = dict(itertools.islice(self.known.items(), KNOWN_PIECES // 2))  # the pieces met first are the common ones
        return [whole[n] if n in whole else ids[a:b] for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """This worker's encoder; it stays from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, close it with the id ``end``, and write all ids below ``folder`` in order of document ids.

    ``tokenizer`` is the path of a byte-level tokenizer's file, on every
    worker. A null text is empty. Null ids come first; repeated rows follow one
    another. Other columns are not read; an empty table writes no ids.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = rows.select(F.col("doc_id").cast("string").alias("doc_id"), "text")

    def files(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        names, texts, chars = [], [], 0
        held: list[bytes] = []

        def encode() -> None:
            nonlocal texts, chars
            held.extend(encoder.encode(texts))
            texts, chars = [], 0

        def content() -> pd.DataFrame:
            nonlocal names, held, number
            closing = struct.pack("<H", end)
            sizes = np.array([len(x) // 2 + 1 for x in held], dtype=np.int64)
            tokens = np.frombuffer(b"".join([x + closing for x in held]), dtype="<u2")
            packed = repair.pack(tokens, sizes, encoder.ids, end)
            made = repair.to_bytes(packed, {"part": part, "number": number, "documents": names})
            names, held, number = [], [], number + 1
            return pd.DataFrame({"content": [made]})

        for frame in frames:
            for name, text in zip(frame["doc_id"].tolist(), frame["text"].tolist()):
                names.append(name)
                texts.append(text)
                chars += len(text)
                if chars >= STEP_CHARS:
                    encode()
                    if sum(map(len, held)) >= 2 * FILE_IDS:
                        yield content()
        encode()
        if names:
            yield content()

    write_files(rows.mapInPandas(files, "content binary"), folder, repair.MAGIC)


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every document below ``folder``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id; ``ids_crc32`` is the checksum of its ids as little-endian
    unsigned numbers of four bytes. All come from decoding the files.
    """

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                packed, head = repair.from_bytes(content)
                sums, sizes, at = [], [], 0
                for step in np.array_split(packed.doc_symbols, len(packed.symbols) // 1_000_000 + 1):
                    ids = packed.expand(at, at + int(step.sum())).astype("<u4")
                    first = 0
                    for last in _document_ends(packed, ids, len(sizes), len(step)):
                        sums.append(zlib.crc32(ids[first:last]))
                        sizes.append(last - first)
                        first = last
                    at += int(step.sum())
                yield pd.DataFrame({
                    "part": head["part"], "number": head["number"], "doc_id": head["documents"],
                    "start": np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": sums})

    def _document_ends(packed: repair.Packed, ids: np.ndarray, done: int, count: int) -> list[int]:
        ends = np.cumsum(packed.doc_ids[done:done + count])
        if count and ends[-1] != len(ids):
            raise ValueError("a file of packed token ids is damaged")
        return ends.tolist()

    content = spark.read.format("binaryFile").load(folder).select("content")
    found = stored(content.mapInPandas(documents, "part int, number int, doc_id string, start long, n_tokens long, ids_crc32 long"), "token-counts")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("n")).select(  # one row for each file
        "part", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return found.join(files, ["part", "number"]).select(
        F.col("doc_id").cast(id_type), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def encoded(docs: DataFrame, tokenizer: str, end: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as token files to a fresh shared folder and return what ``read_token_files`` finds there."""
    folder = fresh_folder(docs.sparkSession, "token-ids")
    write_token_files(docs, folder, tokenizer, end, id_col, text_col)
    return read_token_files(docs.sparkSession, folder, docs.schema[id_col].dataType.simpleString())
