"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces are placed longest first. Among the open
sequences that can take a piece under every constraint, it goes to the one
whose weighted residual is smallest afterwards. Pieces are dealt evenly over
tasks of a fixed number of pieces, so no task grows with the corpus, and the
price is one partly filled sequence for each task.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.llm.tables import read_corpus, stored

PIECES = "piece int, start long, length long, ids_crc32 long"


#: Texts that the tokenizer changes in nothing but case: Latin letters, and signs without another normal form.
PLAIN = re.compile("[\0-\x1b -\u017f\u2010-\u2027\u2030-\u205e\u20ac]*")
LETTER, DIGIT, BLANK = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
#: The runs that the tokenizer encodes one by one, for lower-case text of PLAIN characters.
RUNS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^{BLANK}{LETTER}{DIGIT}]+")


class Remembered(dict):
    """Results of ``find``, in two generations of about ``most``.

    A key that is used moves to the younger one, so common keys stay and rare
    ones are forgotten.
    """

    def __init__(self, find: Callable[[str], bytes], most: int = 400_000):
        self.find, self.most, self.older = find, most, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        self[key] = found = self.find(key) if found is None else found
        return found

    def age(self) -> None:
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()


class TokenIds:
    """Token ids of whole texts as little-endian bytes, as the tokenizer gives them.

    Words are looked up in lower case. A new word is cut into its runs of
    letters and of signs, and only a new run goes through the tokenizer's model.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write each byte as one printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}
        self.runs = Remembered(self.run)
        self.words = Remembered(lambda word: b"".join(map(self.runs.__getitem__, RUNS.findall(word))))

    def run(self, run: str) -> bytes:
        written = run if run.isascii() and run.isalpha() else run.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(written)], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids of a text. One with unusual characters takes the tokenizer's own, slower way."""
        self.runs.age()
        self.words.age()
        if PLAIN.fullmatch(text) and not any(a in text for a in self.added):
            return b"".join(map(self.words.__getitem__, text.lower().split()))
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def token_ids(tokenizer: str) -> TokenIds:
    """One for each Python worker, so later tasks know the words of earlier ones."""
    return TokenIds(tokenizer)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of each document: the identifier, piece, start, length and ids_crc32.

    A document is the ids of its whole text followed by ``end_id``; a null text
    counts as empty. Only documents longer than ``capacity`` are cut, into
    pieces of that length and a last one that may be shorter.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = dict(docs.dtypes)[id_column]
    end, width = np.array([end_id], "<u4").tobytes(), capacity * 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = token_ids(tokenizer.value)
        for batch in batches:
            rows = []
            for row, ids in enumerate(encode(t or "") + end for t in batch.column(1).to_pylist()):
                rows += [(row, at // width, at // 4, min(width, len(ids) - at) // 4, zlib.crc32(ids[at : at + width])) for at in range(0, len(ids), width)]
            if rows:
                row, *columns = zip(*rows, strict=True)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    names=[id_column, "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(id_column, text_column).mapInArrow(cut, f"`{id_column}` {kind}, {PIECES}")


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece, placed longest first.

    A piece that exceeds a capacity on its own gets a bin of its own.
    """
    size = np.array(capacities, float)
    scale = np.sqrt(np.array(weights, float)) / size
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, name, opened, n = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64), 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        if i == order[0] or n >= 64 and n % 64 == 0:
            # Bins too full for the shortest piece are closed.
            open_ = np.flatnonzero(left[:n, 0] >= lengths[order[-1]])
            left[: len(open_)], name[: len(open_)] = left[open_], name[open_]
            n = len(open_)
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        rest = left[:n] - need
        fits = np.flatnonzero((rest >= 0).all(axis=1))
        if len(fits):
            b = fits[np.square(rest[fits] * scale).sum(axis=1).argmin()]
        else:
            b, n = n, n + 1
            left[b], name[b], opened = size, opened, opened + 1
        bins[i], offsets[i] = name[b], size[0] - left[b, 0]
        left[b] -= need
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    most_documents: int | None = None,
    most_attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
    task_pieces: int = 10_000,
) -> DataFrame:
    """``pieces`` with sequence_id and offset (tokens before the piece in its sequence).

    ``pieces`` has a column length of at most ``capacity``. Without
    ``most_documents`` and ``most_attention`` only the tokens bind, which gives
    the fewest sequences. ``weights`` are those of tokens, documents and
    attention in the residual norm. ``task_pieces`` are packed together.
    """
    rows = stored(pieces.withColumn("row_", F.monotonically_increasing_id()), "pieces")
    tasks = max(1, -(-rows.count() // task_pieces))
    capacities = (capacity, most_documents or capacity, most_attention or float(capacity) ** 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        table = pa.Table.from_batches(own)
        bins, offsets = best_fit(table.column("length").to_numpy(), capacities, weights)
        # A sequence is named by the smallest row in it, which no other task has.
        row = table.column("row_").to_numpy()
        names = np.full(bins.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(names, bins, row)
        yield from table.drop_columns("row_").append_column("sequence_id", pa.array(names[bins])).append_column("offset", pa.array(offsets)).to_batches(10_000)

    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return rows.repartition(tasks, "row_").mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(tokenize_pieces(docs, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into sequences."""
    return pack_documents(read_corpus(spark, data_dir))
