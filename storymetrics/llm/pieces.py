"""SentencePiece encoding that keeps, for every piece, its byte span in the original text.

The text is normalised by longest prefix match in the model's compiled
character map while each normalised byte records the source bytes it came
from. Pieces lie end to end on the normalised text, so their lengths project
them back onto the original.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storymetrics.llm.tables import read_corpus

SPACE, MARK = b" ", "▁".encode()
ENCODED = "ids array<int>, starts array<int>, ends array<int>, decoded string"


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 prefixes and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size :]

    @staticmethod
    def offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """The longest prefix of ``text[at:]`` in the map, as its length and replacement."""
        found, node = None, self.offset(self.units[0])
        for n in range(at, len(text)):
            node ^= text[n]
            if node >= len(self.units) or (unit := self.units[node]) & 0x800000FF != text[n]:
                break
            node ^= self.offset(unit)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                found = n + 1 - at, self.texts[start : self.texts.index(b"\0", start)]
        return found


class Normalizer:
    """Normalised text with the source span of each of its bytes, as the model's settings ask."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.dummy, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = MARK if spec.escape_whitespaces else SPACE

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised bytes, and for each of them where its source begins and ends in ``text``."""
        if not self.map and not self.trim:
            source = np.frombuffer(text, np.uint8)
            width = np.where(source == 32, len(self.space), 1)
            begin = np.repeat(np.arange(len(text)), width)
            lead = len(self.space) * bool(self.dummy and text)
            pad = np.zeros(lead, begin.dtype)
            return self.space * bool(lead) + text.replace(SPACE, self.space), np.concatenate([pad, begin]), np.concatenate([pad, begin + 1])
        out, begin, end = [], [], []

        def put(piece: bytes, a: int, b: int) -> None:
            out.append(piece)
            begin.extend([a] * len(piece))
            end.extend([b] * len(piece))

        at, after_space = 0, self.trim
        while at < len(text):
            size, piece = self.map and self.map.longest(text, at) or self.character(text, at)
            if self.trim:
                if after_space:
                    piece = piece.lstrip(SPACE)
                after_space = piece.endswith(SPACE) if piece else after_space
            if piece:
                if not out and self.dummy:
                    put(self.space, at, at)
                put(piece.replace(SPACE, self.space), at, at + size)
            at += size
        joined = b"".join(out)
        while self.trim and joined.endswith(self.space):
            joined = joined[: -len(self.space)]
        return joined, np.array(begin[: len(joined)], np.int64), np.array(end[: len(joined)], np.int64)

    @staticmethod
    def character(text: bytes, at: int) -> tuple[int, bytes]:
        lead = text[at]
        size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return size, text[at : at + size]


class Encoder:
    """One loaded model: its processor, normaliser and the length of each piece on the normalised text."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = Normalizer(proto.normalizer_spec)
        single_byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.length = np.array([1 if p.type == single_byte else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = self.processor.unk_id()

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece begins and ends in the UTF-8 bytes of ``text``."""
        normal, begin, end = self.normalize(text.encode())
        length = self.length[ids] if ids else np.zeros(0, np.int64)
        if self.unknown in ids:
            length = np.array([len(p.encode()) for p in self.processor.encode(text, out_type=str)])
        stop = np.cumsum(length)
        if len(ids) and stop[-1] != len(normal):
            raise ValueError("the pieces don't cover the normalised text")
        return begin[stop - length], end[stop - 1]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", batch_bytes: int = 1 << 20) -> DataFrame:
    """One row per row of ``docs``: the identifier, ids, starts, ends and decoded.

    ids are those of the sentencepiece library for the whole text, without
    begin or end ids; starts and ends are byte positions in the text's UTF-8
    form; decoded is the library's decoding of ids. A null text counts as
    empty and has no pieces. ``model_path`` is read once, where the job is
    planned, and the model (at most a few megabytes) is sent to the executors.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"`{id_column}` {dict(docs.dtypes)[id_column]}, {ENCODED}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            first = 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and size < batch_bytes:
                    size += len(texts[last])
                    last += 1
                part = texts[first:last]
                ids = own.processor.encode(part, num_threads=1)
                starts, ends = zip(*map(own.spans, part, ids), strict=True)
                lists = [lists_of(x) for x in ([np.array(i, np.int32) for i in ids], starts, ends)]
                decoded = pa.array(own.processor.decode(ids, num_threads=1), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *lists, decoded], names=[id_column, "ids", "starts", "ends", "decoded"])
                first = last

    return docs.select(id_column, text_column).mapInArrow(encode, schema)


def lists_of(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's pieces and of their decoding, and how many of its bytes the pieces span."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_corpus(spark, data_dir), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("ends"), F.lit(0)).cast("long").alias("n_bytes"),
    )
