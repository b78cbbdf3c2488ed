"""SentencePiece encoding through a table of distinct chunks.

If no piece has a white-space marker after another character, a text falls into
chunks, each some markers and what follows up to the next, that are segmented
independently. Each task encodes every distinct chunk once and joins the ids back by
position. The ids equal those of the model applied to the whole text."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from ledgerlake.llm.texts import add_text_columns, without

MARKER = "▁"
BY_WORD, WHOLE = re.compile(f"{MARKER}+[^{MARKER}]*"), re.compile("(?s).+")
#: A worker empties its table when it holds so many chunks.
TABLE_CHUNKS = 600_000


class ChunkTable:
    """Ids of distinct chunks. Chunks are kept without their first marker."""

    def __init__(self, model: bytes):
        # The marker before the first word is already in its chunk.
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec.normalizer_spec.add_dummy_prefix = False
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.pattern = chunk_pattern(model)
        self.ids: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        if text[:1] != " " and "  " not in text and MARKER not in text and self.pattern is BY_WORD:
            return text.split(" ") if text else []
        return [c[1:] for c in self.pattern.findall(MARKER + text.replace(" ", MARKER))] if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        split = [self.chunks(t) for t in texts]
        if len(self.ids) > TABLE_CHUNKS:
            self.ids.clear()
        new = list(set().union(*split).difference(self.ids))
        for chunk, ids in zip(new, self.processor.encode([MARKER + c for c in new], num_threads=1)):
            self.ids[chunk] = array("i", ids).tobytes()
        return [b"".join(map(self.ids.__getitem__, chunks)) for chunks in split]


@lru_cache(maxsize=1)
def chunk_table(model: bytes) -> ChunkTable:
    """The table of this worker; its later tasks find what earlier ones segmented."""
    return ChunkTable(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def chunk_pattern(model: bytes) -> re.Pattern:
    """What to cut marked texts into: whole texts if a piece spans the start of a word."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    spans = re.compile(f"[^{MARKER}]{MARKER}")
    if any(spans.search(processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        return WHOLE
    return BY_WORD


def encode_texts(df: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of each whole text, without begin or end ids.

    For models that keep white space and characters as they are and put a marker
    before a text. A null or empty text has no ids. An input column named ``ids`` is
    replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        table = chunk_table(shared.value)

        def encode(column):
            found = table.encode([text or "" for text in column.to_pylist()])
            ends = np.append(0, np.cumsum([len(x) // 4 for x in found]))
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))]

        return encode

    return add_text_columns(df, text_col, [T.StructField("ids", T.ArrayType(T.IntegerType()))], start)


def decode_ids(df: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null or no ids give an empty text.
    An input column named ``decoded`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    df = without(df, ["decoded"])
    ids_at = df.columns.index(ids_col)
    schema = T.StructType([*df.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches):
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else "" for ids in part.column(ids_at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return df.mapInArrow(run, schema)
