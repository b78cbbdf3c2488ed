"""Token ids of whole texts under a tokenizer whose tokens never cross white space.

Each task encodes every distinct word once and joins the ids back in the texts' order."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ledgerlake.llm.texts import runs

#: A worker empties its table of words when their bytes and ids exceed this.
TABLE_BYTES = 240_000_000
#: Longer words are encoded each time and not kept.
KEPT_WORD_BYTES = 64
#: About what an entry takes beside its word and ids.
ENTRY_BYTES = 150
#: Signs that start a token in any case after a letter or digit. The others may belong to
#: a contraction or a special token.
SIGNS = string.punctuation.replace("'", "").replace(">", "").encode()


class WordTable(dict):
    """Ids of words, as bytes of ``dtype`` numbers, worked out when first asked for."""

    def __init__(self, tokenizer: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer, self.letters = Tokenizer.from_str(tokenizer), for_letters(tokenizer)
        self.dtype, self.bytes = dtype, 0

    def __missing__(self, word: bytes) -> bytes:
        stem, lower = word.rstrip(SIGNS), word.lower()
        if stem != word and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        elif self.letters is None or not word.isalpha():
            ids = self.ids_of(self.tokenizer, word)
        else:
            ids = self.ids_of(self.letters, word) if word == lower else self[lower]
        if len(word) <= KEPT_WORD_BYTES:
            if self.bytes > TABLE_BYTES:
                self.clear()
                self.bytes = 0
            self[word] = ids
            self.bytes += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def ids_of(self, tokenizer: Tokenizer, word: bytes) -> bytes:
        return np.array(tokenizer.encode(word.decode(), add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text. Words end at spaces and the control characters 9 to 13."""
        return b"".join(map(self.__getitem__, text.encode().split()))


def for_letters(tokenizer: str) -> Tokenizer | None:
    """A tokenizer for words of the letters a-z alone, without the steps that leave these
    as they are. None if the full one changes such words or tells A-Z from them."""
    full, alphabet = Tokenizer.from_str(tokenizer), string.ascii_lowercase
    split = full.pre_tokenizer.pre_tokenize_str(alphabet) if full.pre_tokenizer else None
    if not full.normalizer or full.normalizer.normalize_str(alphabet.upper() + alphabet) != alphabet * 2 or split != [(alphabet, (0, len(alphabet)))]:
        return None
    full.normalizer, full.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.Sequence([])
    return full


@lru_cache(maxsize=1)
def word_table(tokenizer: str, dtype: str) -> WordTable:
    """The table of this worker; its later tasks find what earlier ones encoded."""
    return WordTable(tokenizer, dtype)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_type(tokenizer: str) -> str:
    """The smallest number type that holds all ids."""
    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def encode_queued(df: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(doc_id, source, tokens, doc_tokens, part, queued) for every row.

    ``tokens`` holds the text's ids and then ``end_id`` as numbers of ``id_type``; a
    null or empty text has the end alone. ``queued`` counts the tokens that the rows of
    the same source before this one, in the same input ``part``, hold."""
    shared, dtype = df.sparkSession.sparkContext.broadcast(tokenizer), id_type(tokenizer)
    rows = df.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(
        "source string, tokens binary, doc_tokens long, part int, queued long").fields])

    def run(batches):
        table, part, sent = word_table(shared.value, dtype), TaskContext.get().partitionId(), {}
        end = np.array([end_id], dtype).tobytes()
        for batch in batches:
            for piece in runs(batch, 2):
                tokens = [table.encode(text or "") + end for text in piece.column(2).to_pylist()]
                counts = [len(t) // len(end) for t in tokens]
                queued = []
                for source, count in zip(piece.column(1).to_pylist(), counts):
                    queued.append(sent.get(source, 0))
                    sent[source] = queued[-1] + count
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), piece.column(1), pa.array(tokens, pa.binary()), pa.array(counts, pa.int64()),
                    pa.array([part] * len(counts), pa.int32()), pa.array(queued, pa.int64())], names=schema.names)

    return rows.mapInArrow(run, schema)
