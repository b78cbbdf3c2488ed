"""Language identification by prediction by partial matching.

One tree of byte contexts per language gives the exact number of bits that the
language's frozen statistics need for a text; the language with the shortest code
wins. A language that has not seen a context escapes to a shorter one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.context_trees import ContextTree, count_grams, frequent_contexts
from ledgerlake.llm.texts import Texts, add_text_columns
from ledgerlake.sources.io import Scratch

UNDETERMINED = "und"


def fit_languages(training: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  order: int = 3, min_share: float = 1e-5) -> ContextTree:
    """Context trees of every language in ``lang_col``, over all rows of
    ``training``. Rows without a text or a language teach nothing."""
    rows = training.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    with Scratch(training.sparkSession) as store:
        counts = frequent_contexts(store(count_grams(rows, text_col, lang_col, order), "language-grams"), order, min_share)
    return ContextTree(counts, sorted(counts["group"].unique()), order)


def predict_language(df: DataFrame, tree: ContextTree, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among the
    learned ones if all are equally likely beforehand.

    A text that is null, empty or without a letter gets ``und`` and 0, as does
    every text if no language was learned. Ties go to the language first in order.
    Input columns named ``lang_pred`` or ``score`` are replaced."""
    model = df.sparkSession.sparkContext.broadcast(tree)

    def start():
        tree = model.value

        def predict(column):
            known = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            if not tree.groups:
                return pa.array([UNDETERMINED] * len(column), pa.string()), pa.array(np.zeros(len(column)))
            bits = tree.bits(Texts(column))
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
            names = np.where(known, np.array(tree.groups, object)[best], UNDETERMINED)
            return pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))

        return predict

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_text_columns(df, text_col, fields, start)
