"""Answer questions in bulk from their retrieved context.

A generator is built once per task by a factory and called on batches of
(question, context) pairs. The offline default is extractive: it returns the
context sentence sharing the most words with the question, so answers are
deterministic and grounded in the retrieved pages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_WORD = re.compile(r"\w+", re.UNICODE)
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


class ExtractiveAnswerer:
    """Picks the context sentence with the largest word overlap with the question."""

    name = "extractive-overlap"

    def answer(self, questions: list[str], contexts: list[str]) -> list[str | None]:
        """One answer (or None) per question, from its context."""
        out = []
        for question, context in zip(questions, contexts):
            words = set(_WORD.findall((question or "").lower()))
            best, best_score = None, 0
            for sentence in _SENTENCE.split(context or ""):
                sentence = sentence.strip()
                score = len(words & set(_WORD.findall(sentence.lower())))
                if sentence and score > best_score:
                    best, best_score = sentence, score
            out.append(best)
        return out


GeneratorFactory = Callable[[], object]


def generate_answers(contexts: DataFrame, factory: GeneratorFactory = ExtractiveAnswerer) -> DataFrame:
    """Fill ``answer`` for rows of (query_id, question, chunk_ids, sources, context)."""
    schema = T.StructType(
        [
            T.StructField("query_id", T.LongType()),
            T.StructField("question", T.StringType()),
            T.StructField("chunk_ids", T.ArrayType(T.StringType())),
            T.StructField("sources", T.ArrayType(T.StringType())),
            T.StructField("context", T.StringType()),
            T.StructField("answer", T.StringType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for pdf in batches:
            pdf = pdf.copy()
            pdf["answer"] = model.answer(pdf["question"].tolist(), pdf["context"].tolist())
            yield pdf[[f.name for f in schema.fields]]

    cols = ["query_id", "question", "chunk_ids", "sources", "context"]
    return contexts.select(*cols).mapInPandas(run, schema)
