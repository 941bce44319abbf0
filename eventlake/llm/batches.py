"""Arrow helpers shared by the text operators: bounded slices of a task's rows, and their distinct words.

A word here is what lies between two spaces (U+0020). Most of a text consists of words that the same slice
holds many times, so work done once per distinct word and joined back by position is far cheaper than
the same work done per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Rows that a task hands to Python at a time where it holds whole texts. Spark's usual 10,000 take hundreds of MB
#: in its JVM and in Python.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Text bytes that one slice holds at most, unless a single text is longer.
SLICE_BYTES = 6 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a task's record batches into runs of rows with a bounded amount of text.

    Yields the rows and their texts, null texts as empty ones.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(text)).cast(pa.string()), "")
        total = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
        start = 0
        while start < len(texts):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def map_texts(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` in batches of ``BATCH_ROWS`` at most. Spark has one such limit, so it changes the session's."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, BATCH_ROWS)
    return docs.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose texts ``keep`` marks; it gets a slice's texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, text):
            yield rows.filter(pa.array(keep(texts), pa.bool_()))

    return map_texts(docs, run, docs.schema)


@dataclass
class Words:
    """The words of a slice: ``distinct`` ones, and per text the ``codes`` of its words in order.

    Text ``i`` owns ``codes[starts[i]:starts[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a number given per distinct word."""
        return segment_sums(per_word[self.codes], self.starts)


def split_words(texts: pa.Array) -> Words:
    parts = pc.split_pattern(texts, " ")
    starts = np.asarray(parts.offsets, dtype=np.int64)
    table = parts.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    return Words(table.dictionary, np.asarray(table.indices), starts - starts[0])


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values[starts[i]:starts[i + 1]]``; empty segments give zero."""
    running = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return running[starts[1:]] - running[starts[:-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def binary_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per segment of a flat array, sharing its memory."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
