"""Token counts of the sections of a document.

A document is encoded once and whole, because encoding its sections one by
one would give other tokens.  The tokens' character spans are then joined with
the sections' spans.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelforge.llm.arrow import slices
from panelforge.llm.tokens import PIECE, PieceCache, load_tokenizer, tokenizer_file
from panelforge.sources.tables import read_table


class SpanCache(PieceCache):
    """Character spans of a piece's tokens, as pairs of 32-bit integers."""

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = load_tokenizer(spec)

    def value(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).offsets, "<i4").tobytes()


@functools.lru_cache(maxsize=2)
def _span_cache(spec: str) -> SpanCache:
    return SpanCache(spec)


def token_spans(tokenizer: str, text: str) -> np.ndarray:
    """(first character, end) of each token of ``text``, in order."""
    pieces = PIECE.findall(text)
    spans = list(map(_span_cache(tokenizer).__getitem__, pieces))
    at = np.zeros(len(pieces), np.int64)
    np.cumsum([len(p) for p in pieces[:-1]], out=at[1:])
    tokens = np.fromiter(map(len, spans), np.int64, len(spans)) // 8
    return np.frombuffer(b"".join(spans), "<i4").reshape(-1, 2) + np.repeat(at, tokens)[:, None]


def line_starts(text: str) -> list[int]:
    """Where each line begins; a line includes its line break."""
    starts, at = [0], text.find("\n") + 1
    while 0 < at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return starts


def attribute(spans: np.ndarray, starts: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section, for sections that begin at ``starts`` and touch each other.

    A token that crosses a boundary belongs to the section of its first
    character (``first``), or of its last one (``last``).
    """
    where = spans[:, 0] if rule == "first" else np.maximum(spans[:, 1] - 1, spans[:, 0])
    return np.bincount(np.searchsorted(starts, where, side="right") - 1, minlength=len(starts))


def section_token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                         sections: Callable[[str], list[int]] = line_starts, rule: str = "first") -> DataFrame:
    """(id, section, start, end, n_tokens) of every section of every row's text.

    ``sections`` gives the ascending starts of a text's sections, the first
    being 0.  Counts of a document's sections add up to its token count.  A
    null or empty text has one empty section.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField("section", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, numbers, starts, ends, tokens = [], [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                text = text or ""
                at = np.array(sections(text), np.int64)
                rows.append(np.full(len(at), i))
                numbers.append(np.arange(len(at)))
                starts.append(at)
                ends.append(np.r_[at[1:], len(text)])
                tokens.append(attribute(token_spans(tokenizer, text), at, rule))
            if rows:
                join = lambda parts, kind: pa.array(np.concatenate(parts), kind)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(join(rows, pa.int64())), join(numbers, pa.int32()),
                    join(starts, pa.int64()), join(ends, pa.int64()), join(tokens, pa.int64())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(count, schema)


def document_line_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of every stored document."""
    return section_token_counts(read_table(spark, root, "documents"),
                                tokenizer or tokenizer_file("byte_bpe_50k.json"))
