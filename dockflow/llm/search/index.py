"""A document-partitioned inverted index.

Each task indexes its own documents, a few megabytes at a time, into *segments*. Building therefore
needs no shuffle, and even a term found in every document has only one short posting list per segment.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockflow.llm.documents import select_text_bytes
from dockflow.llm.kernels import arrays, varints
from dockflow.llm.kernels.words import find_word_spans
from dockflow.llm.staging import write_staged
from dockflow.storage.folders import glob_literal

SEGMENT_BYTES = 4 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_NORMALISATION_TABLE = re.sub(
    f"[{_SEPARATORS}]".encode(), b" ", bytes(range(256)).lower()
)

# A single pass writes two row types per segment: posting lists, and one row of document metadata.
_INDEX_SCHEMA = """segment binary, term binary, df long, documents binary, counts binary,
    n_documents long, n_terms long, doc_ids array<long>, lengths array<long>"""


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index stored as segment directories. Paths from several builds can be combined."""

    spark: SparkSession
    paths: tuple[str, ...]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        output_dir: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "LexicalIndex":
        """Index all terms of all texts. Each row is a separate document, including duplicates.

        Args:
            output_dir: Directory to store the index in. Defaults to scratch storage.
            segment_bytes: Bytes of text that a task indexes at once. Memory use is about 10 times
                this value or 10 times the longest text, whichever is larger.
        """
        spark_schema = StructType.fromDDL(_INDEX_SCHEMA)
        arrow_schema = to_arrow_schema(spark_schema)

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_bytes(batches, segment_bytes):
                segment_id = uuid4().bytes
                for rows in _build_segment(batch):
                    rows = rows.append_column(
                        "segment", pa.repeat(segment_id, len(rows))
                    )
                    columns_by_name = dict(zip(rows.column_names, rows.columns))
                    columns = [
                        columns_by_name.get(f.name, pa.nulls(len(rows), f.type))
                        for f in arrow_schema
                    ]
                    yield pa.record_batch(columns, arrow_schema)

        rows = (
            select_text_bytes(docs)
            .select("doc_id", "text")
            .mapInArrow(build_segments, spark_schema)
        )
        return cls(docs.sparkSession, (write_staged(rows, output_dir),))

    @property
    def postings(self) -> DataFrame:
        """One row per ``segment`` and ``term``, with its document frequency in the segment (``df``),
        packed segment-local document numbers (``documents``) and term frequencies (``counts``).
        """
        return self._rows_with("term").select(
            "segment", "term", "df", "documents", "counts"
        )

    @property
    def segments(self) -> DataFrame:
        """One row per ``segment``, with its number of documents that have terms (``n_documents``),
        total term count (``n_terms``), and the ``doc_ids`` and ``lengths`` (in terms) of all documents.
        """
        columns = "segment", "n_documents", "n_terms", "doc_ids", "lengths"
        return self._rows_with("n_terms").select(*columns)

    def _rows_with(self, column: str) -> DataFrame:
        rows = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            *map(glob_literal, self.paths)
        )
        return rows.where(F.col(column).isNotNull())


def extract_terms(text: Column) -> Column:
    """Tokenize a text column into terms, using the same normalisation as the index."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0).cast(
        "array<binary>"
    )


def _build_segment(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, text_offsets = arrays.binary_to_ragged(batch["text"])
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    starts, ends = find_word_spans(data, text_offsets)
    tokens = arrays.ragged_to_binary(
        data[data != ord(" ")], arrays.lengths_to_offsets(ends - starts)
    )
    terms = pc.dictionary_encode(tokens)
    doc_offsets = np.searchsorted(starts, text_offsets)

    term_doc_keys = terms.indices.to_numpy().astype(
        np.int64
    ) << 32 | arrays.offsets_to_row_indices(doc_offsets)
    postings, counts = np.unique(term_doc_keys, return_counts=True)
    posting_offsets = arrays.find_run_offsets(postings >> 32)
    yield pa.record_batch(
        {
            "term": terms.dictionary,
            "df": np.diff(posting_offsets),
            "documents": varints.pack_sorted(postings & 0xFFFFFFFF, posting_offsets),
            "counts": varints.pack(counts, posting_offsets),
        }
    )
    lengths = np.diff(doc_offsets)
    yield pa.record_batch(
        {
            "n_documents": [np.count_nonzero(lengths)],
            "n_terms": [len(starts)],
            "doc_ids": [batch["doc_id"].to_numpy()],
            "lengths": [lengths],
        }
    )
