"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with
the schema unchanged. `run` checkpoints each result to shared storage as Parquet and reads it back
for the next stage, so losing an executor recomputes at most part of one stage. A stage's other
scratch files can be deleted as soon as it finishes.

Edge cases are handled as described in `dockflow.llm`: rows without an id are dropped, null text is
treated as empty, extra columns pass through regardless of name, and empty input gives empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from dockflow.llm.documents import filter_kept_documents
from dockflow.llm.exact_dedup import find_exact_copies
from dockflow.llm.language_id import filter_by_language, learn_profiles
from dockflow.llm.mixing import cyclic_weights, mix_sources
from dockflow.llm.near_dedup.components import find_near_copies
from dockflow.llm.packing import pack_documents
from dockflow.llm.queries import END_OF_DOCUMENT_ID, SOURCE_WEIGHTS, TOKENIZER_FILE
from dockflow.llm.staging import stage
from dockflow.llm.tokenizing import tokenizer_file
from dockflow.session import build_session
from dockflow.storage.scratch import new_scratch_path, scratch_job


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    Rows with a null ``lang`` are classified like any other. Duplicate rows are all kept or all
    dropped.
    """
    return filter_by_language(docs, learn_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return filter_kept_documents(find_exact_copies(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per cluster linked by 80% five-word shingle overlap."""
    return filter_kept_documents(find_near_copies(docs), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight, up to the total word count of the input.

    Each document appears zero to three times and keeps its id. Documents without words are never
    sampled, and duplicate rows count as one document. Ties in finish time are broken by source,
    then id.

    Each partition is a random shard of the mix, sorted in mix order. Ordering across partitions is
    undefined, since it would be lost when the files are read back.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).shards_of(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its chunks with ids and positions.

    Each partition is packed in read order, and its sequences are numbered as they are closed. When
    several windows fit a chunk equally well, the fullest is chosen, then the oldest.
    """
    return pack_documents(docs, tokenizer_file(TOKENIZER_FILE), END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in turn to ``documents.parquet`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_name, apply_stage in STAGES:
        output_path = new_scratch_path(spark, stage_name)
        with scratch_job(spark, stage_name):
            docs = stage(apply_stage(spark, docs, sf_dir), output_path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write the pieces to")
    options = parser.parse_args()
    with scratch_job(session := build_session(), "corpus"):
        run(session, options.tables).write.parquet(options.output)
