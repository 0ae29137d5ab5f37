"""Tests for the operators' session requirements and recovery from task failures."""

import re
from functools import partial

import pytest
from pyspark import TaskContext

from dockflow.llm import staging
from dockflow.llm.exact_dedup import find_exact_copies
from dockflow.llm.mixing import cyclic_weights, mix_sources
from dockflow.llm.near_dedup.components import find_near_copies
from dockflow.llm.ngram_scoring import score_documents
from dockflow.llm.packing import pack_documents
from dockflow.llm.personal_data.detection import find_personal_data
from dockflow.llm.tokenizing import tokenizer_file
from dockflow.parallelism import run_concurrently
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, mutate_text, get_executed_plan, make_text

TEXTS = [mutate_text(make_text(100, n % 7), n % 2, n) for n in range(30)]


def mixed(docs):
    return mix_sources(docs, cyclic_weights([1]), budget=2000).usage()


def packed(docs):
    return pack_documents(
        docs, tokenizer_file("word_bpe_49k.json"), end_id=1, window=512
    )


@pytest.mark.parametrize("operator", [score_documents, find_near_copies, mixed, packed])
def test_task_retry_after_last_row_does_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    docs = (
        documents(spark, TEXTS).repartition(2, "doc_id").sortWithinPartitions("doc_id")
    )
    assert_same_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)), operator(docs)
    )


@pytest.mark.parametrize("operator", [find_exact_copies, find_personal_data, mixed])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch, operator
):
    original_write, plans = staging.write_staged, []

    def record_plan_and_write(df, folder):
        plans.append(get_executed_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(staging, "write_staged", record_plan_and_write)
    plans.append(get_executed_plan(operator(documents(spark, TEXTS))))
    assert len(plans) > 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_concurrent_writes_restore_session_config(spark):
    def get_conf_values() -> list[str]:
        return [spark.conf.get(name) for name in staging._WHILE_WRITING]

    def write_and_count_files(num_shards: int) -> int:
        path = staging.write_sharded(spark.range(300), ["id"], num_shards)
        return len(
            staging.read_sharded(
                spark, path, "id long", ["id"], num_shards
            ).inputFiles()
        )

    original_conf = get_conf_values()
    assert run_concurrently(
        spark,
        *(partial(write_and_count_files, num_shards) for num_shards in (1, 3, 20))
    ) == [1, 3, 20]
    assert get_conf_values() == original_conf
