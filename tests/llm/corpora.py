"""Small test corpora. All words, names and numbers are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at ing".split(),
    "bb": "sch ung keit ver ge pf tz ü ö ei ch au".split(),
    "cc": "ción ñ que do ja rr ll os as í ue ta".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """text_hash kept size content range run key node block shard score found document repeat
    position target weight spans kind value start label tags digest cell name""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "two words",
    "é😀 nbsp\xa0joined line\u2028separator \x00 <|endoftext|> İstanbul ΟΔΟΣ",
    "12 345 !!!",
    "x" * 70_000,
    "spam " * 3000,
]


def make_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(f"{lang}{seed}")

    def make_word() -> str:
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        return (
            "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 4])))
            + separator
        )

    return "".join(make_word() for _ in range(num_words)).strip()


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from rows or plain texts, which get their index as ID.

    Adds ``CONFLICTING_COLUMNS`` to expose column name collisions in the operators.
    """
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return make_df(spark, SCHEMA, rows).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def read_sample_documents(tables_dir: str) -> pa.Table:
    return pq.read_table(f"{tables_dir}/documents.parquet")


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
