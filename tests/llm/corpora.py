"""Small synthetic corpora and pure-Python helpers for brute-force reference implementations."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñ 語".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row row_key key block shard group fingerprint words size width start score kept spans verdict
    label count word draw length ids rank position shingle windows counts scores
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows that cover edge cases.

    Includes null, empty, blank and very long texts, unusual whitespace, and duplicate, null and
    extreme IDs.
    """
    shared_text = generate_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, f"  {shared_text}\r\n"),
        (6, generate_text(2, 60_000)),
        (
            7,
            f"{generate_text(3, 30)}\n\n{shared_text.replace(' ', chr(9), 5)} 😀 É İ a b   c\x00d",
        ),
        (8, generate_text(4, 50)),
        (8, generate_text(4, 50)),
        (8, generate_text(5, 50)),
        (None, shared_text),
        (None, None),
        (-(2**63), generate_text(6, 20)),
        (2**63 - 1, f"{generate_text(6, 20)} {generate_text(4, 50)}"),
        (9, "x" * 100_000),
        (10, "again and " * 3_000),
    ]


def table(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or any iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
