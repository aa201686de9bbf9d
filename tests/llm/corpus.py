"""Synthetic test documents, including edge cases."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c\n",
    "one",
    "Two words",
    "two  WORDS\r\n",
    "no break and\x1cother\x85spaces stay in words",
    "nul\x00inside and at the end\x00",
    "ÉCOLE école İstanbul ß 漢字とかな 🙂 𝒳",
    "<s> </s> <unk> <0x41> <|endoftext|> a▁b ▁",
    "#*$%&|<> it's we'll  1,234.5   end.  ",
]

# Names that the operators use for output or intermediate columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = "count hash shard key owner span size home node group text_key number length task a.b`c".split()

many_examples = settings(max_examples=150)
tricky_text = st.lists(
    st.sampled_from(
        [
            *"aabet  \n.,'-=é漢🙂▁\t \x85",
            "the",
            " of",
            "ing",
            "'s",
            "    ",
            "0",
            "<|endoftext|>",
        ]
    ),
    max_size=60,
).map("".join)


def random_prose(seed: int, n_words: int) -> str:
    """Generate text from random pseudo-words, so that repeated n-grams are very unlikely."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter un sa vé dro pel ix".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def with_edge_case_rows(texts: Sequence[str]) -> list[Document]:
    """Assign unique ids to `texts` and `EDGE_CASE_TEXTS`, then add a duplicate row, a duplicate id and null-id rows."""
    documents = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=10))
    return [
        *documents,
        documents[0],
        (11, random_prose(999, 70)),
        (None, texts[1]),
        (None, random_prose(998, 70)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, documents: Sequence[Document], extra: Iterable[str] = ()
) -> DataFrame:
    """Build a three-partition DataFrame of documents, with passthrough columns that each contain their own name."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
        **{
            name: pa.array([name] * len(documents), pa.string())
            for name in (*COLLIDING_COLUMN_NAMES, *extra)
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Assert that the passthrough columns are unchanged, then count rows by the given columns."""
    table = df.toArrow()
    for name in COLLIDING_COLUMN_NAMES:
        assert set(table[name].to_pylist()) <= {name}
    return Counter(
        zip(*[map(_to_hashable, table[name].to_pylist()) for name in columns])
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
