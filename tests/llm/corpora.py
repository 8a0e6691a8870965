"""Small test corpora. All words and sentences are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from nearvote.sources.catalog import table_path
from nearvote.workspace import create_small_df

SYLLABLES = {
    "north": ["sk", "vo", "rik", "hal", "dur", "bjo", "gren", "ulf", "tor", "nes"],
    "south": ["la", "mi", "zo", "pa", "qui", "ña", "cie", "fa", "ció", "be"],
    "east": ["ша", "ко", "ри", "ен", "ду", "мы", "зо", "ля", "ти", "век"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "document",
    "row",
    "line",
    "lines",
    "block",
    "bit",
    "score",
    "kept",
    "words",
    "seed",
    "_salt",
    "a.b",
]


def generate_text(seed, n_words, language="north"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (position % 9 == 8 or position == n_words - 1)
        for position, word in enumerate(words)
    )


def replace_words(text, *positions):
    """Return `text` with the words at the given positions replaced."""
    return " ".join(
        f"edit{sum(positions)}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "12 34 !",
    "É 🚀 x Y \x00",
    "ab " * 20_000,
    generate_text(99, 30_000),
]


def create_corpus(spark, texts):
    """Create a DataFrame from texts (ids start at 0) or (id, text) pairs, with extra columns to expose name collisions."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, text string").repartition(2)
    return docs.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def collect_sorted_by_id(df):
    """Collect the rows sorted by `doc_id`, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))


def read_input_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def read_input_texts(data_dir):
    return [
        row["text"]
        for row in sorted(
            read_input_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
