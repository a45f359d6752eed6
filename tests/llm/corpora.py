"""Small test corpora. All words, addresses and labels are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "two words",
    "\x00\x01",
    "12 34 !?",
    "naïve 文字 🙂 \xa0x",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row_id text_hash carried host host_key rate rejected measures KEPT n_words spans start stop n_bytes "
    "kept_text group node root prefix score label length offset verdict path rule template similarity"
).split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the columns declared in `extra_schema`."""
    return create_small_dataframe(
        spark,
        list(rows),
        ", ".join(filter(None, ["doc_id long, text string", extra_schema])),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("extra") for name in names})


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
