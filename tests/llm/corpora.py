"""Synthetic test documents: generated text and edge-case rows."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.storage.tables import table_path

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "bucket chunks clean_text component_id count counts digest doc_order folded ids kept kept_text leads lines node "
    "own part position rare row runs size spans start text_hash word dotted.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Ünïcode 漢字かな 😀👩‍🚀 ﬁ é \u0000 � \U00030000x",
    "two  spaces,   wide  　 ones\x85 \x1c and\n\n\nbreaks \n",
    "it's they'll 'quoted' ...!?, 12.5; a<|endoftext|>b  <|endoftext|>  .",
    "x" * 5000,
    "ab " * 3000,
]


class TextGenerator:
    """Generates random words, sentences and texts, deterministically for a given seed."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        syllables = "ba ke di mo lu san ter vin ør é".split()
        return [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 5)))
            for _ in range(count)
        ]

    def sentence(self, num_words: int = 12) -> str:
        return " ".join(self.words(num_words)).capitalize() + "."

    def text(self, num_lines: int = 5) -> str:
        return "\n".join(self.sentence() for _ in range(num_lines))

    def edited(self, text: str, num_edits: int) -> str:
        """Return ``text`` with ``num_edits`` random word insertions, deletions or substitutions."""
        words = text.split(" ")
        for index in sorted(
            self.random.sample(range(len(words)), num_edits), reverse=True
        ):
            new_word = f"new{self.random.randrange(10**9)}"
            words[index : index + 1] = self.random.choice(
                [[], [new_word], [new_word, words[index]]]
            )
        return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    rows = list(rows)
    columns = [
        pa.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate((pa.int64(), pa.string()))
    ]
    return spark.createDataFrame(pa.table(columns, [id_col, "text"])).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        extra_columns | {"n_chars": F.length("text").cast("long"), "lang": F.lit(None)}
    )


def load_documents(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(table_path(data_dir, "documents"))
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.toArrow().to_pylist()}
