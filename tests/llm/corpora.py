"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
COMMON_WORDS = {
    "en": "the of and to in is that it".split(),
    "de": "der die und den von zu das mit".split(),
}
SYLLABLES = "ba ko mi ru ten sol fa né lu ver do gri pa stu wen ä".split()

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row rank count kept score rate first size label content metadata fingerprint component_id digest lines whole "
    "licence secrets start stop lane token ids words word class matches item_id node root part message a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "İß 😀 é",
    "\x00\x01\x00\x01",
    "a" * 3000,
    "tick tock " * 400,
]


def prose(seed: object, words: int = 120, lang: str = "en") -> str:
    """Generate sentences in which about a third of the words are stop words of the given language."""
    rng, tokens = random.Random(str(seed)), []
    for _ in range(words):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 1 / 3 else rare_word
        tokens.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0])
    return "".join(tokens).strip()


def junk(seed: int) -> str:
    """Generate low-quality text that is all uppercase, symbol-heavy or highly repetitive."""
    words = prose(f"junk {seed}").split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}$$$" for word in words],
        sorted(words[:4] * 30),
    ]
    return " ".join(variants[seed % 3])


def make_documents_table(rows: Iterable[str | None | Mapping]) -> pa.Table:
    """Build an Arrow table from texts or partial document records. `doc_id` defaults to the zero-based row index."""
    records = []
    for index, row in enumerate(rows):
        fields = row if isinstance(row, Mapping) else {"text": row}
        n_chars = len(fields["text"]) if fields["text"] is not None else None
        records.append(
            {
                "doc_id": index,
                "lang": "en",
                "source": "web",
                "n_chars": n_chars,
                **fields,
            }
        )
    return pa.Table.from_pylist(records, SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | Mapping], num_partitions: int = 3
) -> DataFrame:
    """Build a partitioned documents DataFrame with extra columns that expose column name collisions in operators."""
    table = make_documents_table(rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", table.num_rows))
    return spark.createDataFrame(table).repartition(num_partitions)


def index_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    records = df.toArrow().to_pylist()
    assert len({record["doc_id"] for record in records}) == len(records)
    return {record["doc_id"]: record for record in records}
