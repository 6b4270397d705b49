"""Small synthetic test corpora that cover edge cases."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "key shard row size entry queue rank score spans secrets words held_out kept hash digest "
    "group lot copies n_words length offset _salt _slice _record"
).split()

_VOCABULARY = [
    f"{prefix}{suffix}"
    for prefix in ("ta", "Ro", "é", "mi", "ü", "語")
    for suffix in range(40)
]
_WHITESPACE = [" "] * 12 + ["\n", "  ", "\t", "\r\n", "\x0b", "\x0c"]


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random words separated by mixed whitespace."""
    return "".join(
        rng.choice(_VOCABULARY) + rng.choice(_WHITESPACE) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random character substitutions to the text."""
    characters = list(text)
    for _ in range(num_edits):
        characters[rng.randrange(len(characters))] = rng.choice("xyz ")
    return "".join(characters)


def generate_edge_case_corpus(seed: int = 0) -> list[Document]:
    """Generate exact and near duplicates, shared passages, periodic text, nulls, repeated rows."""
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randrange(5, 160)) for _ in range(40)]
    passage = generate_text(rng, 60)
    texts = [
        *originals,
        *rng.choices(originals, k=12),
        *(
            mutate_text(rng, rng.choice(originals), rng.randrange(1, 6))
            for _ in range(50)
        ),
        *(
            generate_text(rng, 20)
            + passage[rng.randrange(40) :]
            + generate_text(rng, 9)
            for _ in range(20)
        ),
        *(passage[:length] for length in (30, 44, 49, 50, 51, 110)),
        *("a" * length for length in (49, 50, 120, 700)),
        *(
            pattern * count
            for pattern in ("ha ", "to be ", "1 2 3 4 5 6 7 ")
            for count in (4, 21, 45)
        ),
        *(
            None,
            None,
            "",
            "",
            " \n\t",
            "One two",
            "ONE  TWO",
            "É",
            "é",
            "a b c",
            "\0",
            "😀",
        ),
        passage + generate_text(rng, 30) + passage,
        generate_text(rng, 30_000) + passage,
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    rows += [(2**40, duplicate_text)] * 2 + [
        (2**40, duplicate_text + passage),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(None, originals[0]), (None, None), rows[7]]
    rng.shuffle(rows)
    return rows


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs_df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema}"
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write_data_dir(data_dir: Path, **tables: DataFrame) -> str:
    """Write each table to ``data_dir`` as a Parquet file and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def last_if_null(doc_id: int | None) -> float:
    """Return a sort key that orders document IDs ascending, nulls last."""
    return float("inf") if doc_id is None else doc_id
