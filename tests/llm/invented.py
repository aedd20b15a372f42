"""Synthetic documents and embeddings for the tests."""

import random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ba be bo da di du fa fo ga gi ka ke lo lu ma mi na né ö pa ri ro sa si ta tu va wo ya zu".split()
COMMON_WORDS = "the of and a to in".split()
CONFLICTING_COLUMN_NAMES = "row doc node size lot stretch target positions position spans kept score n_tokens phase label".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"


def generate_text(n_words: int, seed) -> str:
    """Generate text of random pseudo-words mixed with common stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Doc]:
    """Build documents covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    passage = generate_text(60, "passage")
    return [
        *(
            Doc(
                100 + n,
                generate_text(30 + 17 * n, n),
                ("web", "books", "Wiki", None)[n % 4],
            )
            for n in range(24)
        ),
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\r\n\x0b\x0c", "blank"),
        Doc(4, "One"),
        Doc(5, "oNE", None),
        Doc(
            6,
            "ΣΑΣ İ e\u0301 it's 12,5\u00a0% \x00 漢字 🙂<|endoftext|>x <s> <|ENDOFTEXT|>  two  spaces ",
        ),
        Doc(7, generate_text(40_000, "long"), "books"),
        Doc(8, "z" * 3_000),
        Doc(9, "la la di " * 300),
        Doc(10, f"{generate_text(80, 'a')} {passage} {generate_text(80, 'b')}"),
        Doc(11, f"{generate_text(90, 'c')} {passage}"),
        Doc(-(2**62), generate_text(200, "copied")),
        Doc(2**62, generate_text(200, "copied")),
        Doc(12, replace_random_words(generate_text(200, "copied"), 2, 0)),
        *[Doc(13, generate_text(70, "repeated row"))] * 3,
        Doc(14, generate_text(50, "first of one id")),
        Doc(14, generate_text(55, "second of one id")),
        Doc(None, generate_text(45, "no id"), None),
        Doc(None, None, None),
    ]


def documents(spark, rows: list[Doc], n_partitions: int = 3):
    """Create a documents DataFrame from ``rows``."""
    columns = {
        "doc_id": pa.array([row.doc_id for row in rows], pa.int64()),
        "text": pa.array([row.text for row in rows], pa.string()),
        "lang": pa.array(
            ["en" if n % 5 else None for n in range(len(rows))], pa.string()
        ),
        "source": pa.array([row.source for row in rows], pa.string()),
        "n_chars": pa.array(
            [row.text and len(row.text) or None for row in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(n_partitions)


def embeddings(spark, ids, vectors):
    """Create an embeddings DataFrame with extra columns that collide with the operators' internal column names."""
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("own") for name in ("vector", "node", "score")}
    )


def with_conflicting_columns(df):
    """Add columns that collide with the operators' internal column names, plus one with a dotted name."""
    return df.withColumns(
        {name: lit("own") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )
