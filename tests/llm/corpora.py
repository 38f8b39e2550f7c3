"""Small test corpora. All texts, credentials and corrupted lines are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import arrow_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

# Column names that the operators also use, plus two that require quoting.
COLLIDING_COLUMNS = [
    "size",
    "key",
    "row",
    "name",
    "step",
    "kept",
    "score",
    "label",
    "fingerprint",
    "request",
    "a.b",
    "c d",
]

_COMMON_WORDS = "the of and to a in is that it for".split()


def prose(seed, words=120):
    """Generate deterministic text from English stop words and random pseudo-words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices("etaoinshrdlué", k=rng.randint(3, 9))) + rng.choice(
            [""] * 9 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(words)).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two Words",
    "  padded\r\nlines\r\nlines\r\n\n\n \n \n",
    "no break em\u0085next\x1fsep\x00nul",
    "ÀÉİẞ ǅ ﬁ K ſ 日本語のテキスト 🏠🏠 é",
    "a " * 40,
    "#*$%&|<> " * 30,
    "x" * 30_000,
    "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 0 1 2 3 4 5 6 7",
]


def make_edge_case_documents():
    """Build rows with unique ids, covering normal, duplicate, edge-case and very long texts, and nulls in all other columns."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 60_000),
        *map(prose, range(60)),
        *[prose(0)] * 30,
    ]
    sources = ["web", "web", "web", None, "", "Zine", "é", "～", "\U0001f3e0"]
    languages = ["en", "en", "en", None, "xx"]
    return [
        (
            50 * (i - 3),
            text,
            languages[i % 5],
            sources[i % 9],
            len(text) if text else None,
        )
        for i, text in enumerate(texts)
    ]


def make_dirty_documents():
    """Extend the edge-case documents with duplicate rows, duplicate ids and null ids."""
    rows = make_edge_case_documents()
    null_id_rows = [
        (None, prose(seed), "en", "web", 1) for seed in ("first", "second", "second")
    ]
    return [
        *rows,
        *rows[20:24],
        (rows[30][0], prose("other"), "en", "web", 1),
        *null_id_rows,
        (None,) * 5,
    ]


def write(corpus_dir, documents, labels=()):
    pq.write_table(
        arrow_table(documents, DOCUMENT_SCHEMA), Path(corpus_dir) / "documents.parquet"
    )
    pq.write_table(
        arrow_table(labels, LABEL_SCHEMA), Path(corpus_dir) / "labels.parquet"
    )
    return str(corpus_dir)


def read(corpus_dir, name="documents"):
    return pq.read_table(Path(corpus_dir) / f"{name}.parquet").to_pylist()


def texts_by_id(corpus_dir):
    return {row["doc_id"]: row["text"] or "" for row in read(corpus_dir)}


def sql_rows(corpus_dir, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    return connection.sql(query).fetchall()


def with_colliding_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS))
