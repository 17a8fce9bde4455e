"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CorpusRows = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "row row_key chunk site lines kept size group slot start score measures repeat term a.b `q`"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi su te ra Ni Po é ß 船 🚢".split()


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(tokens, width: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n", "\t", "  "]) for word in words
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_prose(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_corpus(seed: int = 0) -> CorpusRows:
    """Build a shuffled corpus with exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    originals = [generate_prose(rng, rng.randint(20, 160)) for _ in range(30)]
    passage = generate_prose(rng, 25)
    long_text = generate_prose(rng, 20_000)
    edit_chain = [originals[0] + originals[1]]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *originals,
        *edit_chain,
        *[originals[2]] * 25,
        *[apply_random_edits(rng, originals[3], rng.randint(1, 4)) for _ in range(25)],
        *[
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 5))
            for _ in range(25)
        ],
        *[
            generate_prose(rng, i // 2) + passage + generate_prose(rng, i % 9)
            for i in range(60)
        ],
        *[
            long_text,
            apply_random_edits(rng, long_text, 40),
            originals[4].upper(),
            originals[5][:70],
        ],
        *["ha " * 300, "ha " * 40, "a" * 3000, "a" * 49, "a" * 50, "\0 \0 x y\x1c" * 20]
        * 2,
        *[None, "", " \n\t", "one", "One", "one two", "two one", "É É", "é é", "..."]
        * 2,
    ]
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = [*zip(ids, texts), (2**63 - 1, originals[6]), (-(2**63), originals[7])]
    rows += [
        rows[8],
        rows[8],
        (ids[9], originals[10]),
        (ids[9], generate_prose(rng, 40)),
    ]
    rows += [
        (None, originals[11]),
        (None, None),
        *[(None, generate_prose(rng, 50))] * 2,
    ]
    rng.shuffle(rows)
    return rows


def make_corpus_df(
    spark: SparkSession,
    rows: CorpusRows,
    id_column: str = "doc_id",
    **extra_columns: list,
) -> DataFrame:
    """Build a three-partition DataFrame with any extra string columns and `CLASHING_COLUMNS`."""
    columns = {
        id_column: pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(3)
    return docs.select("*", *[F.lit("other").alias(name) for name in CLASHING_COLUMNS])


def make_ids_df(spark: SparkSession, ids) -> DataFrame:
    return make_corpus_df(spark, [(doc_id, None) for doc_id in ids])


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count each distinct row of the selected columns, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*columns or ["*"]).collect()))
