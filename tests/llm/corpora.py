"""Small corpora for testing the text operators. All content is synthetic."""

import random

import pyarrow.parquet as pq

from starforge.session import create_local_dataframe

SENTENCE = (
    "the quick brown fox jumps over the lazy dog and then naps under an old oak tree"
)

# Covers nulls, empty and blank texts, duplicate texts, rows and IDs, and UTF-8 characters of every byte length.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\n\x0b "),
    (903, "one"),
    (904, "ONE"),
    (905, SENTENCE),
    (905, SENTENCE),
    (
        905,
        "another text under the same id, which is long enough to have several windows",
    ),
    (-7, SENTENCE.upper()),
    (None, SENTENCE),
    (
        None,
        "a text that has no id and no copy but is still longer than fifty bytes in all",
    ),
    (None, None),
    (906, "Größe 😀 naïve café 日本語のテキスト \x00 " * 4),
    (907, "größe 😀 naïve café 日本語のテキスト \x00 " * 5 + "\r\n" + SENTENCE + "\n"),
]


def create_documents_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def words(rng, count, vocab_size=400):
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def generate_near_duplicates(seed, families=12, family_size=14):
    """Generate families of near-duplicate texts through chains of small random edits, with shuffled IDs."""
    rng, texts = random.Random(seed), []
    for _ in range(families):
        family = [words(rng, rng.choice([3, 8, 20, 60, 150]))]
        while len(family) < family_size:
            family.append(apply_random_edits(rng, rng.choice(family), rng.randrange(4)))
        texts += map(" ".join, family)
    rng.shuffle(texts)
    return list(enumerate(texts))
