"""Helpers for building small test corpora. All words, including the insults, are synthetic."""

import random
import string

import duckdb
import pyarrow as pa

_RANDOM = random.Random(0)
WORDS = [
    "".join(_RANDOM.choices(string.ascii_lowercase, k=_RANDOM.randint(2, 9)))
    for _ in range(3000)
]
INSULTS = ["grobnik", "snarfle", "vexwort", "blightoad"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score label kept row mark id identity digest node length threshold _key key".split()

# Tokenizer edge cases: unusual whitespace, special tokens and out-of-vocabulary characters.
EDGE_CASE_FRAGMENTS = [
    *"a the The ing aaaa 's 'll ' é ß 12 0 . ... == \\ 😀 漢字".split(),
    *"<s> </s> <unk> <0x41> <| |>".split(),
    *" \n\r\t\x00\x1c\x7f\x85\xa0\u0301\u2003\u3000\ufeff\ufffd",
    "  ",
    " " * 17,
    "<|endoftext|>",
]


def prose(seed, length=80):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def replace_words(text, seed, count):
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed).split() + [f"{insult}!" for insult in rng.sample(INSULTS, 2)]
    return " ".join(rng.sample(words, len(words)))


def make_low_quality_text(seed):
    words = prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)][
        seed % 3
    ]


def make_edge_case_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]


def table(spark, rows, **column_types):
    """Create a DataFrame from ``rows`` with the given Arrow types, plus ``CONFLICTING_COLUMNS``."""
    columns = {
        name: pa.array([row[index] for row in rows], arrow_type)
        for index, (name, arrow_type) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns | columns))


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows. ``lang`` defaults to ``"en"``."""
    rows = [(*row, "en")[:3] for row in rows]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def labels(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), label=pa.int32())


def run_sql(sql, data_dir):
    """Run a DuckDB query over the documents and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(sql)
        return result.columns, sorted(result.fetchall())
