"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "identity document finding hits count score spans kept n_words fingerprint component_id size row party weight "
    "target content ticket host rule action node targets clean_text pieces shard part repeated _range _salt a.b"
).split()


def split_text_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_prose(seed, n_words=80):
    """Generate lines of up to twelve random words, each line ending in a full stop."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeinorstlu", k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  Words \n",
    "ÀÉ İI ß\xa0no-break\u2003em\x85next\x1c\x00 e\u0301 😀😀 汉字。",
    "<|endoftext|> it's  \n\n <s> 'll <|endoftext|>",
    "x" * 30_000,
    random_prose("long", 40_000),
]


def make_documents_df(spark, texts, **columns):
    """Build a documents DataFrame from `texts`. Override other columns with lists; IDs default to 0, 1, 2, ..."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(
        pa.table(
            [list(values) for values in (defaults | columns).values()], DOCUMENT_SCHEMA
        )
    )


def with_conflicting_columns(rows):
    return rows.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(result_df, input_df):
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    assert all(
        row[name] == f"my {name}"
        for row in result_df.collect()
        for name in CONFLICTING_COLUMNS
    )


def read_sample_rows(data_root, table="documents", scale="sf0.01"):
    return pq.read_table(f"{data_root}/{scale}/{table}.parquet").to_pylist()


def by_id(rows):
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(rows.collect(), key=lambda row: (row[0] is None, row[0] or 0))
