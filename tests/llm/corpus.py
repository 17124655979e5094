"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc_key row count n_words n_tokens score kept words line fingerprint component matches spans "
    "length piece training block n_lines removed_lines labels grade is_first n_hit"
).split()

_COMMON_WORDS = "the of and to a in is that for it".split()
_SYLLABLES = "ka lo mi ren tas vo shi der nu pel ab or".split()


def prose(seed, words=120):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        sentence_length = min(rng.randint(4, 14), words)
        words -= sentence_length
        sentence_words = [
            (
                rng.choice(_COMMON_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(sentence_words).capitalize() + ".")
    return " ".join(sentences)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  spaces   before and after  ",
    "a\n\n\nb\r\nb\r\n \n \nb",
    "ÉCOLE école İstanbul ΟΔΟΣ ß e\u0301 \u212a ǅ",
    "no\u00a0break \u2003 em\u0085next \u3000wide\x1cunit\x00nul",
    "日本語のテキスト 😀😀 👩\u200d👧 x²",
    "it's we'll  I'M 12,345.67 #$% <a|b>",
    "a <|endoftext|>b\n <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|",
    "spam " * 300,
    "x" * 20_000,
    prose("very long", 40_000),
]


def make_edge_case_rows():
    """Return edge-case and regular texts, plus a duplicate row, a duplicate ID and null values."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *map(prose, range(12))], start=100))
    duplicate_id_row = (rows[-2][0], prose("reused id"))
    return [*rows, rows[-1], duplicate_id_row, (None, prose("no id")), (None, None)]


def documents(spark, rows, clashing=False):
    """Build a documents DataFrame from (doc_id, text[, lang]) tuples; omitted columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    docs = spark.createDataFrame(table).coalesce(2)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))
        if clashing
        else docs
    )


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for root in sorted(nodes):
        stack = [] if root in components else [root]
        while stack:
            node = stack.pop()
            components[node] = root
            stack += [
                n
                for n in nodes
                if n not in components and n not in stack and has_edge(node, n)
            ]
    return components


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))


def list_checkpoint_files(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))


def read_column_names(files):
    return {name for file in files for name in pq.read_schema(file).names}
