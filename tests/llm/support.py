"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import zlib

from tests.support.tables import make_df
from waferlens.llm.corpus import SCHEMAS

DOCUMENTS_SCHEMA = SCHEMAS["documents"]
SYLLABLES = {
    "en": "th he in er an re on at nd ing ly sh wh ou".split(),
    "de": "sch ein ung ich ge ber keit ü ö ß ach zu pf tz".split(),
    "fr": "eau que é è ment oi aux ier ç ê elle tre vi pa".split(),
}
# Names that operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "word n key node root score kept bits toxicity licenses language margin topic n_tokens probability sampled cell "
    "token_ids decoded n_words limits measures digest print row payload holder best block shard base_score a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "1234 ... !!!",
    "no break em\x85next\x1cunit\x00nul",
    "İstanbul ΟΔΟΣ Straße é ́x ﬁn 😀😀 漢字かな",
    "it's I'LL <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "a b c\na b c\r\n\n \na b c\n",
    "x" * 70_000,
]


def generate_text(seed, n_words, lang="en"):
    """Generate deterministic synthetic text, twelve words per line, in which short words recur often."""
    rng = random.Random(f"{seed}/{lang}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, n_words, 12)
    )


def words(text, lower=False):
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def make_document_row(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    """Build a documents DataFrame from texts (using the index as id) or tuples of ``make_document_row`` arguments."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(
        spark, [make_document_row(*row[:4]) for row in rows], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, a very long text, a duplicate row and a duplicate id."""
    rows = [
        make_document_row(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        make_document_row(100, generate_text(100, 60_000)),
        make_document_row(None, generate_text(101, 80)),
    ]
    rows += [
        make_document_row(102, generate_text(102, 80), None, None),
        *[make_document_row(103, generate_text(103, 80), "de")] * 2,
    ]
    return [
        *rows,
        make_document_row(104, generate_text(104, 80)),
        make_document_row(104, generate_text(105, 80)),
        (None,) * 5,
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_table(df, data_dir, name):
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
