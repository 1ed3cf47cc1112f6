"""Small test corpora. All texts are synthetic."""

import random
import re
import string

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "bucket cell chunk component count digest identity kept key lang_pred left length line lines "
    "n_tokens name node place probability route row score selected start topic value vector width"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, texts, first_id=0):
    """Build a documents DataFrame from a list of texts or a dict of texts keyed by ID."""
    texts_by_id = texts if isinstance(texts, dict) else dict(enumerate(texts, first_id))
    return spark.createDataFrame(
        [(i, text, "en", "web") for i, text in texts_by_id.items()], SCHEMA
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def random_text(seed, num_words, vocabulary=500):
    """Generate random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def collect_by_id(df, *columns, key="doc_id"):
    """Collect `columns` into a dict keyed by `key`, asserting that the key is unique."""
    rows = df.select(key, *columns).collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {i: {i} for i in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {i: min(component) for i, component in components.items()}


_SHARED_PASSAGE = (
    "A passage that several of these documents have in common, word for word.\n"
)
_LONG_TEXT = "\n".join(random_text(line, 40, 50_000) for line in range(1_500))

# The text per ID that operators should resolve from the rows of `make_edge_case_documents`.
EDGE_CASE_TEXTS = {
    -5: _SHARED_PASSAGE + "Ärger İ ΟΔΟΣ 𝒳 \x00 no break",
    0: None,
    1: "",
    2: " \t\r\n\v\f",
    3: "one",
    4: "ONE",
    5: "12 34 !!",
    6: _SHARED_PASSAGE * 3,
    7: _SHARED_PASSAGE * 3,
    8: "  " + _SHARED_PASSAGE.upper() + "ärger i οδος <|endoftext|> it's ` a`",
    9: _LONG_TEXT,
    10: _LONG_TEXT + " and more",
    11: "a" * 30_000,
    12: "a" * 30_001,
    13: "zebra, the greater of two texts under one id",
    2**62: _SHARED_PASSAGE,
}


def make_edge_case_documents(spark):
    """Build documents with nulls in every column, duplicate rows and IDs, and clashing column names."""
    labels = [("en", "web"), (None, "web"), ("fr", None), ("en", "books")]
    rows = [(i, text, *labels[i % 4]) for i, text in EDGE_CASE_TEXTS.items()]
    rows += [
        rows[0],
        rows[1],
        (13, "aardvark", "de", "web"),
        (None, _SHARED_PASSAGE, None, None),
    ]
    return with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
