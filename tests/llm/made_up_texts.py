"""Synthetic test texts and tables, and pure Python reference implementations for the operators."""

import random
import string
from collections import defaultdict

import pyarrow as pa

# Tokenizer edge cases: contractions, accents, Hangul jamo, unusual whitespace, special tokens.
EDGE_CASE_FRAGMENTS = [
    *"'''srtvelmdSLE ,.!<|>07\n\t\x0b\x1c\x85\xa0 ​\0",
    *"̸̣́̌각İΣßǅ²٣é語😀",
    "'re",
    "'ll",
    "the",
    "International",
    "tion",
    "aaaa",
    "...",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|endof",
    "<|ENDOFTEXT|>",
]
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "key",
    "sha",
    "word",
    "length",
    "document",
    "words",
    "count",
    "copies",
    "steps",
    "host",
    "position",
    "anchor",
    "component",
    "group",
    "head",
    "tokens",
    "a.b c",
]


def generate_text(rng, num_words):
    lengths = rng.choices(range(2, 9), k=num_words)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    )


def make_near_duplicate(rng, text, num_edits):
    """Return a near-duplicate of ``text`` with ``num_edits`` random words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_documents():
    """Return (id, text) pairs with nulls, blanks, a very long text, and duplicate rows and IDs."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 40)
    long_text = "\n".join(generate_text(rng, 2000) for _ in range(25))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, "x"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text(rng, 30)),
        (9006, generate_text(rng, 30)),
        (None, duplicate_text),
        (None, generate_text(rng, 30)),
        (9007, long_text),
        (9008, make_near_duplicate(rng, long_text, 3)),
        (-9009, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=200))),
    ]


def table(spark, rows, **column_types):
    """Create a DataFrame with at most three partitions; ``column_types`` are Arrow type names."""
    schema = pa.schema(column_types)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark, rows):
    """Create a DataFrame of ``doc_id``, ``text``, ``lang``, ``source``; omitted fields are null."""
    return table(
        spark, rows, doc_id="int64", text="string", lang="string", source="string"
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def jaccard(left, right):
    return len(left & right) / len(left | right)


def shingle_set(tokens, width):
    return {
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    }


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for node in nodes:
        if node not in components:
            members, frontier = set(), {node}
            while frontier:
                members |= frontier
                frontier = (
                    set().union(*(neighbours[member] for member in frontier)) - members
                )
            components |= dict.fromkeys(members, frozenset(members))
    return components


def min_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
