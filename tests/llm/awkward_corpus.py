"""A small test corpus of edge cases. All texts, labels and vectors are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "so"],
    "bb": ["sch", "üb", "erg", "ität", "pf", "ung", "zw"],
    "cc": ["да", "ны", "про", "сть", "ко", "ль", "же"],
}
TOXIC_WORDS = ["blorfhead", "snargle", "dweezil"]
BOILERPLATE_LINE = "This line of boilerplate stands in very many of the documents."
# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_NAMES = (
    *(
        "doc",
        "row",
        "document",
        "size",
        "count",
        "first",
        "fingerprint",
        "score",
        "verdict",
    ),
    *(
        "start",
        "end",
        "keep",
        "spans",
        "stratum",
        "position",
        "slice",
        "serial",
        "order_0",
    ),
    *("n_words", "text_hash", "vector", "hashes", "fold", "junk", "odd.name"),
)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate random words in one synthetic language, with punctuation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def build_tables() -> dict[str, pa.Table]:
    """Build the four corpus tables, keyed by name."""
    rng = random.Random(7)
    items = [(item_id, generate_text(rng, 25)) for item_id in (2, 9, 10, 100)]
    items += [
        (3, "Zig, zag!"),
        (4, None),
        (5, "?!"),
        (None, "nameless item"),
        (9, "second text"),
    ]
    items += [items[0], (6, "ho " * 30)]
    docs = _generate_documents(rng, [text for _, text in items])
    labels = [
        (doc_id, None if i % 17 == 0 else int("|" not in text), int(is_toxic(text)))
        for i, (doc_id, text, _, _) in enumerate(docs)
        if text and i % 3
    ]
    labels += [labels[0], (None, 1, 1), (10**9, 0, 1), (1, None, None)]
    return {
        "documents": _build_table(
            docs, doc_id="int64", text="string", lang="string", source="string"
        ),
        "benchmark": _build_table(items, item_id="int64", text="string"),
        "labels": _build_table(labels, doc_id="int64", quality="int32", toxic="int32"),
        "embeddings": _build_table(
            _generate_embeddings(), vec_id="int64", embedding=pa.list_(pa.float32())
        ),
    }


def is_toxic(text: str | None) -> bool:
    return any(word in (text or "") for word in TOXIC_WORDS)


def write(tables: dict[str, pa.Table], folder: Path) -> str:
    """Write each table as three Parquet files so that multiple tasks read it."""
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = table.take(np.arange(part, len(table), 3))
            pq.write_table(rows, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def _generate_documents(rng: random.Random, items: list[str]) -> list[tuple]:
    texts = []
    shared_passage = generate_text(rng, 70)
    for i in range(240):
        lang = rng.choice(list(SYLLABLES))
        parts = [
            generate_text(rng, rng.randint(30, 200), lang),
            generate_text(rng, 20, lang),
        ]
        snippets = {
            3: f"\n{BOILERPLATE_LINE}\n",
            7: rng.choice(TOXIC_WORDS),
            20: shared_passage,
            11: "| | |",
        }
        parts[1:1] = [
            snippet for interval, snippet in snippets.items() if i % interval == 0
        ]
        texts.append((" ".join(parts), lang))
    original = generate_text(rng, 900)
    long_text = generate_text(rng, 60_000)
    edge_cases = [None, "", " \t\r\n", "\n\n", "12 34 --", "Ka", "ka LO mi"]
    edge_cases += ["你好 世界 😀", "é" * 101]
    edge_cases += [
        original,
        original,
        original.upper(),
        original + " tu",
        "ra " + original,
        long_text,
    ]
    edge_cases += [
        f"{items[0].upper()} {items[2]} so {items[1][:-20]} {items[3]}",
        "ka zig",
        "zag ka",
    ]
    edge_cases += [
        "ka ZIG-zag zig zag",
        "a nameless item",
        "second text",
        "ho " * 500,
        "x" * 5000,
    ]
    edge_cases += [
        f"\v {BOILERPLATE_LINE.upper()}\t\r\n{BOILERPLATE_LINE}",
        long_text[1000:1199],
        long_text[2000:2200],
        "a\0b " * 99,
    ]
    edge_cases += [f"{'é' * 39}\n{'ü' * 40}\n{i}" for i in range(5)]
    edge_cases += [
        f"{'only four documents have this line ' * 2}\n{i}" for i in range(4)
    ]
    texts += [(text, None) for text in edge_cases]
    sources = ["big"] * 4 + ["Zed", "a", "b", "é", None]
    rows = [
        (n * 7 - 20, text, lang, rng.choice(sources))
        for n, (text, lang) in enumerate(texts)
    ]
    rows += [
        rows[3],
        rows[3],
        rows[-1],
        (rows[6][0], generate_text(rng, 50), "aa", "a"),
    ]
    rows += [
        (None, original, "aa", "b"),
        (None, f"{BOILERPLATE_LINE}\n{items[3]}", None, None),
    ]
    return [
        *rows,
        (None, None, None, None),
        (2**62, f"{BOILERPLATE_LINE}\nne\n{BOILERPLATE_LINE}", "aa", "tiny"),
    ]


def _generate_embeddings() -> list[tuple]:
    vectors = np.random.default_rng(7).normal(size=(1200, 12)).tolist()
    rows = [
        (n, vectors[0] if n % 3 == 0 and n < 200 else vectors[n])
        for n in range(len(vectors))
    ]
    corrupted_vectors = [
        [value, *vectors[0][1:]] for value in (None, float("nan"), float("-inf"))
    ]
    invalid_vectors = [None, [], [0.0] * 12, *corrupted_vectors]
    rows += [(2000 + 100 * i, vector) for i, vector in enumerate(invalid_vectors)]
    return [
        *rows,
        rows[100],
        (None, vectors[100]),
        (3000, [1.0, 2.0]),
        (3001, [4.0, 6.0]),
    ]


def _build_table(rows: list[tuple], **column_types) -> pa.Table:
    table = pa.table(dict(zip(column_types, zip(*rows))), pa.schema(column_types))
    for name in CONFLICTING_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(rows)))
    return table
