"""Small synthetic corpora for the tests."""

import random

from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc hash key keys row size lot position epoch fields numbers place spans start end
    digest first copies component block quality kept n_words target matches score""".split()
SYLLABLES = "ka lo mi ne ru sa ti vé wo zu".split()


def generate_text(seed, n_words, vocab_size=5_000):
    """Generate synthetic text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)

    def sample_word():
        word_id = int(vocab_size ** rng.random())
        return "".join(SYLLABLES[int(digit)] for digit in str(word_id))

    return " ".join(sample_word() for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, delete or insert words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_texts():
    """Return exact and near duplicates, shared passages, and periodic, blank and null texts."""
    passage = generate_text("passage", 70)
    original = "\n".join(generate_text(n, 45) for n in range(4))
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "",
        "one",
        "One",
        "two words",
        "nul\x00 and no-break 字 😀 " * 3,
        original,
        original,
        original.upper(),
        original.replace(" ", "\t "),
        *(apply_random_edits(original, seed, seed) for seed in range(1, 14)),
        *(
            f"{generate_text(-n, 9 * n)} {passage}\r\n{generate_text(-n - 50, 30)}"
            for n in range(1, 8)
        ),
        f"{passage} and again {passage}",
        passage[:150],
        "a" * 700,
        "ab " * 200,
        "é😀 " * 120,
        *(generate_text(100 + n, 5 * n) for n in range(1, 30)),
    ]


def assign_doc_ids(texts):
    """Return (id, text) pairs, with IDs shuffled so that they do not follow row order."""
    ids = random.Random(0).sample(range(-5, 3 * len(texts)), len(texts))
    return list(zip(ids, texts))


def create_docs_df(spark, docs, schema="doc_id long, text string"):
    return spark.createDataFrame(docs, schema).coalesce(3)


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def index_by_doc_id(df, *columns):
    """Collect the values of ``columns`` into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
