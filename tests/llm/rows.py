"""Small document tables for the tests; all texts are made up."""

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    # extra columns whose names the operators use themselves
    "fp long, start long, words long, shard string, spans string, size double, label string"
)
EXTRA = (None, 7, None, "kept", "x", 0.5, "y")


def documents(spark, texts, sources=None):
    """A documents table of ``texts`` (doc_id by position, or (doc_id, text) pairs)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    sources = sources or [f"s{i % 3}" for i in range(len(rows))]
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t), *EXTRA) for (i, t), s in zip(rows, sources)], SCHEMA
    )


def words(seed, count, vocabulary=400):
    """A repeatable text of made-up words."""
    state, out = seed * 7919 + 17, []
    for _ in range(count):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(f"w{chr(97 + state % 26)}{state // 64 % vocabulary}")
    return " ".join(out)


ODD = [None, "", " \n\t", "one", "ÉCOLE straße 日本 \U0001F600", "same text here", "same text here", "x" * 200_000]
