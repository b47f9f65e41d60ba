"""Small corpora made up for the tests: copies, shared passages, odd rows."""

import random

SCHEMA = "doc_id long, text string, source string, kept string, shard int"


def corpus(spark, seed=5, docs=60, words=120):
    """Random texts with exact and near copies, a shared passage, null and empty
    texts, a repeated row, a null id, and columns named like those of the results."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéx", k=draw.randint(1, 8))) for _ in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=70))
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, words))) for _ in range(docs)]
    texts += texts[:8] + [t.replace("a", "A", 1) + " tail" for t in texts[8:20]]
    texts += [f"{t}\n{passage}\t{t[:40]}" for t in texts[20:32]] + ["z" * 900, "", " \n ", None]
    rows = [(k, t, "s", "mine", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[21], None, None, None)], SCHEMA)


def plain(frame):
    """(doc_id, text) of all rows in order of id, then text; null texts empty, null ids last."""
    rows = [(r.doc_id, r.text or "") for r in frame.select("doc_id", "text").collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
