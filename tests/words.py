"""Word tables loaded without Spark, as the plain-Python rules expect them."""

from __future__ import annotations

from decimal import Decimal

import duckdb


def load(folder: str) -> dict:
    con = duckdb.connect()

    def rows(name):
        return con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()

    stop = {r[0] for r in rows("stop_words")}
    classes = {t: p for t, p in rows("word_classes")}
    lemma = {}
    for token, pos, lem in rows("lemmas"):
        if classes.get(token, "n") == pos:
            lemma[token] = lem
    lex = rows("lexicon")
    mods = con.execute(f"SELECT token, kind, boost, intensity FROM read_parquet('{folder}/modifiers.parquet')").fetchall()
    return {
        "stop": stop,
        "lemma": lemma,
        "valence": {t: Decimal(v) for t, v, _ in lex if v is not None},
        "polarity": {t: Decimal(p) for t, _, p in lex if p is not None},
        "boost": {t: Decimal(b) for t, k, b, _ in mods if k in ("booster", "dampener") and b is not None},
        "intensity": {t: Decimal(m) for t, _, _, m in mods if m is not None},
        "negators": {t for t, k, _, _ in mods if k == "negator"},
    }


def distinct_texts(folder: str) -> dict:
    con = duckdb.connect()
    return dict(con.execute(
        f"SELECT post_id, max(full_text) FROM read_parquet('{folder}/raw_posts.parquet') GROUP BY post_id").fetchall())
