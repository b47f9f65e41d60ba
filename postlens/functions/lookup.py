"""Word lookups: shipped to tasks inside the plan behind a size check, joined beyond it.

Cleaning and scoring look tokens up in small word tables (stop words, lemmas,
lexicon, modifiers). Rather than exploding every post into tokens, joining and
regrouping by post (two shuffles per step), a table with a proven size bound
is read once, and its contents travel inside the plan: membership tests become
hash-set ``InSet`` checks and values come from a literal map, all evaluated in
array functions next to the data. If any table is over the bound, nothing is
shipped and the texts' words are joined to the tables instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.word_join import lemma_frame, word_entries
from postlens.sources.tables import WordTables

# Upper bound on entries of a word table shipped inside a plan; larger ones are joined.
MAX_LOOKUP_ENTRIES = 50_000
SCORE_TYPE = T.DecimalType(6, 3)


class LookupTooLarge(ValueError):
    pass


def bounded_rows(df: DataFrame, what: str, limit: int | None = None) -> list:
    """Collect a small table, proving it holds at most ``limit`` rows
    (``MAX_LOOKUP_ENTRIES`` by default).

    Only ``limit + 1`` rows are ever fetched, so an oversized table cannot
    flood the driver.
    """
    limit = MAX_LOOKUP_ENTRIES if limit is None else limit
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"{what} has more than {limit} rows; too large to ship as a lookup")
    return rows


def literal_map(pairs: dict, value_type: T.DataType) -> Column:
    """A literal ``map<string, value_type>``."""
    if not pairs:
        return F.create_map().cast(T.MapType(T.StringType(), value_type))
    keys = F.array(*[F.lit(k) for k in pairs])
    values = F.array(*[F.lit(v).cast(value_type) for v in pairs.values()])
    return F.map_from_arrays(keys, values)


class WordSet:
    """Membership in a fixed word set."""

    def __init__(self, words: Iterable[str]):
        self.words = sorted(set(words))

    def contains(self, col: Column) -> Column:
        if not self.words:
            return F.lit(False)
        return col.isin(self.words)


# Entries per hash bucket of a literal map.
BUCKET_SIZE = 8


def hash_buckets(spark, keys: list[str], n: int) -> dict:
    """Bucket of each key as Spark computes it: pmod(xxhash64(key), n)."""
    if n <= 1 or not keys:
        return {k: 0 for k in keys}
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", F.pmod(F.xxhash64("k"), F.lit(n)).alias("b")).collect()
    return {r.k: r.b for r in rows}


class WordMap:
    """Token -> value, with a hash-set guard so misses never touch the map.

    A literal map is searched key by key, so a large map is split into hash
    buckets of about ``BUCKET_SIZE`` entries: a lookup hashes the token,
    picks its bucket and compares against that bucket's keys only.
    """

    def __init__(self, pairs: dict, value_type: T.DataType, spark=None, hashes: dict | None = None):
        """``hashes`` has xxhash64 of the keys if they are known; else ``spark`` computes them."""
        self.pairs = pairs
        self.keys = WordSet(pairs)
        self.value_type = value_type
        self.n_buckets = max(1, len(pairs) // BUCKET_SIZE) if spark or hashes else 1
        if self.n_buckets == 1:
            self._map = literal_map(pairs, value_type)
        else:
            bucket_of = ({k: hashes[k] % self.n_buckets for k in pairs} if hashes
                         else hash_buckets(spark, list(pairs), self.n_buckets))
            buckets = [dict() for _ in range(self.n_buckets)]
            for k, v in pairs.items():
                buckets[bucket_of[k]][k] = v
            self._maps = F.array(*[literal_map(b, value_type) for b in buckets])

    def get(self, col: Column) -> Column:
        """Value for ``col``; null when absent."""
        if self.n_buckets == 1:
            found = F.element_at(self._map, col)
        else:
            bucket = F.element_at(self._maps, (F.pmod(F.xxhash64(col), F.lit(self.n_buckets)) + 1).cast("int"))
            found = F.element_at(bucket, col)
        return F.when(self.keys.contains(col), found)


class Lexicons:
    """What cleaning and scoring look up, built from WordTables.

    Either the word tables are small and travel inside the plan, as the sets and maps
    below, or ``entries`` is set: one table of all known words, which the texts' words are
    joined to (see ``functions.word_join``). Both give the same results.
    """

    def __init__(self, words: WordTables, stop_words: WordSet | None = None, lemma: WordMap | None = None,
                 valence: WordMap | None = None, polarity: WordMap | None = None, boost: WordMap | None = None,
                 intensity: WordMap | None = None, negators: WordSet | None = None,
                 entries: DataFrame | None = None):
        self.words = words
        self.stop_words = stop_words
        self.lemma = lemma
        self.valence = valence
        self.polarity = polarity
        self.boost = boost
        self.intensity = intensity
        self.negators = negators
        self.entries = entries

    @classmethod
    def from_tables(cls, words: WordTables) -> "Lexicons":
        tables = [words.stop_words.select(F.col("word").alias("token"), F.lit("stop").alias("kind")),
                  lemma_frame(words).withColumn("kind", F.lit("lemma")),
                  words.lexicon.withColumn("kind", F.lit("lexicon")), words.modifiers]
        every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
        try:
            # one task reads the tables, and no further than the bound
            rows = bounded_rows(every.where(F.col("token").isNotNull()).coalesce(1)
                                .withColumn("hash", F.xxhash64("token")), "the word tables")
        except LookupTooLarge:
            return cls(words, entries=word_entries(words))
        hashes = {r.token: r.hash for r in rows}

        def values(column: str, value_type: T.DataType = SCORE_TYPE, kinds=None) -> WordMap:
            return WordMap({r.token: r[column] for r in rows if r[column] is not None
                            and (kinds is None or r.kind in kinds)}, value_type, hashes=hashes)
        return cls(
            words,
            stop_words=WordSet(r.token for r in rows if r.kind == "stop"),
            lemma=values("lemma", T.StringType()), valence=values("valence"), polarity=values("polarity"),
            boost=values("boost", kinds=("booster", "dampener")), intensity=values("intensity"),
            negators=WordSet(r.token for r in rows if r.kind == "negator"))
