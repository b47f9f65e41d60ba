"""Non-negative matrix factorisation of TF-IDF tables by multiplicative updates
(Lee and Seung, "Algorithms for Non-negative Matrix Factorization", 2000).

X is never dense, and no factor is ever in one place; a factor holds one row per post or term:

    X  (sentiment, post_id, term, x)    the sparse TF-IDF entries
    W  (sentiment, post_id, w)          a post's weights, an array by topic
    H  (sentiment, term, h)             a term's weights, an array by topic

An update is joins and grouped sums:

    H <- H * (W'X) / (W'W H + eps)      W <- W * (X H') / (W H H' + eps)

W'X and XH' are joins of X with one factor, summed by key; the k x k Gram
matrices W'W and HH' are sums over one factor's rows and have one row per
label, so they are tiny and broadcast. All labels are fitted together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-9


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, v: total + v)


def _gram(factor: DataFrame, value: str, k: int) -> DataFrame:
    """(sentiment, g): for each two topics the sum of their weights' products."""
    v = F.col(value)
    return factor.groupBy("sentiment").agg(F.array(*[
        F.array(*[F.sum(v[min(i, j)] * v[max(i, j)]) for j in range(k)]) for i in range(k)]).alias("g"))


def _updated(x: DataFrame, other: DataFrame, other_key: str, other_value: str,
             factor: DataFrame, key: str, value: str, k: int, eps: float) -> DataFrame:
    """``factor`` after one multiplicative update against ``other``. Rows without entries in X
    become 0, which no later update changes or counts, so they are left out."""
    weights = F.col(other_value)
    products = (x.join(other, ["sentiment", other_key]).groupBy("sentiment", key)
                .agg(F.array(*[F.sum(F.col("x") * weights[i]) for i in range(k)]).alias("_products")))
    own = F.col(value)
    raised = F.zip_with(own, "_products", lambda a, b: a * b)
    modelled = F.transform("g", lambda row: _dot(row, own))
    return (factor.join(products, ["sentiment", key])
            .join(F.broadcast(_gram(other, other_value, k)), "sentiment")
            .select("sentiment", key, F.zip_with(raised, modelled, lambda a, b: a / (b + eps)).alias(value)))


def update_h(x: DataFrame, w: DataFrame, h: DataFrame, k: int, eps: float = EPS) -> DataFrame:
    """One multiplicative update of H."""
    return _updated(x, w, "post_id", "w", h, "term", "h", k, eps)


def update_w(x: DataFrame, w: DataFrame, h: DataFrame, k: int, eps: float = EPS) -> DataFrame:
    """One multiplicative update of W."""
    return _updated(x, h, "term", "h", w, "post_id", "w", k, eps)


def by_topic(k: int, weight) -> Column:
    """An array of ``weight(topic)`` for topics 0 to k - 1."""
    return F.array(*[weight(F.lit(topic)) for topic in range(k)])


def hashed_start(keys: DataFrame, key: str, k: int, seed: int, out: str) -> DataFrame:
    """Deterministic positive start values in [0.1, 1.1) from a hash of
    (key, topic, seed), so no global numbering is needed."""
    return keys.select("sentiment", key, by_topic(
        k, lambda topic: 0.1 + F.pmod(F.xxhash64(F.col(key), topic, F.lit(seed)), F.lit(1000)) / 1000.0).alias(out))


def topic_weights(factor: DataFrame, key: str, value: str) -> DataFrame:
    """(sentiment, topic, key, weight), topics numbered from 1."""
    return (factor.select("sentiment", key, F.posexplode(value).alias("topic", "weight"))
            .select("sentiment", (F.col("topic") + 1).alias("topic"), key, "weight"))


def reconstruction_error(x: DataFrame, w: DataFrame, h: DataFrame, k: int) -> DataFrame:
    """Squared Frobenius error per label over the stored entries of X plus
    the model mass: ||X||^2 - 2 <X, WH> + <W'W, HH'>."""
    cross = (x.join(w, ["sentiment", "post_id"]).join(h, ["sentiment", "term"])
             .groupBy("sentiment").agg(F.sum(F.col("x") * F.col("x")).alias("xx"),
                                       F.sum(F.col("x") * _dot(F.col("w"), F.col("h"))).alias("xwh")))
    model = _gram(w, "w", k).join(_gram(h, "h", k).withColumnRenamed("g", "gh"), "sentiment").select(
        "sentiment", _dot(F.flatten("g"), F.flatten("gh")).alias("mm"))
    return cross.join(model, "sentiment").select(
        "sentiment", (F.col("xx") - 2 * F.col("xwh") + F.col("mm")).alias("error"))


def _table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Entries of X in one part of the posts, about. Parts fit in a task, and few messages pass between them.
PART_ENTRIES = 50_000

POST_PARTS = ("sentiment string, post_part int, posts binary, term_parts binary, places binary, "
              "entry_post binary, entry_term binary, x binary, w binary, h binary, gram binary")
PRODUCTS = "sentiment string, term_part int, post_part int, places binary, products binary, h binary"
TERM_WEIGHTS = "sentiment string, post_part int, term_part int, h binary, gram binary"


def _ints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def _floats(data: bytes, k: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(-1, k)


def _lists(column: pa.ChunkedArray, k: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, k)


def _rows(rows: list[dict], schema: str) -> pa.Table:
    types = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary(), "long": pa.int64(),
             "array<double>": pa.list_(pa.float64())}
    fields = [pa.field(name, types[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    return pa.Table.from_pylist([{name: v.tobytes() if isinstance(v, np.ndarray) else v for name, v in row.items()}
                                 for row in rows], pa.schema(fields))


def _sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Row i: the sum of the rows of ``values`` whose ``at`` is i."""
    return np.stack([np.bincount(at, column, n) for column in values.T], axis=1)


def _post_part(k: int):
    """One part of the posts, from its entries of X with the weights of their post and term."""
    def build(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        posts, first_of_post, entry_post = np.unique(
            entries["post_id"].to_numpy(), return_index=True, return_inverse=True)
        at = entries["term_part"].to_numpy().astype(np.int64) << 32 | entries["place"].to_numpy()
        terms, first_of_term, entry_term = np.unique(at, return_index=True, return_inverse=True)
        return _rows([{
            "sentiment": key[0].as_py(), "post_part": key[1].as_py(), "posts": posts.astype(np.int64),
            "term_parts": terms >> 32, "places": terms & 0xFFFFFFFF,
            "entry_post": entry_post.astype(np.int64), "entry_term": entry_term.astype(np.int64),
            "x": entries["x"].to_numpy(), "w": _lists(entries["w"], k)[first_of_post],
            "h": _lists(entries["h"], k)[first_of_term]}], POST_PARTS)
    return build


def _products(k: int):
    """W'X of each part of the posts, sent to the parts of the terms."""
    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                term_parts, places, h = _ints(row["term_parts"]), _ints(row["places"]), _floats(row["h"], k)
                products = _sums(_ints(row["entry_term"]), _floats(row["x"], 1) * _floats(row["w"], k)[
                    _ints(row["entry_post"])], len(places))
                to, starts = np.unique(term_parts, return_index=True)
                yield from _rows([{
                    "sentiment": row["sentiment"], "term_part": int(part), "post_part": row["post_part"],
                    "places": places[a:b], "products": products[a:b], "h": h[a:b]}
                    for part, a, b in zip(to, starts, [*starts[1:], len(places)])], PRODUCTS).to_batches()
    return send


def _new_h(k: int, eps: float, gram: dict[str, np.ndarray]):
    """A part of the terms after an update: its weights in the order of their places (post_part
    -1), and for each part of the posts the weights of the terms found there."""
    def update(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
        label, part = key[0].as_py(), key[1].as_py()
        sent = sent.to_pylist()
        places = np.concatenate([_ints(row["places"]) for row in sent])
        n = int(places.max()) + 1
        h = np.zeros((n, k))
        h[places] = np.concatenate([_floats(row["h"], k) for row in sent])
        products = _sums(places, np.concatenate([_floats(row["products"], k) for row in sent]), n)
        h = h * products / (h @ gram[label] + eps)
        return _rows([{"sentiment": label, "post_part": -1, "term_part": part, "h": h, "gram": h.T @ h}] + [
            {"sentiment": label, "post_part": row["post_part"], "term_part": part, "h": h[_ints(row["places"])]}
            for row in sent], TERM_WEIGHTS)
    return update


def _new_w(k: int, eps: float, gram: dict[str, np.ndarray]):
    """A part of the posts after an update with the new weights of its terms."""
    def update(key: tuple[pa.Scalar, ...], posts: pa.Table, terms: pa.Table) -> pa.Table:
        if not posts.num_rows:
            return _rows([], POST_PARTS)
        row = posts.to_pylist()[0]
        # a part's terms are in the order of the parts they come from
        h = np.concatenate([_floats(t["h"], k) for t in sorted(terms.to_pylist(), key=lambda t: t["term_part"])])
        w = _floats(row["w"], k)
        products = _sums(_ints(row["entry_post"]), _floats(row["x"], 1) * h[_ints(row["entry_term"])], len(w))
        w = w * products / (w @ gram[row["sentiment"]] + eps)
        return _rows([row | {"w": w, "h": h, "gram": w.T @ w}], POST_PARTS)
    return update


def _gram_of_parts(parts: DataFrame, k: int) -> dict[str, np.ndarray]:
    total = {}
    for row in parts.where(F.col("gram").isNotNull()).select("sentiment", "gram").toLocalIterator():
        total[row.sentiment] = total.get(row.sentiment, 0) + _floats(row.gram, k)
    return total


def _weights_of_posts(k: int):
    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield from pa.table({
                    "sentiment": [row["sentiment"]] * (len(row["posts"]) // 8), "post_id": _ints(row["posts"]),
                    "w": list(_floats(row["w"], k))}).to_batches()
    return unpack


def _weights_of_terms(k: int):
    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                h = _floats(row["h"], k)
                yield from pa.table({
                    "sentiment": [row["sentiment"]] * len(h), "term_part": pa.array([row["term_part"]] * len(h), pa.int32()),
                    "place": pa.array(range(len(h)), pa.int32()), "h": list(h)}).to_batches()
    return unpack


def factorise(x: DataFrame, work: str, k: int = 10, iterations: int = 20, seed: int = 7,
              start: tuple[DataFrame, DataFrame] | None = None, eps: float = EPS) -> tuple[DataFrame, DataFrame]:
    """Fit W and H for every label of X at once, from ``start`` or else a hashed one.

    The rounds are those of ``update_h`` and ``update_w``, over parts of many rows. A part
    of the posts keeps its entries of X; it sends its share of W'X to the parts of the
    terms and gets their new weights back. So a round shuffles a term's weights once for
    each part that has the term, however many posts that are, and never X itself.

    Every new factor is written as a table under ``work`` (shared storage) and read back:
    plans stay small, and a lost executor recomputes at most one update.
    """
    x = _table(x, f"{work}/x")
    w, h = start or (hashed_start(x.select("sentiment", "post_id").distinct(), "post_id", k, seed, "w"),
                     hashed_start(x.select("sentiment", "term").distinct(), "term", k, seed + 1, "h"))
    w, h = _table(w, f"{work}/w0"), _table(h, f"{work}/h0")
    if not iterations:
        return w, h
    n = F.lit(x.count() // PART_ENTRIES + 1)
    in_use = h.join(x, ["sentiment", "term"], "left_semi").withColumn(
        "term_part", F.pmod(F.xxhash64("term"), n).cast("int"))
    place = F.row_number().over(Window.partitionBy("sentiment", "term_part").orderBy("term")) - 1
    terms = _table(in_use.withColumn("place", place), f"{work}/terms")
    entries = (x.join(w, ["sentiment", "post_id"]).join(terms, ["sentiment", "term"])
               .withColumn("post_part", F.pmod(F.xxhash64("post_id"), n).cast("int")).drop("term"))
    posts = _table(entries.groupBy("sentiment", "post_part").applyInArrow(_post_part(k), POST_PARTS), f"{work}/posts0")
    gram = {row.sentiment: np.array(row.g) for row in _gram(w, "w", k).collect()}
    for i in range(1, iterations + 1):
        sent = posts.mapInArrow(_products(k), PRODUCTS)
        weights = _table(sent.groupBy("sentiment", "term_part").applyInArrow(_new_h(k, eps, gram), TERM_WEIGHTS),
                         f"{work}/h{i}")
        gram = _gram_of_parts(weights, k)
        posts = _table(posts.groupBy("sentiment", "post_part").cogroup(
            weights.where("post_part >= 0").groupBy("sentiment", "post_part"))
            .applyInArrow(_new_w(k, eps, gram), POST_PARTS), f"{work}/w{i}")
        gram = _gram_of_parts(posts, k)
    found = weights.where("post_part < 0").mapInArrow(
        _weights_of_terms(k), "sentiment string, term_part int, place int, h array<double>")
    return (posts.mapInArrow(_weights_of_posts(k), "sentiment string, post_id long, w array<double>"),
            terms.drop("h").join(found, ["sentiment", "term_part", "place"]).select("sentiment", "term", "h"))
