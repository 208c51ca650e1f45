"""Homomorphic fingerprints of documents.

A paragraph is hashed into a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, each component modulo a power of two. So equal texts
have equal fingerprints whatever the paragraphs' order, and inserting or deleting a
paragraph adds or subtracts its vector (:func:`combined`) without the document.

The first components hash the whole paragraph, for equality. The others count the
paragraph's word pairs under random bits: their sums are a random projection, so
the likeness of two documents can be read off their fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.tables import stored

# Components for equality, modulo 2**32, and packed pairs of counters for likeness, modulo 2**31 each.
EXACT = 4
PACKED = 64
_LOW = (1 << 31) - 1
_MODULUS = 1 << 32


def _fingerprints(texts: DataFrame) -> DataFrame:
    """``(id, part, vector)`` of ``texts(id, part, text)``; ``vector`` is null for an empty text."""
    paragraphs = texts.select("id", "part", F.explode(F.split("text", "\n")).alias("paragraph")).filter("paragraph != ''")
    words = F.split("paragraph", " ")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    # The paragraph itself would be repeated with each of its pairs, so only its hashes go along.
    whole = [F.xxhash64("paragraph", F.lit(seed)).bitwiseAND(_MODULUS - 1).alias(f"whole{seed}") for seed in range(EXACT)]
    own = paragraphs.select("id", "part", pairs.alias("pairs"), *whole).select(
        "id", "part", F.posexplode("pairs").alias("position", "pair"), *[f"whole{seed}" for seed in range(EXACT)])
    bits = [F.xxhash64("pair", F.lit(seed)) for seed in range(PACKED // 32)]
    own = own.select("id", "part", *[b.alias(f"bits{i}") for i, b in enumerate(bits)], *[
        F.when(F.col("position") == 0, F.col(f"whole{seed}")).otherwise(F.lit(0)).alias(f"exact{seed}") for seed in range(EXACT)])
    mask = F.lit(1 | 1 << 31)
    sums = [F.sum(f"exact{i}") % _MODULUS for i in range(EXACT)] + [F.count(F.lit(1))]
    sums += [F.sum(F.shiftrightunsigned(f"bits{i // 32}", i % 32).bitwiseAND(mask)) for i in range(PACKED)]
    return own.groupBy("id", "part").agg(*[s.alias(f"c{i}") for i, s in enumerate(sums)]).select(
        "id", "part", F.array(*[f"c{i}" for i in range(len(sums))]).alias("vector"))


def empty_vector() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), EXACT + 1 + PACKED)


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """Vector of a text with the paragraphs of ``b`` inserted (``sign`` 1) or deleted (-1)."""
    added = F.zip_with(a, b, lambda x, y: x + sign * y)
    return F.transform(added, lambda x, i: F.when(i < EXACT, F.pmod(x, F.lit(_MODULUS))).otherwise(x))


def likeness(a: Column, b: Column) -> Column:
    """Cosine likeness of two vectors' word pairs, 0 to 1: 1 for equal vectors, 0 if one text only is empty."""
    def counters(v: Column) -> Column:
        total = F.element_at(v, EXACT + 1)
        packed = F.slice(v, EXACT + 2, PACKED)
        return F.transform(
            F.concat(F.transform(packed, lambda x: x.bitwiseAND(_LOW)), F.transform(packed, lambda x: F.shiftright(x, 31))),
            lambda ones: (2 * ones - total).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = counters(a), counters(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(x, y) / size)))


def fingerprint_text(vector: Column) -> Column:
    """A vector as text: its components in hexadecimal, joined by dots."""
    return F.array_join(F.transform(vector, F.hex), ".")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, vector)`` for each id of ``docs``.

    Null and empty texts have the zero vector. Rows that repeat an id count as
    one document that holds the paragraphs of all of them.
    """
    source = docs.select(F.col(id_column).alias("id"), F.lit(0).alias("part"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = _fingerprints(source).select("id", "vector")
    ids = source.select("id").distinct()
    return ids.join(found, ids["id"].eqNullSafe(found["id"]), "left").select(
        ids["id"].alias(id_column), F.coalesce("vector", empty_vector()).alias("vector"))


def following(ids: DataFrame) -> DataFrame:
    """``(id, next_id)`` of distinct ids in descending order; the first follows the last.

    Ids are ordered within ranges, and only each range's first id is compared
    across ranges, so no task sees all ids.
    """
    ranged = stored(ids.repartitionByRange(F.desc("id")).withColumn("block", F.spark_partition_id()), "id-ranges")
    heads = ranged.groupBy("block").agg(F.max("id").alias("head")).orderBy("block").collect()
    if not heads:
        return ids.withColumn("next_id", F.col("id"))
    # One row per range.
    order = [(row["block"], heads[(i + 1) % len(heads)]["head"]) for i, row in enumerate(heads)]
    after = ids.sparkSession.createDataFrame(order, "block int, after long")
    within = Window.partitionBy("block").orderBy(F.desc("id"))
    return ranged.withColumn("within", F.lead("id").over(within)).join(F.broadcast(after), "block").select(
        *ids.columns, F.coalesce("within", "after").alias("next_id"))


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    The copy's last ``floor(n_chars / 2)`` characters are replaced by the first
    as many, or all, of the next document's, in descending order of ids; the first
    document follows the last. Returns ``(id_column, n_chars, edited_sha256,
    vector, edited_vector, near_edited, near_next)``. Null texts count as empty;
    of rows that repeat an id one is taken, and rows without an id are left out.
    """
    texts = (docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
             .filter("id IS NOT NULL").repartition("id").dropDuplicates(["id"]))
    sizes = docs.select(F.col(id_column).cast("long").alias("id"), F.length(F.coalesce(text_column, F.lit(""))).alias("n"))
    links = stored(following(sizes.filter("id IS NOT NULL").groupBy("id").agg(F.max("n").alias("n"))), "next-ids")
    half = F.floor(F.length("text") / 2).cast("int")
    # The following text gives as much as any row of the document could need; the exact cut comes below.
    given = texts.join(links.select(F.col("next_id").alias("id"), F.col("id").alias("to"), F.floor(F.col("n") / 2).alias("k")), "id")
    given = given.select(F.col("to").alias("id"), F.substring("text", F.lit(1), F.col("k").cast("int")).alias("given"))
    edited = texts.join(given, "id").select("id", "text", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("given", F.lit(1), half)).alias("edited"))
    parts = edited.select("id", F.posexplode(F.array("text", "edited")).alias("part", "text"))
    known = edited.select("id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    vectors = _fingerprints(parts).groupBy("id").agg(
        F.max(F.when(F.col("part") == 0, F.col("vector"))).alias("vector"),
        F.max(F.when(F.col("part") == 1, F.col("vector"))).alias("edited_vector"))
    found = stored(known.join(vectors, "id", "left").select(
        "id", "n_chars", "edited_sha256", F.coalesce("vector", empty_vector()).alias("vector"),
        F.coalesce("edited_vector", empty_vector()).alias("edited_vector")), "fingerprints")
    ahead = found.select(F.col("id").alias("next_id"), F.col("vector").alias("next_vector"))
    return found.join(links.select("id", "next_id"), "id").join(ahead, "next_id").select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", "vector", "edited_vector",
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
