"""Near-duplicate documents by weighted MinHash signatures and exact verification.

A document is the multiset of its five-word shingles; two documents are linked
if their weighted Jaccard similarity is at least 0.8, and linked documents form
classes. The steps:

1. One pass over the texts makes each document's shingle digest and the band
   keys of its signature (:mod:`filingspark.llm.bag_minhash`).
2. Documents with equal digests are copies and collapse into one representative,
   pre-aggregated before the shuffle, so a text copied a billion times costs one row.
3. Representatives that share a band key meet in a bucket. Small buckets emit their
   pairs; in a larger one, as a family of texts from one template makes, every text is
   compared with one centre, the text that meets most others, so the work stays in
   proportion to the family. Linked texts form classes.
4. Texts of a larger bucket that are still in different classes are compared if they
   share one of their rarest shingles, which texts of 0.8 or more always do. The words
   of a template are not among these, so texts that only share it do not meet.
5. Whole texts of every pair are compared by multiset overlap. Connected components of
   the links are the classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.bag_minhash import band_keys, shingle_counts, signatures
from filingspark.llm.tables import rows_with_ids, rows_without_ids, stored
from filingspark.llm.words import mix, split_words, text_blocks
from filingspark.operators.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# 24 bands of 4 components miss a pair of similarity 0.8 once in 300,000 times.
BANDS = 24
BAND_ROWS = 4
# Buckets of up to so many members emit their pairs.
PAIRED_MEMBERS = 4
# Counters that tell rare shingles from frequent ones.
COUNTER_BITS = 18


def document_keys(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, digest, keys)`` per row of ``docs(id, text)``.

    Texts with equal shingle multisets have equal digests; a text without words
    has the digest of its raw characters and no band keys.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = split_words(block.column("text"))
            owner, shingles, counts = shingle_counts(words.hashes, words.bounds, shingle_words)
            signature = signatures(owner, shingles, counts, block.num_rows, BANDS * BAND_ROWS)
            bands = np.hstack((band_keys(signature, BAND_ROWS), ~band_keys(signature, 2 * BAND_ROWS)))
            cuts = np.searchsorted(owner, np.arange(block.num_rows + 1))
            digests, filled = [], np.diff(cuts) > 0
            for row in range(block.num_rows):
                a, b = cuts[row], cuts[row + 1]
                content = (shingles[a:b].tobytes() + counts[a:b].tobytes() if b > a
                           else (block.column("text")[row].as_py() or "").encode())
                digests.append(hashlib.blake2b(content, digest_size=16).digest())
            offsets = np.concatenate(([0], np.cumsum(filled * bands.shape[1]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(bands[filled].reshape(-1).view(np.int64)))],
                names=["id", "digest", "keys"])

    return docs.mapInArrow(keys, "id long, digest binary, keys array<long>")


def shared_bands(representatives: DataFrame) -> DataFrame:
    """The buckets of ``n`` members, two or more, of ``representatives(id, keys)``.

    Returns ``(key, id, n, meetings)``, where ``meetings`` sums ``n`` over all buckets of the text.
    """
    rows = representatives.select("id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = rows.join(shared, "key")
    meetings = members.groupBy("id").agg(F.sum("n").alias("meetings"))
    return stored(members.join(meetings, "id"), "shared-bands")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of the small buckets among ``members(key, id, n)``."""
    buckets = members.filter(F.col("n") <= PAIRED_MEMBERS).groupBy("key").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    pairs = F.flatten(F.transform("ids", lambda a: F.transform(
        F.filter("ids", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return buckets.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()


def divided_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``(key, id, meetings, class)`` of the larger buckets among ``members(key, id, n)`` that hold several classes."""
    # A text looks its class up once, not once for each of its buckets.
    texts = members.filter(F.col("n") > PAIRED_MEMBERS).groupBy("id", "meetings").agg(F.collect_list("key").alias("keys"))
    placed = (texts.join(classes, "id", "left")
              .select(F.explode("keys").alias("key"), "id", "meetings", F.coalesce("component", "id").alias("class")))
    divided = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    return placed.join(divided.select("key"), "key", "left_semi")


def centre_pairs(divided: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of each bucket's centre and its texts of other classes.

    The centre is the text that meets most others in all its buckets, as the
    original of many edited copies does.
    """
    centres = divided.groupBy("key").agg(F.min(F.struct(-F.col("meetings"), "id", "class")).alias("centre"))
    pairs = divided.join(centres, "key").filter(F.col("class") != F.col("centre.class"))
    return pairs.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def shingle_elements(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; its n-th occurrence is an element of its own, so multisets become sets."""
    words = split_words(column)
    owner, shingles, counts = shingle_counts(words.hashes, words.bounds, shingle_words)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(owner, counts), mix(np.repeat(shingles, counts) + nth.astype(np.uint64))


def rare_pairs(texts: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Distinct pairs ``(a, b)`` of ``texts(id, class, text)`` of different classes that may reach ``threshold``.

    In any common order of all shingles, two similar texts share one of their
    first ones. The longer text needs ``1 - threshold`` of its shingles for that, the
    shorter one only about half as many. Rare shingles come first.
    """
    slots = 1 << COUNTER_BITS
    shift = np.uint64(64 - COUNTER_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for block in text_blocks(batches, "text"):
            total += np.bincount((shingle_elements(block.column("text"), shingle_words)[1] >> shift).astype(np.int64), minlength=slots)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    # At most one row per counter, whatever the input.
    counted = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(slots, np.int64)
    frequency[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            owner, elements = shingle_elements(block.column("text"), shingle_words)
            order = np.lexsort((elements, shared.value[(elements >> shift).astype(np.int64)], owner))
            owner, elements = owner[order], elements[order]
            sizes = np.bincount(owner, minlength=block.num_rows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # Rounding must not cut a shingle off.
            longer = sizes - np.ceil(threshold * sizes - 1e-6) + 1
            shorter = sizes - np.ceil(2 * threshold / (1 + threshold) * sizes - 1e-6) + 1
            kept = place < longer[owner]
            rows = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(elements[kept].view(np.int64)), block.column("id").take(rows), block.column("class").take(rows),
                 pa.array(sizes[owner[kept]]), pa.array(place[kept]), pa.array((place < shorter[owner])[kept])],
                names=["element", "id", "class", "size", "place", "short"])

    rows = texts.mapInArrow(first_shingles, "element long, id long, class long, size long, place long, short boolean")
    rows = stored(rows, "rare-shingles")
    divided = rows.groupBy("element").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    rows = rows.join(divided.select("element"), "element", "left_semi")
    shorter = rows.filter("short").select("element", *[F.col(c).alias(f"{c}_b") for c in ("id", "class", "size", "place")])
    # The first shared shingle leaves room for as many more as the two sizes ask for.
    needed = F.ceil(threshold / (1 + threshold) * (F.col("size") + F.col("size_b")) - 1e-6)
    pairs = rows.join(shorter, "element").filter(
        (F.col("class") != F.col("class_b")) & (F.col("size_b") <= F.col("size"))
        & (F.col("place") <= F.col("size") - needed) & (F.col("place_b") <= F.col("size_b") - needed))
    return pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def verified_links(pairs: DataFrame, docs: DataFrame, threshold: float = THRESHOLD,
                   shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts reach ``threshold``, with their ``similarity``."""

    def counts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(column)
        owner, shingles, counts = shingle_counts(words.hashes, words.bounds, shingle_words)
        return owner, shingles | owner.astype(np.uint64), counts, np.bincount(owner, counts, len(column))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "a_text"):
            for part in text_blocks(iter([block]), "b_text"):
                owner, left, n_left, size_left = counts_of(part.column("a_text"))
                _, right, n_right, size_right = counts_of(part.column("b_text"))
                _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
                common = np.bincount(owner[i], np.minimum(n_left[i], n_right[j]), part.num_rows)
                similarity = common / np.maximum(size_left + size_right - common, 1)
                kept = pa.array(similarity >= threshold)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a").filter(kept), part.column("b").filter(kept),
                     pa.array(similarity).filter(kept)], names=["a", "b", "similarity"])

    texts = docs.select("id", "text")
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
            .select("a", "b", "a_text", "b_text"))
    return both.mapInArrow(verify, "a long, b long, similarity double")


def link_classes(links: DataFrame) -> DataFrame:
    """``(id, component)`` of the connected components of ``links(a, b)``; a component's name is its smallest id.

    Every document first joins its smallest neighbour. Links then run between
    those, and the many links to one centre become few before components are searched.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("to")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("to")))
    joined = stored(both.groupBy("id").agg(F.least(F.col("id"), F.min("to")).alias("parent")), "smallest-neighbours")

    def parent_of(name: str) -> DataFrame:
        return joined.select(F.col("id").alias(name), F.col("parent").alias(f"{name}_parent"))

    contracted = (links.select("a", "b").join(parent_of("a"), "a").join(parent_of("b"), "b")
                  .filter("a_parent != b_parent").select("a_parent", "b_parent"))
    # A parent may have joined a neighbour of its own.
    chained = joined.filter("id != parent").select(F.col("id").alias("a_parent"), F.col("parent").alias("b_parent"))
    chained = chained.join(joined.select(F.col("parent").alias("a_parent")).distinct(), "a_parent", "left_semi")
    components = connected_components(contracted.unionByName(chained).distinct(), "a_parent", "b_parent")
    return joined.join(components.withColumnRenamed("vertex", "parent"), "parent", "left").select(
        "id", F.coalesce("component", "parent").alias("component"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """``(id_column, class_id)``: the near-duplicate class of each document.

    ``class_id`` is the smallest id in the class. Null texts count as empty, and
    equal texts, empty ones included, share a class. Rows that repeat an id with
    other text count as one document with either text. Rows without an id are left out.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    source = source.filter("id IS NOT NULL")
    keys = stored(document_keys(source), "document-keys")
    digests = keys.select("id", "digest")
    copies = digests.groupBy("digest").agg(F.min("id").alias("representative"))
    representatives = (keys.join(copies.select(F.col("representative").alias("id")).distinct(), "id", "left_semi")
                       .filter("size(keys) > 0"))
    members = shared_bands(representatives.select("id", "keys"))
    # Only these texts are compared, so the others are not moved again.
    texts = stored(rows_with_ids(source, members.select("id").distinct(), "id"), "compared-texts")
    large = members.filter(F.col("n") > PAIRED_MEMBERS).withColumn("class", F.col("id"))
    near = candidate_pairs(members).union(centre_pairs(large)).distinct()
    links = stored(verified_links(near, texts, threshold), "links")
    divided = divided_members(members, stored(link_classes(links), "classes"))
    rest = rare_pairs(texts.join(divided.select("id", "class").distinct(), "id"), threshold)
    classes = link_classes(links.union(stored(verified_links(rest, texts, threshold), "rare-links")))
    known = classes.withColumnRenamed("id", "representative")
    found = copies.join(known, "representative", "left").select(
        "digest", F.coalesce("component", "representative").alias("class_id"))
    return (digests.join(found, "digest").groupBy(F.col("id").alias(id_column)).agg(F.min("class_id").alias("class_id")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class, the one of the smallest id; rows without an id stay."""
    classes = near_duplicate_classes(docs, id_column, text_column, threshold)
    dropped = stored(classes.filter(F.col("class_id") != F.col(id_column)).select(id_column), "dropped-copies")
    return rows_without_ids(docs, dropped, id_column)
