"""Documents with similar shingle sets: an exact Jaccard join by partitioning the universe of shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeflow.llm.common import broadcast_if_small, components, discard, identified, restored, stored, table, text_hash
from aeflow.llm.shingles import PRIME, mix, shingle_sets

# Sizes of sets are cut into bands; each starts this many times higher than the one before.
BAND_RATIO = 1.25
# Signatures that a set may have, if it is small; larger ones may have a quarter of their size.
SMALL_BUDGET = 64
# A signature of more sets than this is popular. A set leaves out its popular signatures
# if they are no more than it has segments to spare for them.
POPULAR_SETS = 8
POPULAR_SPARE = 2
# Signatures of nothing, from loose segments with one shingle or none, that a large set has on average.
NOTHING_LEFT = 0.25
TEXTS_AT_ONCE = 1024
# Shingles of a set are counted in so many classes; see _possible.
COUNTED = 256
# Sets of one signature on either side of one comparison; see _across_groups.
BLOCK_SETS = 1024
# So many of a set's smallest signatures go with it, to tell where a pair has met before.
KNOWN = 32


class Band(NamedTuple):
    """How sets of one size band are split: the first ``loose`` of ``segments`` may differ in one shingle."""

    segments: int
    loose: int
    spare: int


def band_starts(limit: int = 1 << 40) -> np.ndarray:
    starts = [1]
    while starts[-1] < limit:
        starts.append(max(starts[-1] + 1, math.ceil(starts[-1] * BAND_RATIO)))
    return np.array(starts)


def allocate(smallest: int, largest: int, percent: int) -> Band:
    """Choose the segments for sets of up to ``largest`` shingles.

    Two such sets that are similar differ in at most H shingles. Each exact segment can
    be spoiled by one difference, each loose one by two; so if exact + 2 loose > H, one
    segment at least still matches. A loose segment is more selective but costs a
    signature for each of its shingles, so there are as many as the budget allows.
    Without its only shingle a loose segment is empty, and so it is for many unrelated sets.
    A large set, with many segments, would have more such popular signatures than it may
    leave out and meet all others of its size, so it gets fewer loose segments.
    ``spare`` segments come on top: a set may leave out so many that are empty, which would
    match by chance. With those for popular signatures, similar sets have more than
    POPULAR_SPARE signatures in common.
    """
    differences = largest * 2 * (100 - percent) // (100 + percent)
    spare = 0

    def fits(loose: int, exact: int) -> bool:
        if exact + loose * largest / exact <= SMALL_BUDGET:
            return True
        mean = smallest / exact
        return exact + loose * largest / exact <= largest // 4 and loose * (1 + mean) * math.exp(-mean) <= NOTHING_LEFT

    for _ in range(8):  # the spare ones make all segments smaller, so more are needed
        needed = differences + 1 + spare + 2 * POPULAR_SPARE
        loose = 0
        while 2 * (loose + 1) <= needed and fits(loose + 1, needed - loose - 1):
            loose += 1
        segments = needed - loose
        mean = smallest / segments
        empty = (segments - loose) * math.exp(-mean)
        if spare >= empty + 2 * math.sqrt(empty) or segments == loose:
            break
        spare = math.ceil(empty + 2 * math.sqrt(empty))
    return Band(segments, loose, spare)


def signatures(values: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of shingle sets, and the number of the set of each.

    Two sets of similarity ``percent`` or more have one in common. A set takes part in its
    own band, and in the next one if a set there can be similar to it.
    """
    starts = band_starts()
    plan = cache(lambda b: allocate(max(1, int(starts[b]) * percent // 100), int(starts[b + 1]) - 1, percent))
    sizes = np.diff(ends, prepend=0)
    own = np.searchsorted(starts, sizes, side="right") - 1
    found, sets = [], []
    for step in (0, 1):
        band = own + step
        chosen = np.flatnonzero((sizes > 0) & (100 * sizes >= percent * starts[band] * (step > 0)))
        if not len(chosen):
            continue
        plans = np.array([plan(int(b)) for b in band[chosen]], np.int64)
        segments, loose, spare = plans.T
        first = segments.cumsum() - segments
        element = np.repeat(ends[chosen] - sizes[chosen], sizes[chosen]) + np.arange(sizes[chosen].sum()) - np.repeat(sizes[chosen].cumsum() - sizes[chosen], sizes[chosen])
        value = values[element]
        owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
        segment = ((value >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        slot = first[owner] + segment
        value = mix(value * PRIME)
        total = np.zeros(segments.sum(), np.uint64)
        np.add.at(total, slot, value)
        count = np.bincount(slot, minlength=len(total))
        slot_owner = np.repeat(np.arange(len(chosen)), segments)
        number = np.arange(len(total)) - first[slot_owner]
        salt = mix((number + 1).astype(np.uint64) * PRIME + band[chosen][slot_owner].astype(np.uint64))
        is_loose = number < loose[slot_owner]
        empty = (count == 0) & ~is_loose
        many = np.bincount(slot_owner[empty], minlength=len(chosen)) > spare
        use = ~empty | many[slot_owner]
        found.append(mix(total[use] ^ salt[use]))
        sets.append(chosen[slot_owner[use]])
        less = is_loose[slot]
        found.append(mix((total[slot[less]] - value[less]) ^ salt[slot[less]]))
        sets.append(chosen[owner[less]])
    return (np.concatenate(found), np.concatenate(sets)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def set_keys(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each set that equal sets share."""
    sums = np.concatenate((np.zeros(1, np.uint64), mix(values * PRIME + np.uint64(1)).cumsum(dtype=np.uint64)))
    starts = np.concatenate(([0], ends[:-1]))
    return mix((sums[ends] - sums[starts]) ^ (ends - starts).astype(np.uint64)).view(np.int64)


def _by_texts(work, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield work(batch.slice(start, TEXTS_AT_ONCE))


def similar_documents(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of each document; see :func:`similar_groups`."""
    return similar_groups(docs, percent, shingle_words).select("doc_id", "n_shingles", "component_id")


def similar_groups(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, text_hash, n_shingles, group (a number that linked documents share) and
    component_id, the smallest doc_id that links reach. An empty table gives no rows.
    Documents without words link with nothing. Null texts count as empty; rows without
    doc_id link like others, but a group takes its name from those that have one. Rows
    with the same doc_id are compared one by one. Other columns are ignored.

    Equal sets are treated as one from the start. Sets with a common signature are
    candidates: first each with the smallest of its signature, then, where that leaves a
    signature's sets in several groups, those of different groups with each other, in
    blocks inside tasks. All that can be similar are compared exactly, on whole texts. So a large group of near copies costs one comparison
    a document and not one a pair, and no link between groups is lost.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    hashed = texts.select("doc_id", "text", text_hash(F.col("text")).alias("text_hash"))
    info = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("key", pa.int64()), ("counts", pa.binary())])

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, ends = shingle_sets(batch.column(1), shingle_words)
        sizes = np.diff(ends, prepend=0)
        place = np.repeat(np.arange(len(ends)), sizes) * COUNTED + (mix(values) % np.uint64(COUNTED)).astype(np.int64)
        counts = np.minimum(np.bincount(place, minlength=len(ends) * COUNTED), 255).astype(np.uint8)
        counts = [c.tobytes() for c in counts.reshape(-1, COUNTED)]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes), pa.array(set_keys(values, ends)), pa.array(counts, pa.binary())], schema=info)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, ends = shingle_sets(batch.column(0), shingle_words)
        found, sets = signatures(values, ends, percent)
        return pa.RecordBatch.from_pydict({"signature": found.view(np.int64), "key": set_keys(values, ends)[sets]})

    sets = stored(hashed.mapInArrow(lambda b: _by_texts(describe, b), "doc_id long, text_hash long, n_shingles long, key long, counts binary"), "shingle-sets")
    signed = texts.select("text").mapInArrow(lambda b: _by_texts(sign, b), "signature long, key long")
    members = _selective(signed)

    # One text stands for all documents with the same set.
    classes = sets.where("n_shingles > 0").groupBy("key").agg(F.first("n_shingles").alias("n"), F.first("counts").alias("counts"), F.min("doc_id").alias("doc_id"))

    first = members.where("key != least").select(F.col("least").alias("a"), F.col("key").alias("b")).distinct()
    links = _compare(_possible(first, classes, percent), classes, texts, percent, shingle_words)
    groups = components(links, "a", "b")
    everyone = members.join(groups, F.col("key") == F.col("node"), "left").select("signature", "key", "least", F.coalesce("component", "key").alias("group"))
    blocks = F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks")
    split = everyone.groupBy("signature").agg(F.min("group").alias("x"), F.max("group").alias("y"), blocks).where("x < y")
    # Pairs with the smallest of the signature have been compared already.
    split = everyone.where("key != least").join(split.select("signature", "blocks"), "signature")
    links = links.union(_compare(_across_groups(split, classes.join(_smallest_signatures(members), "key"), percent), classes, texts, percent, shingle_words))

    groups = components(links, "a", "b")
    named = sets.join(groups, (F.col("key") == F.col("node")) & (F.col("n_shingles") > 0), "left")
    named = named.select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "key").alias("group"))
    names = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    out = named.join(names, "group", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "text_hash", "n_shingles", "group", component.alias("component_id"))


def _selective(signed: DataFrame) -> DataFrame:
    """Signatures that several sets share: signature, key, and the least key of the signature.

    Passages that many documents quote give them a few signatures in common, though the
    documents differ. Such popular signatures are left out by every set that has no more of
    them than POPULAR_SPARE. Similar sets have more signatures than that in common; if all of
    those are popular, both sets keep them, and otherwise one that is not popular remains.
    """
    # One pass and one shuffle of the signatures. A set has many, so even one that most sets
    # share is a small part of all rows.
    same = Window.partitionBy("signature")
    shared = signed.select("signature", "key", F.min("key").over(same).alias("least"), F.max("key").over(same).alias("most"))
    signatures = members = stored(shared.where("least < most").select("signature", "key").distinct(), "signatures")
    popular = members.groupBy("signature").agg(F.count("*").alias("sets")).where(F.col("sets") > POPULAR_SETS)
    popular = members.join(popular.select("signature"), "signature")
    few = popular.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") <= POPULAR_SPARE)
    members = members.join(popular.join(few.select("key"), "key"), ["signature", "key"], "left_anti")
    # Similar sets share many signatures. Of those with the same sets, one is enough.
    mixed = F.xxhash64("key")
    same_sets = [F.count("*").alias("sets"), F.bit_xor("key").alias("x"), F.bit_xor(mixed).alias("y")]
    shared = members.groupBy("signature").agg(F.min("key").alias("least"), F.max("key").alias("most"), *same_sets).where("least < most")
    shared = shared.groupBy("least", "most", "sets", "x", "y").agg(F.min("signature").alias("signature"))
    selective = stored(members.join(shared.select("signature", "least"), "signature"), "shared-signatures")
    discard(signatures)
    return selective


def _near(n: np.ndarray, counts: np.ndarray, other_n: np.ndarray, other_counts: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can be similar by their numbers of shingles in each class.

    Two sets differ in at least as many shingles as these numbers do, so this loses none.
    """
    apart = (np.maximum(counts, other_counts) - np.minimum(counts, other_counts)).sum(axis=1, dtype=np.int64)
    return apart * (100 + percent) <= (n + other_n) * (100 - percent)


def _counts(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COUNTED)


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys that can be similar by size and shingle counts."""
    sizes = classes.select("key", "n", "counts")
    pairs = pairs.join(sizes.toDF("a", "n_a", "counts_a"), "a").join(sizes.toDF("b", "n_b", "counts_b"), "b")
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n_a, counts_a, n_b, counts_b = batch.columns
            fits = _near(n_a.to_numpy(), _counts(counts_a), n_b.to_numpy(), _counts(counts_b), percent)
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(fits))

    return pairs.select("a", "b", "n_a", "counts_a", "n_b", "counts_b").mapInArrow(near, "a long, b long")


def _smallest_signatures(members: DataFrame) -> DataFrame:
    """key and known: the KNOWN smallest signatures of each set, filled up with the largest number."""
    filled = F.concat(F.array_sort(F.collect_list("signature")), F.array_repeat(F.lit((1 << 63) - 1), KNOWN))
    return members.groupBy("key").agg(F.slice(filled, 1, KNOWN).alias("known"))


def _across_groups(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set keys that share a signature, are in different groups and can be similar.

    ``members`` has signature, key, group and blocks, the number of blocks that the sets of
    the signature are cut into. Each two blocks meet in one task, and only pairs that pass
    leave it. A pair that is known to share a smaller signature too has met there and is left out.
    """
    rows = members.join(classes.select("key", "n", "counts", "known"), "key")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sets = F.collect_list(F.struct("key", "group", "n", "block", "counts", "known")).alias("sets")
    met = rows.groupBy("signature", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).agg(sets)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, two_blocks, signature = batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()
            flat = sets.flatten()
            key, group, n, block = (flat.field(c).to_numpy() for c in ("key", "group", "n", "block"))
            counts = _counts(flat.field("counts"))
            known = flat.field("known").flatten().to_numpy().reshape(-1, KNOWN)
            ends = np.cumsum(pc.list_value_length(sets).to_numpy()).tolist()
            for start, end, apart, here in zip([0, *ends], ends, two_blocks, signature):
                found = [np.zeros((2, 0), np.int64)]
                for i in range(start, end - 1):
                    rest = slice(i + 1, end)
                    fits = (group[rest] != group[i]) & (100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i]))
                    if apart:
                        fits &= block[rest] != block[i]
                    j = i + 1 + np.flatnonzero(fits)
                    if len(j):
                        j = j[_near(n[i], counts[i], n[j], counts[j], percent)]
                        j = j[~np.isin(known[j], known[i][known[i] < here]).any(axis=1)]
                        found.append(np.stack((np.minimum(key[i], key[j]), np.maximum(key[i], key[j]))))
                if len(found) > 1:
                    a, b = np.concatenate(found, axis=1)
                    yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return met.select("sets", (F.col("x") != F.col("y")).alias("apart"), "signature").mapInArrow(near, "a long, b long").distinct()


def _compare(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough."""
    pairs = stored(pairs, "pairs")
    wanted = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "key").select("doc_id", "key")
    # Null is an id like any other here.
    wanted = stored(wanted.withColumnRenamed("doc_id", "id"), "wanted-texts")
    whole = texts.join(broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("id")))

    def sets_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, ends = shingle_sets(batch.column(1), shingle_words)
        fits = set_keys(values, ends) == batch.column(0).to_numpy()
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["key", "text"]).filter(pa.array(fits))

    # Rows with the same doc_id may have other texts; those of the wrong set are dropped.
    whole = stored(whole.select("key", "text").mapInArrow(lambda b: _by_texts(sets_of, b), "key long, text string").dropDuplicates(["key"]), "texts")

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = []
        for column in (2, 3):
            coded = batch.column(column).dictionary_encode()
            values, ends = shingle_sets(coded.dictionary, shingle_words)
            each = np.split(values, ends[:-1])
            sets.append([each[i] for i in coded.indices.to_pylist()])
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
        both = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64) - common
        return batch.select([0, 1]).filter(pa.array(100 * common >= percent * both))

    sides = pairs.join(whole.toDF("a", "text_a"), "a").join(whole.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    links = stored(sides.mapInArrow(lambda b: _by_texts(check, b), "a long, b long"), "links")
    discard(pairs, wanted, whole)
    return links


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id.

    A document without doc_id stays only where no other of its group has one; of several
    texts with the smallest doc_id, one stays. Documents without words stay. Rows equal in
    doc_id and text stay once. Columns stay as they are.
    """
    groups = stored(similar_groups(docs, **options), "near-copies")
    wordless = groups.where("n_shingles = 0").select("doc_id", "text_hash")
    named = groups.where("n_shingles > 0 and doc_id <=> component_id")
    kept = named.groupBy("group").agg(F.first("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"))
    kept = kept.select("doc_id", "text_hash").union(wordless)
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return restored(identified(docs).join(kept, same, "left_semi").dropDuplicates(["id", "hash"]), docs)


def link_all_documents(spark, folder: str) -> DataFrame:
    """Near copies over the whole documents table, on four-word shingles at 85 percent."""
    return similar_documents(table(spark, folder, "documents"), percent=85, shingle_words=4)
