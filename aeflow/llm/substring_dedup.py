"""Remove every string of a fixed length that also occurs elsewhere, on whole texts as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.llm.common import identified, restored, stored, table, text_hash
from aeflow.llm.shingles import PRIME, mix
from aeflow.llm.suffixes import MAX_BYTES, repeated_starts

MIN_BYTES = 200
GRAM = 16
# Bytes of text whose pieces are found at once; a longer text is taken alone.
TEXT_BYTES = 1 << 21
# Groups with more different pieces than this don't fit one transform.
POPULAR_PIECES = 3000
SEPARATOR = 0xFF  # occurs in no UTF-8 text


def _pieces(data: bytes, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into pieces, so that equal strings of ``length`` bytes get the same key.

    A string's anchor is its gram with the smallest hash, the first if there are several.
    Strings that start next to each other and have the same anchor form a piece, cut in
    two where the anchor passes the middle. All strings of a piece contain the bytes that
    its key is taken from, so equal strings have equal keys, and chance matches of the
    anchor alone don't count. Returns key, hash of the whole piece, text number, place of
    the first string in its text, and number of strings.
    """
    n = len(data)
    half = (length - GRAM) // 2
    padded = data + bytes(GRAM)
    eight = np.ndarray((n + 8,), "<u8", padded, 0, (1,))
    grams = mix(eight[:n] * PRIME ^ mix(eight[8 : n + 8]))
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    ends = sizes.cumsum()
    counts = np.maximum(0, sizes - length + 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = np.repeat(ends - sizes - (counts.cumsum() - counts), counts) + np.arange(counts.sum())
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    late = anchor - start >= half
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (late[1:] != late[:-1]) | (text[1:] != text[:-1]))))[: len(start)]
    strings = np.diff(first, append=len(start))
    text, start, anchor, late = text[first], start[first], anchor[first], late[first]
    powers = np.cumprod(np.full(n, PRIME))
    inverse = np.cumprod(np.full(n, pow(int(PRIME), -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams * powers)))
    between = lambda a, b: mix((sums[b - GRAM + 1] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
    key = np.where(late, between(np.where(late, anchor - half, start), anchor + GRAM), between(anchor, np.where(late, anchor + GRAM, anchor - half + 1 + length)))
    whole = between(start, start + strings + length - 1)
    return (key ^ late.astype(np.uint64)).view(np.int64), whole.view(np.int64), text, start - (ends - sizes)[text], strings


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def _find_repeats(rows: list[tuple[int, int, bytes, int]], length: int) -> pa.RecordBatch:
    """Repeated strings of pieces (key, whole, bytes, copies) that are put through one transform.

    Pieces with copies only serve to find those of the others.
    """
    separator = bytes([SEPARATOR])
    ring = np.frombuffer(separator.join([*(data for _, _, data, _ in rows), separator * length]), np.uint8)
    found = repeated_starts(ring, length)
    out, at = [], 0
    for key, whole, data, copies in rows:
        if copies == 1:
            out += [(key, whole, a, n) for a, n in _runs(found[at : at + len(data) - length + 1])]
        at += len(data) + 1
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out), REPEATS)] if out else [pa.array([], t.type) for t in REPEATS], schema=REPEATS)


PIECES = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("key", pa.int64()), ("whole", pa.int64()), ("start", pa.int32()), ("strings", pa.int32())])
REPEATS = pa.schema([("key", pa.int64()), ("whole", pa.int64()), ("first", pa.int32()), ("n", pa.int32())])
CUT = pa.schema([("key", pa.int64()), ("whole", pa.int64()), ("copies", pa.int64()), ("popular", pa.bool_()), ("data", pa.binary())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("text_key", pa.int64())])
ddl = lambda schema: ", ".join(f"{f.name} {({'int64': 'long', 'int32': 'int', 'bool': 'boolean'}).get(str(f.type), str(f.type))}" for f in schema)


def _text_key(text: Column, doc_id: Column) -> Column:
    """Tells texts of one doc_id apart; odd where there is no doc_id."""
    return text_hash(text).bitwiseAND(F.lit(-2)).bitwiseOR(doc_id.isNull().cast("long"))


def remove_repeated_strings(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the other
    bytes, joined; they may split a character) and text_key, which tells texts of one doc_id
    apart. An empty table gives no rows. Strings are judged on the whole input, the
    same text included, and never cross texts. Null texts count as empty, and texts shorter
    than ``length`` stay whole. Repeated rows are copies of each other. Other columns are
    ignored.

    Texts are cut into short pieces such that equal strings lie in pieces with equal keys.
    Pieces with a key of their own cannot hold a repeat. Different pieces of the others are
    dealt out by key, and a Burrows-Wheeler transform of many groups at once finds the
    strings that occur twice. Equal pieces go in once: they repeat each other anyway, and
    no group is gathered for all its copies.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), _text_key(F.col("text"), F.col("doc_id")).alias("text_key"), text.alias("data"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(2)).to_numpy().astype(np.int64)
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(sizes.cumsum(), sizes[:at].sum() + TEXT_BYTES)))
                some = batch.slice(at, end - at)
                if sizes[at:end].max() >= length:
                    key, whole, number, start, strings = _pieces(b"".join(some.column(2).to_pylist()), sizes[at:end], length)
                    rows = pa.array(number)
                    yield pa.RecordBatch.from_arrays([some.column(0).take(rows), some.column(1).take(rows), pa.array(key), pa.array(whole), pa.array(start, pa.int32()), pa.array(strings, pa.int32())], schema=PIECES)
                at = end

    pieces = texts.mapInArrow(cut, ddl(PIECES))
    shared = pieces.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    pieces = stored(pieces.join(shared, "key"), "shared-pieces")
    different = pieces.groupBy("key", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "strings")).alias("at"))
    different = stored(different, "different-pieces")
    # Copies repeat each other as they are. A piece without copies is compared with the others of its key.
    copied = different.where("copies > 1").select("key", "whole", F.lit(0).alias("first"), F.col("at.strings").alias("n"))
    groups = different.groupBy("key").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1")
    groups = groups.select("key", (F.col("n") > POPULAR_PIECES).alias("popular"))
    wanted = different.join(groups, "key").select("at.doc_id", "at.text_key", F.struct("key", "whole", "copies", "popular", "at.start", "at.strings").alias("piece"))
    wanted = wanted.groupBy("doc_id", "text_key").agg(F.collect_list("piece").alias("pieces"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some, found = batch.slice(start, 256), []
                for data, each in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    found += [(p["key"], p["whole"], p["copies"], p["popular"], data[p["start"] : p["start"] + p["strings"] + length - 1]) for p in each]
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), CUT)], schema=CUT)

    # Rows with equal doc_id and text are one text here; any of them will do.
    bytes_of = texts.join(wanted, ["doc_id", "text_key"]).select("data", "pieces").mapInArrow(take, ddl(CUT))
    bytes_of = stored(bytes_of, "piece-bytes")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, group, group_size = [], 0, [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[-1][0] != row[0]:
                    if size + group_size + length > MAX_BYTES:
                        yield _find_repeats(rows, length)
                        rows, size = [], 0
                    rows += group
                    size, group, group_size = size + group_size, [], 0
                group.append(row)
                group_size += len(row[2]) + 1
        if rows and size + group_size + length > MAX_BYTES:
            yield _find_repeats(rows, length)
            rows = []
        if rows or group:
            yield _find_repeats(rows + group, length)

    groups = bytes_of.where("not popular").select("key", "whole", "data", "copies").dropDuplicates(["key", "whole"])
    repeats = groups.repartition("key").sortWithinPartitions("key").mapInArrow(transform, ddl(REPEATS))

    # The strings of popular groups are compared one by one, over the whole cluster.
    each = bytes_of.where("popular").select("key", "whole", "copies", "data", F.explode(F.sequence(F.lit(0), F.octet_length("data") - length)).alias("first"))
    each = each.select("key", "whole", "copies", "first", F.md5(F.substring("data", F.col("first") + 1, F.lit(length))).alias("string"))
    often = each.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    # A piece has few strings, so those that follow each other become one run.
    firsts = each.where("copies = 1").join(often, "string").groupBy("key", "whole").agg(F.collect_set("first").alias("f"))
    starts = F.array_sort(F.filter("f", lambda x: ~F.array_contains("f", x - 1)))
    ends = F.array_sort(F.filter("f", lambda x: ~F.array_contains("f", x + 1)))
    runs = firsts.select("key", "whole", F.inline(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), (b - a + 1).alias("n")))))
    repeats = repeats.union(runs).union(copied)

    spans = pieces.join(repeats, ["key", "whole"]).select("doc_id", "text_key", F.struct((F.col("start") + F.col("first")).alias("start"), "n").alias("span"))
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                found = []
                for doc_id, data, spans, text_key in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    kept, at, n_spans = [], 0, 0
                    for first, n in sorted((s["start"], s["n"]) for s in spans or ()):
                        if first > at or not n_spans:
                            kept.append(data[at:first])
                            n_spans += 1
                        at = max(at, first + n + length - 1)
                    rest = b"".join([*kept, data[at:]])
                    found.append((doc_id, len(data), len(data) - len(rest), n_spans, rest, text_key))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), RESULT)], schema=RESULT)

    out = texts.join(spans, ["doc_id", "text_key"], "left")
    doc_id = F.when(F.col("text_key") % 2 == 0, F.col("doc_id")).alias("doc_id")
    return out.select(doc_id, "data", "spans", "text_key").mapInArrow(remove, ddl(RESULT))


def without_repeated_strings(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """The documents with what is left of their texts; those with nothing left go.

    Characters that removal splits are dropped. A column n_chars, if there is one, follows
    the text.
    """
    changed = remove_repeated_strings(docs, length).where("n_removed > 0")
    rest = F.try_validate_utf8(F.col("kept").cast("string"))
    rest = F.coalesce(rest, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    # Rows with equal doc_id and text lose the same strings.
    changed = changed.groupBy("doc_id", "text_key").agg(F.min(rest).alias("rest"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (_text_key(F.col("row.text"), F.col("id")) == F.col("text_key"))
    df = identified(docs).join(changed, same, "left").where("rest is null or rest != ''")
    return restored(df, docs, F.col("rest"))


def dedup_all_documents(spark, folder: str) -> DataFrame:
    """Repeated 200-byte strings removed from the whole documents table."""
    out = remove_repeated_strings(table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
