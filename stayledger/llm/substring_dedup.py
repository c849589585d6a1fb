"""Removes every passage that already stands earlier in the corpus, with spans to the byte.

All strings of `length` bytes are compared, without moving them all: each belongs
to the 32-byte gram in it whose hash is least, so equal strings meet at equal
grams. Runs of neighbouring strings that belong to one gram travel as one piece of
a few numbers. Equal pieces are settled by their hashes alone. Only where a gram
stands in different surroundings are the bytes fetched, and suffix arrays over
them tell which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from stayledger.llm.suffix_groups import suffix_array
from stayledger.llm.text_batches import text_slices, whole_groups, with_text_columns
from stayledger.session import stage, work_folder

GRAM = 32

#: Bytes hashed at once, and bytes put into one suffix array unless a single gram has more.
SEGMENT, ARRAY_BYTES = 1 << 22, 4_000

SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * np.uint64(0xD6E8FEB86659FD93)) ^ (b >> np.uint64(29)) ^ b


def doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """`join` over every `width` neighbours, a power of two."""
    step = 1
    while step < width:
        values = join(values[:-step], values[step:])
        step *= 2
    return values


def cut_pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last string of every piece, where its gram stands, and hashes of gram and piece."""
    half = 1 << ((length - 1).bit_length() - 1)
    grams = doubled((data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), GRAM, mix)
    halves = grams
    for step in (GRAM << k for k in range((half // GRAM).bit_length() - 1)):
        halves = mix(halves[:-step], halves[step:])
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the first of equal grams the least.
    ranked = (grams & np.uint64(-(1 << 24) % (1 << 64))) | np.arange(len(grams), dtype=np.uint64)
    width = length - GRAM + 1
    power = 1 << (width.bit_length() - 1)
    least = doubled(ranked, power, np.minimum)
    least = np.minimum(least[: len(least) - width + power], least[width - power :])
    owner = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return first, np.append(first[1:], len(owner)) - 1, owner[first], grams, halves


def text_pieces(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces (gram, content, text, start, gram's place, last start) of joined texts; none crosses texts."""
    half = 1 << ((length - 1).bit_length() - 1)
    for start in range(0, max(len(data) - length + 1, 0), SEGMENT):
        first, last, owner, grams, halves = cut_pieces(data[start : start + SEGMENT + length - 1], length)
        # Cut pieces where a text ends, and leave out strings that would cross the end.
        ends = bounds[1:][(bounds[1:] > start) & (bounds[1:] < start + last[-1] + 1 + length)] - start
        stop = last[-1] + 1
        cuts = np.unique(np.clip(np.concatenate([first, ends, ends - length + 1, [stop]]), 0, stop))[:-1]
        piece = np.searchsorted(first, cuts, side="right") - 1
        owner, first, last = owner[piece], cuts, np.append(cuts[1:], last[-1] + 1) - 1
        text = np.searchsorted(bounds, first + start, side="right") - 1
        inside = last + start + length <= bounds[text + 1]
        first, last, owner, text = first[inside], last[inside], owner[inside], text[inside]
        content = halves[first]
        for place in (first + length - half, last, last + length - half):
            content = mix(content, halves[place])
        content = mix(content, (last - first + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        yield grams[owner], content, text, first + start - bounds[text], owner - first, last - first


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joins spans that touch; an owner's later spans never end before its earlier ones."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    new = np.ones(len(owner), bool)
    new[1:] = (np.diff(owner) != 0) | (start[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(owner)) - 1
    return owner[new], start[new], end[last] if len(owner) else end


def repeats(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by `keys` (the last counts most), and which rows of it equal the one before in the last two."""
    order = np.lexsort(keys)
    again = np.zeros(len(order), bool)
    again[1:] = (np.diff(keys[-1][order]) == 0) & (np.diff(keys[-2][order]) == 0)
    return order, again


FOUND = "gram long, content long, doc long, start long, anchor int, size int"


def found_rows(gram, content, doc, start, anchor, size) -> pa.RecordBatch:
    values = [gram.view(np.int64), content.view(np.int64), doc, start, anchor.astype(np.int32), size.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in values], names=["gram", "content", "doc", "start", "anchor", "size"])


def span_rows(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Spans to remove, as rows with an anchor of -1; the gram only spreads them."""
    zero = np.zeros(len(doc), np.uint64)
    return found_rows(mix(doc.astype(np.uint64), zero), zero, doc, start, np.full(len(doc), -1), end - start)


def read_pieces(length: int):
    """Pieces of a task's texts. Of equal ones only the first goes on; the others are spans to remove."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [(text or "").encode() for text in part.column("text").to_pylist()]
                docs = part.column("doc").to_numpy()
                bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
                pieces = list(text_pieces(np.frombuffer(b"".join(texts), np.uint8), bounds, length))
                if pieces:
                    gram, content, text, start, anchor, size = map(np.concatenate, zip(*pieces, strict=True))
                    doc = docs[text]
                    order, again = repeats(start, doc, content, gram)
                    kept, copies = order[~again], order[again]
                    yield found_rows(*(x[kept] for x in (gram, content, doc, start, anchor, size)))
                    yield span_rows(*merged(doc[copies], start[copies], start[copies] + size[copies] + length))

    return run


def settle_pieces(length: int):
    """Turns equal pieces after the first into spans; pieces whose gram has other surroundings stay open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, content, doc, start, anchor, size in whole_groups(batches):
            span = anchor < 0
            yield span_rows(doc[span], start[span], start[span] + size[span])
            same = np.zeros(len(gram) + 1, bool)
            same[1:-1] = np.diff(gram) == 0
            shared = np.flatnonzero((same[1:] | same[:-1]) & ~span)
            gram, content, doc, start, anchor, size = (x[shared] for x in (gram, content, doc, start, anchor, size))
            order, again = repeats(start, doc, content, gram)
            copies, kept = order[again], order[~again]
            yield span_rows(*merged(doc[copies], start[copies], start[copies] + size[copies] + length))
            same = np.zeros(len(kept) + 1, bool)
            same[1:-1] = np.diff(gram[kept]) == 0
            open_ = kept[same[1:] | same[:-1]]
            yield found_rows(*(x[open_] for x in (gram.view(np.uint64), content.view(np.uint64), doc, start, anchor, size)))

    return run


def fetch_bytes(length: int):
    """The bytes of each open piece, from the texts joined with their pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("gram", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("anchor", pa.int32()), ("bytes", pa.binary())])
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for doc, text, pieces in zip(*(part.column(name).to_pylist() for name in ("doc", "text", "pieces")), strict=True):
                    data = text.encode()
                    rows += [(x["gram"], doc, x["start"], x["anchor"], data[x["start"] : x["start"] + x["size"] + length]) for x in pieces]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), kind, strict=True)], schema=kind)

    return run


def common_reach(gram: np.ndarray, sides: list[bytes], width: int) -> np.ndarray:
    """The most leading bytes that each string shares with another one at its gram."""
    names = gram.tolist()
    order = sorted(range(len(sides)), key=lambda k: (names[k], sides[k]))
    rows = np.frombuffer(b"".join(sides[k].ljust(width, b"\0") for k in order), np.uint8).reshape(-1, width)
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width) * (np.diff(gram[order]) == 0)
    reach = np.zeros(len(sides), np.int64)
    reach[order] = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
    return np.minimum(reach, [len(side) for side in sides])


def compare_pieces(length: int):
    """Spans whose strings also stand in an earlier piece, by suffix arrays over pieces of equal grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, doc, start, anchor, data in whole_groups(batches):
            # A string holds its gram, so it can only repeat within what both sides share with some other piece.
            after = common_reach(gram, [x[a:] for x, a in zip(data, anchor, strict=True)], length)
            before = common_reach(gram, [x[:a][::-1] for x, a in zip(data, anchor, strict=True)], length)
            able = np.flatnonzero(after + before >= length)
            gram, doc, start = gram[able], doc[able], start[able] + anchor[able] - before[able]
            parts = [data[k][anchor[k] - before[k] : anchor[k] + after[k]] for k in able.tolist()]
            edges = np.append(np.flatnonzero(np.diff(gram, prepend=gram[:1] - 1)), len(gram))
            weight = np.concatenate([[0], np.cumsum([len(x) for x in parts])])[edges]
            at = 0
            while at + 1 < len(edges):
                stop = max(at + 1, int(np.searchsorted(weight, weight[at] + ARRAY_BYTES, side="right")) - 1)
                own = slice(edges[at], edges[stop])
                yield span_rows(*merged(*repeated_strings(parts[own], doc[own], start[own], length)))
                at = stop

    return run


def repeated_strings(parts: list[bytes], doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, start and end of every string in `parts` that stands earlier too."""
    joined = b"".join(parts)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
    order = np.array(suffix_array(joined))
    part = np.searchsorted(bounds, order, side="right") - 1
    whole = order + length <= bounds[part + 1]
    order, part = order[whole], part[whole]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), length)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 16):
        some = slice(at, at + (1 << 16))
        new[some] = (strings[order[some]] != strings[order[at - 1 : at - 1 + len(order[some])]]).any(axis=1)
    doc, place = doc[part], start[part] + order - bounds[part]
    _, again = ordered = repeats(place, doc, np.zeros(len(doc), np.int8), np.cumsum(new))
    later = ordered[0][again]
    return doc[later], place[later], place[later] + length


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `removed_spans` and `kept_bytes` to `docs`: each byte that lies in a string of `length`
    bytes that also starts earlier (in a document of smaller key, or further ahead in the same one) goes.

    Texts are taken as UTF-8, strings never cross documents, and the input decides,
    not what is left of it. Spans are byte ranges, end exclusive. A null text is
    empty, and a document without a key is left as it is. Of documents that share a key,
    the one with the smaller text is earlier, so the first of equal rows stays. Columns of
    these names are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"Strings need at least {2 * GRAM} bytes")
    folder = work_folder(docs.sparkSession, "substrings")
    docs = with_places(docs, key, text, f"{folder}/ordered")
    texts = docs.select(F.col("__place").alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")

    def by_gram(rows: DataFrame) -> DataFrame:
        return rows.repartition("gram").sortWithinPartitions("gram")

    pieces = by_gram(texts.mapInArrow(read_pieces(length), FOUND))
    found = stage(pieces.mapInArrow(settle_pieces(length), FOUND), f"{folder}/found")
    wanted = found.where("anchor >= 0").groupBy("doc").agg(F.collect_list(F.struct("gram", "start", "anchor", "size")).alias("pieces"))
    fetched = texts.join(wanted, "doc").mapInArrow(fetch_bytes(length), "gram long, doc long, start long, anchor int, bytes binary")
    compared = stage(by_gram(fetched).mapInArrow(compare_pieces(length), FOUND), f"{folder}/compared")
    spans = found.where("anchor < 0").unionByName(compared).groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("__spans"))
    joined = docs.join(spans.withColumnRenamed("doc", "__doc"), F.col("__place") == F.col("__doc"), "left").drop("__doc", "__place")
    added = StructType([StructField("removed_spans", SPANS), StructField("kept_bytes", BinaryType())])
    return with_text_columns(joined, text, added, lambda: lambda batch: cut_spans(batch, text)).drop("__spans")


def with_places(docs: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """Add `__place`, a number of each document's own that grows with its key, or null without a key.

    The key itself will do if no two documents share it. Otherwise they are sorted and written once.
    """
    if docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").isEmpty():
        return docs.withColumn("__place", F.col(key).cast("long"))
    place = F.when(F.col(key).isNotNull(), F.monotonically_increasing_id())
    return stage(docs.sort(key, text).withColumn("__place", place), path)


def cut_spans(batch: pa.RecordBatch, text: str) -> list:
    removed, kept = [], []
    for value, spans in zip(batch.column(text).to_pylist(), batch.column("__spans").to_pylist(), strict=True):
        data, runs = (value or "").encode(), []
        for start, end in sorted((x["start"], x["start"] + x["size"]) for x in spans or []):
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end])
        edges = [0, *(edge for run in runs for edge in run), len(data)]
        removed.append([tuple(run) for run in runs])
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
    return [removed, kept]


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and runs removed from every document, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
