"""Removal of long passages that an earlier document already has, byte for byte.

A suffix array finds every repeated string of a block of text, but no block can hold a
corpus. So the windows of LENGTH bytes are dealt out first: each goes where its smallest
short string (by hash) sends it, which depends on nothing but the window, so equal windows
always meet. Neighbouring windows mostly share that string and travel as one strip. Strips
whose short string occurs in one document only cannot hold a repeat and stay where they
are: the short strings are counted first.

Each group of strips gets a suffix array in two stages. Suffixes smaller than their
successor are sorted directly; all others follow from a scan of the buckets of equal first
bytes, since a suffix comes after its successor in a known order. Neighbours in the array
whose common prefix reaches LENGTH are equal windows, and those of any but the smallest
document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shopmart.llm.text import _power_tables, flat_bytes, gather, mix

LENGTH = 50
#: Bytes of the short strings that deal out windows. Longer ones are rarer, so that fewer
#: different windows meet; shorter ones make longer strips.
ANCHOR = 16
#: Bytes of text that one group of documents, of strips, or of anchors stands for.
DOCUMENT_GROUP_BYTES = 3 << 20
STRIP_GROUP_BYTES = 4 << 20
ANCHOR_GROUP_BYTES = 32 << 20

#: Bits kept of an anchor's hash. Anchors that agree in them are treated as one, which
#: costs time but changes nothing.
KEY_BITS = 48

_NO_DOCUMENT = np.iinfo(np.int64).max


def _words_at(data: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from each place on as one number; data ends with eight spare bytes."""
    return np.ndarray((len(data) - 7,), kind, data, 0, (1,))


def _pack(*columns: np.ndarray) -> bytes:
    """Arrays of one length, but for the last, as compressed bytes."""
    head = np.array([len(columns[0]), sum(c.nbytes for c in columns)], np.int64)
    body = b"".join(c.tobytes() for c in columns)
    return head.tobytes() + pa.compress(body, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kinds: list[type]) -> list[np.ndarray]:
    count, size = np.frombuffer(packed[:16], np.int64)
    body = pa.decompress(packed[16:], int(size), codec="zstd", asbytes=True)
    found, at = [], 0
    for kind in kinds[:-1]:
        found.append(np.frombuffer(body, kind, count, at))
        at += found[-1].nbytes
    return [*found, np.frombuffer(body, kinds[-1], offset=at)]


def _string_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[starts + sizes] - sums[starts]) * down[starts] + sizes.astype(np.uint64))


def _first_documents(strings: np.ndarray, *ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string's occurrences: a number per different string, its smallest document."""
    _, which = np.unique(strings, return_inverse=True)
    smallest = np.full(which.max(initial=-1) + 1, _NO_DOCUMENT)
    np.minimum.at(smallest, which, ids[0])
    return which, smallest


def _strips(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Strips of a piece of the table: (key, text, start, real, extra) and all bytes.

    real counts the windows of a strip. extra more suffixes follow them, up to the next
    one that is smaller than its successor, where the direct sort can begin.
    """
    data, starts = flat_bytes(texts)
    size = len(data)
    padded = np.concatenate([data, np.zeros(LENGTH + 16, np.uint8)])
    eight = np.ascontiguousarray(_words_at(padded, "<u8"))
    anchors = eight[: size + LENGTH] * np.uint64(0x9E3779B97F4A7C15)
    anchors[: size + LENGTH - 8] ^= eight[8 : size + LENGTH] * np.uint64(0xC2B2AE3D27D4EB4F)
    anchors ^= anchors >> np.uint64(29)
    anchors *= np.uint64(0xBF58476D1CE4E5B9)
    least = anchors
    del eight, anchors
    width, reach = 1, LENGTH - ANCHOR + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text_sizes = np.diff(starts)
    long_enough = np.flatnonzero(text_sizes >= LENGTH)
    first, last = starts[long_enough], starts[long_enough + 1] - LENGTH
    change = np.zeros(size + 1, bool)
    change[1:size] = least[1:size] != least[: size - 1]
    change[first] = True
    inside = np.zeros(size + 1, np.int8)
    inside[first] = 1
    inside[last + 1] -= 1
    begin = np.flatnonzero(change & (np.cumsum(inside, dtype=np.int8) > 0))
    if not len(begin):
        return *(np.zeros(0, np.int64) for _ in range(5)), padded
    text = np.searchsorted(starts, begin, "right") - 1
    end = np.minimum(np.append(begin[1:], size), starts[text + 1] - LENGTH + 1)
    # The next suffix smaller than its successor; a text's end counts as one.
    place = np.arange(size + 1, dtype=np.int64)
    rising = np.append(padded[:size] < padded[1 : size + 1], True)
    level = np.append(padded[:size] == padded[1 : size + 1], False)
    text_ends = starts[1:][text_sizes > 0]
    rising[text_ends - 1] = level[text_ends - 1] = False
    differs = np.minimum.accumulate(np.where(level, size, place)[::-1])[::-1]
    smaller = rising[differs]
    next_smaller = np.minimum.accumulate(np.where(smaller, place, size)[::-1])[::-1]
    extra = np.minimum(next_smaller[end - 1], starts[text + 1]) - (end - 1)
    key = (mix(least[begin]) >> np.uint64(64 - KEY_BITS)).astype(np.int64)
    return key, text, begin, end - begin, extra, padded


def _spans(ids, versions, starts, windows) -> tuple[np.ndarray, ...]:
    return ids, versions, starts, starts + windows + LENGTH - 1


def _by_document(spans: list[tuple[np.ndarray, ...]], groups: int) -> Iterator[dict]:
    """Spans (document, version, start, end) packed by the group of their document."""
    ids, versions, starts, ends = (np.concatenate(x) for x in zip(*spans))
    group = ids % groups
    order = np.lexsort((ids, group))
    cuts = np.searchsorted(group[order], np.arange(groups + 1))
    for g in np.flatnonzero(np.diff(cuts)):
        mine = order[cuts[g] : cuts[g + 1]]
        yield {
            "to": int(g),
            "packed": _pack(
                np.diff(ids[mine], prepend=0),
                versions[mine].astype(np.int32),
                starts[mine].astype(np.int32),
                ends[mine].astype(np.int32),
            ),
        }


def _group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    """Equal ranges of keys, so that a group's sorted keys lie close together."""
    return (keys >> 16) * groups >> (KEY_BITS - 16)


def _repeated_anchors(texts: GroupedData, groups: int) -> DataFrame:
    """Per group of documents, its anchors that occur in two documents or more, packed."""

    def list_anchors(table: pa.Table) -> pa.Table:
        key, text, *_ = _strips(table.column("text"))
        if not len(key):
            return listed.empty_table()
        order = np.argsort(key, kind="stable")
        key, text = key[order], text[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        last = np.append(first[1:], len(key)) - 1
        shared = text[first] != text[last]
        key = key[first]
        cuts = np.searchsorted(_group_of(key, groups), np.arange(groups + 1))
        rows = [
            {
                "at": int(g),
                "to": table.column("to")[0].as_py(),
                "packed": _pack(
                    np.diff(key[cuts[g] : cuts[g + 1]], prepend=0),
                    shared[cuts[g] : cuts[g + 1]].astype(np.uint8),
                ),
            }
            for g in np.flatnonzero(np.diff(cuts))
        ]
        return pa.Table.from_pylist(rows, schema=listed)

    def choose(table: pa.Table) -> pa.Table:
        parts = [_unpack(p, [np.int64, np.uint8]) for p in table.column("packed").to_pylist()]
        keys = [np.cumsum(k) for k, _ in parts]
        ordered = np.sort(np.concatenate([*keys, *(k[f > 0] for k, (_, f) in zip(keys, parts))]))
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        rows = []
        for to, own in zip(table.column("to").to_pylist(), keys):
            own = np.intersect1d(own, again, assume_unique=True)
            if len(own):
                rows.append({"to": to, "packed": _pack(np.diff(own, prepend=0))})
        return pa.Table.from_pylist(rows, schema=chosen)

    listed = pa.schema([("at", pa.int64()), ("to", pa.int64()), ("packed", pa.binary())])
    chosen = pa.schema([("to", pa.int64()), ("packed", pa.binary())])
    return (
        texts.applyInArrow(list_anchors, "at long, to long, packed binary")
        .groupBy("at")
        .applyInArrow(choose, "to long, packed binary")
    )


def _deal(texts: GroupedData, anchors: DataFrame, groups: int, text_groups: int) -> DataFrame:
    """Strips with a repeated anchor, packed by group, and spans that are settled already.

    Where a group of documents has the same strip in several, only the smallest document's
    goes on; in the others it is a repeat whatever else there is.
    """

    def run(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows or not repeated.num_rows:
            return schema.empty_table()
        strips = _strips(table.column("text"))
        data = strips[-1]
        wanted = [
            np.cumsum(_unpack(p, [np.int64])[0]) for p in repeated.column("packed").to_pylist()
        ]
        some = np.isin(strips[0], np.concatenate(wanted))
        key, text, begin, real, extra = (x[some] for x in strips[:-1])
        ids = table.column("id").to_numpy()[text]
        versions = table.column("version").to_numpy()[text]
        offsets = flat_bytes(table.column("text"))[1]
        which, smallest = _first_documents(_string_hashes(data, begin, real + LENGTH - 1), ids)
        repeat = ids > smallest[which]
        rows = []
        if repeat.any():
            start = begin[repeat] - offsets[text[repeat]]
            settled = _spans(ids[repeat], versions[repeat], start, real[repeat])
            rows = [{"settled": True, **row} for row in _by_document([settled], text_groups)]
        group = _group_of(key, groups)
        group[repeat] = groups
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(groups + 1))
        for g in np.flatnonzero(np.diff(cuts)):
            mine = order[cuts[g] : cuts[g + 1]]
            sizes = real[mine] + extra[mine] + LENGTH - 1
            at = gather(begin[mine], sizes)
            inside = at < np.repeat(offsets[text[mine] + 1], sizes)
            packed = _pack(
                np.diff(ids[mine], prepend=0),
                versions[mine].astype(np.int32),
                (begin[mine] - offsets[text[mine]]).astype(np.int32),
                real[mine].astype(np.int32),
                extra[mine].astype(np.int32),
                np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8),
            )
            rows.append({"settled": False, "to": int(g), "packed": packed})
        return pa.Table.from_pylist(rows, schema=schema)

    schema = pa.schema([("settled", pa.bool_()), ("to", pa.int64()), ("packed", pa.binary())])
    return texts.cogroup(anchors.groupBy("to")).applyInArrow(
        run, "settled boolean, to long, packed binary"
    )


def _sorted_directly(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Suffixes in order of their first LENGTH bytes, eight more bytes at a time."""
    words = _words_at(data, ">u8")
    keys = words[places].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    for depth in range(8, LENGTH, 8):
        group = np.cumsum(new)
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        keys = words[places[at] + depth].astype(np.uint64)
        order = np.lexsort((keys, group[at]))
        places[at], keys = places[at[order]], keys[order]
        new[at[1:]] |= keys[1:] != keys[:-1]
    return places


def suffix_array(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Suffixes of strips in order of their first LENGTH bytes.

    counts[i] suffixes begin from starts[i] on, of which the last is smaller than its
    successor. data ends with at least LENGTH + 8 spare bytes.
    """
    places = gather(starts, counts)
    if not len(places):
        return places
    known = np.zeros(len(data), bool)
    known[places] = True
    number = np.arange(len(places))
    level = data[places] == data[places + 1]
    smaller = data[places] < data[places + 1]
    ends = np.cumsum(counts) - 1
    level[ends], smaller[ends] = False, True
    differs = np.minimum.accumulate(np.where(level, len(places), number)[::-1])[::-1]
    smaller = smaller[differs]
    induced = np.zeros(len(data), bool)
    induced[places[~smaller]] = True
    first = np.zeros(len(data), bool)
    first[starts] = True

    direct = _sorted_directly(data, places[smaller])
    cuts = np.searchsorted(data[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(scanned: np.ndarray) -> None:
        """Place the larger suffixes that precede the scanned ones, in the same order."""
        before = scanned[~first[scanned]] - 1
        before = before[induced[before]]
        letters = data[before]
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        for part in np.split(before, np.flatnonzero(letters[1:] != letters[:-1]) + 1):
            if len(part):
                buckets[data[part[0]]].append(part)

    result = []
    for letter in range(256):
        done = 0
        while done < len(buckets[letter]):
            result.append(buckets[letter][done])
            done += 1
            induce(result[-1])
        sorted_here = direct[cuts[letter] : cuts[letter + 1]]
        if len(sorted_here):
            result.append(sorted_here)
            induce(sorted_here)
    return np.concatenate(result)


def _equal_neighbours(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Whether each suffix but the last shares LENGTH bytes with the next in the array."""
    words = _words_at(data, "<u8")
    equal = np.zeros(max(len(suffixes) - 1, 0), bool)
    at = np.arange(len(equal))
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        at = at[words[suffixes[at] + depth] == words[suffixes[at + 1] + depth]]
    equal[at] = True
    return equal


def _repeats(
    ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, real: np.ndarray,
    extra: np.ndarray, data: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Spans of the strips of one group that a document with a smaller number has too."""
    sizes = real + extra + LENGTH - 1
    at = np.cumsum(sizes) - sizes
    which, smallest = _first_documents(_string_hashes(data, at, real + LENGTH - 1), ids)
    whole = ids > smallest[which]
    found = [_spans(ids[whole], versions[whole], starts[whole], real[whole])]
    # Of equal strips in the smallest document, one stands for all.
    rest = np.flatnonzero(~whole)
    _, one = np.unique(which[rest], return_index=True)
    chosen = rest[one]
    suffixes = suffix_array(data, at[chosen], (real + extra)[chosen])
    owner = np.full(len(data), _NO_DOCUMENT)
    owner[gather(at[chosen], real[chosen])] = np.repeat(ids[chosen], real[chosen])
    equal = _equal_neighbours(data, suffixes)
    cuts = np.concatenate([[0], np.flatnonzero(~equal) + 1])
    if len(suffixes):
        owners = owner[suffixes]
        least = np.minimum.reduceat(owners, cuts)
        least = np.repeat(least, np.diff(np.append(cuts, len(suffixes))))
        removed = np.zeros(len(data) + 1, bool)
        removed[suffixes[(owners > least) & (owners != _NO_DOCUMENT)]] = True
        windows = gather(at[chosen], real[chosen])
        hit = removed[windows]
        strip = np.repeat(np.arange(len(chosen)), real[chosen])
        previous = np.concatenate([[False], hit[:-1] & (strip[1:] == strip[:-1])])
        following = np.concatenate([hit[1:] & (strip[1:] == strip[:-1]), [False]])
        begin = np.flatnonzero(hit & ~previous)
        length = np.flatnonzero(hit & ~following) - begin + 1
        offset = windows[begin] - at[chosen][strip[begin]]
        # Hand the spans to every strip that the chosen one stands for.
        per_string = np.bincount(which[chosen][strip[begin]], minlength=len(smallest))
        first = np.cumsum(per_string) - per_string
        order = np.argsort(which[chosen][strip[begin]], kind="stable")
        counts = per_string[which[rest]]
        span = order[gather(first[which[rest]], counts)]
        target = np.repeat(rest, counts)
        found.append(
            _spans(ids[target], versions[target], starts[target] + offset[span], length[span])
        )
    return tuple(np.concatenate(x) for x in zip(*found))


def _find_repeats(strips: DataFrame, text_groups: int) -> DataFrame:
    """Spans to remove, packed by group of documents; settled ones are passed on."""
    kinds = [np.int64, np.int32, np.int32, np.int32, np.int32, np.uint8]

    def run(table: pa.Table) -> pa.Table:
        if table.column("settled")[0].as_py():
            return table.select(["to", "packed"])
        parts = [_unpack(p, kinds) for p in table.column("packed").to_pylist()]
        ids = np.concatenate([np.cumsum(p[0]) for p in parts])
        numbers = [np.concatenate([p[k] for p in parts]).astype(np.int64) for k in range(1, 5)]
        data = np.concatenate([*(p[5] for p in parts), np.zeros(LENGTH + 16, np.uint8)])
        spans = _repeats(ids, *numbers, data)
        return pa.Table.from_pylist(list(_by_document([spans], text_groups)), schema=schema)

    schema = pa.schema([("to", pa.int64()), ("packed", pa.binary())])
    return strips.groupBy("settled", "to").applyInArrow(run, "to long, packed binary")


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[list[tuple[int, int]], bytes]:
    """Overlapping and touching spans joined, and what is left of the text."""
    order = np.argsort(starts, kind="stable")
    reach = np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[order][1:] > reach[:-1]]))
    joined = list(
        zip(starts[order][new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist())
    )
    edges = [0, *(x for span in joined for x in span), len(text)]
    return joined, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (start, end) and kept (bytes).

    Of each text as UTF-8, every byte is removed that lies in a string of LENGTH bytes
    which also starts in a document with a smaller doc_id. Strings are judged on the texts
    as given. removed lists the longest runs of removed bytes; kept may end or begin
    within a character. documents needs doc_id and text; other columns are ignored. A NULL
    text is empty. A NULL doc_id counts as larger than all others. Rows that repeat a
    doc_id never remove anything from each other. An empty table gives an empty result.
    """
    read = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    unique = read.groupBy("doc_id").count().where("count > 1").isEmpty()
    version = F.lit(0) if unique else F.hash("text")
    size = read.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    text_groups = size // DOCUMENT_GROUP_BYTES | 1
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_DOCUMENT - 1))
    numbered = read.select("doc_id", number.alias("id"), version.alias("version"), "text")
    # The same grouping serves three steps, so Spark shuffles the texts once.
    texts = numbered.withColumn("to", F.pmod("id", F.lit(text_groups))).groupBy("to")
    anchors = _repeated_anchors(texts, size // ANCHOR_GROUP_BYTES + 1)
    dealt = _deal(texts, anchors, size // STRIP_GROUP_BYTES + 1, text_groups)
    spans = _find_repeats(dealt, text_groups)
    kinds = [np.int64, np.int32, np.int32, np.int32]

    def finish(texts: pa.Table, packed: pa.Table) -> pa.Table:
        parts = [_unpack(p, kinds) for p in packed.column("packed").to_pylist()]
        none = np.zeros(0, np.int64)
        ids = np.concatenate([none, *(np.cumsum(p[0]) for p in parts)])
        versions, starts, ends = (
            np.concatenate([none, *(p[k] for p in parts)]) for k in range(1, 4)
        )
        order = np.lexsort((versions, ids))
        ids, versions, starts, ends = (x[order] for x in (ids, versions, starts, ends))
        removed, kept, sizes = [], [], []
        for number, version, text in zip(
            texts.column("id").to_pylist(),
            texts.column("version").to_pylist(),
            texts.column("text").to_pylist(),
        ):
            low, high = np.searchsorted(ids, [number, number + 1])
            mine = low + np.flatnonzero(versions[low:high] == version)
            text = text.encode()
            joined, rest = _cut(text, starts[mine], ends[mine]) if len(mine) else ([], text)
            removed.append([{"start": a, "end": b} for a, b in joined])
            kept.append(rest)
            sizes.append(len(text))
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.array(removed, span_type),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        texts.cogroup(spans.groupBy("to")).applyInArrow(
            finish,
            f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
        )
    )
