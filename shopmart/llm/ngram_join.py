"""Near duplicates: texts whose sets of five-word runs have a Jaccard similarity of 0.8.

Texts with the same set form a class. Each class has a MinHash signature cut into bands;
classes that agree in a band may be similar, so the bands are shuffled by their hash. The
possible pairs, and no others, are then verified on the full sets. Classes linked through
bands form a group. A small group is verified in one task; in a larger one, which may be a
long chain of texts each like the next, the classes of every band meet on their own, and a
pair is verified in the first band that it shares. Whatever is too large for a task is cut
into blocks, and every two blocks are compared in a task of their own. No pair is ever
written out; a task returns how many texts each class is similar to, and one link per
class that ties it to its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.components import components
from shopmart.llm.text import Words, gather, mix, pieces
from shopmart.session import checkpoint_dir

NGRAM_WORDS = 5
MIN_SIMILARITY = 0.8
#: Chance that a pair of exactly MIN_SIMILARITY agrees in some band.
RECALL = 0.9999
MAX_HASHES = 128
#: Runs of words held by one side of a comparison.
BLOCK_NGRAMS = 1 << 20
#: Stands for a band's number where all bands of a group are compared at once.
ALL_BANDS = -1


def bands_for(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """The number of bands and of rows in each that reach the recall.

    More rows per band mean fewer false candidates, so the most rows that the number of
    hashes allows are taken.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        agree = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-agree)) if agree < 1 else 1
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


class Sets:
    """The different n-grams of each text, as sorted hashes laid end to end."""

    def __init__(self, texts: pa.Array, n: int):
        words = Words(texts)
        runs, first = words.ngrams(n)
        text = words.text[first]
        # A shorter text is one run of all its words.
        per_text = np.bincount(words.text, minlength=words.n_texts)
        short = np.flatnonzero((per_text > 0) & (per_text < n))
        if len(short):
            start = np.cumsum(per_text) - per_text
            whole = [
                np.bitwise_xor.reduce(
                    mix(words.hashes[start[t] : start[t] + per_text[t]])
                    * (np.arange(per_text[t], dtype=np.uint64) * np.uint64(2) + np.uint64(1))
                )
                for t in short
            ]
            runs = np.concatenate([runs, mix(np.array(whole, np.uint64))])
            text = np.concatenate([text, short])
        bits = np.uint64(max(1, int(words.n_texts).bit_length()))
        keys = np.sort((text.astype(np.uint64) << (np.uint64(64) - bits)) | (runs >> bits))
        if len(keys):
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        text = (keys >> (np.uint64(64) - bits)).astype(np.int64)
        # The same number of bits is kept whatever the number of texts beside it.
        hashes = (keys << bits) >> np.uint64(24)
        self.hashes = hashes.astype(np.int64)
        self.sizes = np.bincount(text, minlength=words.n_texts)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def keys(self) -> list[bytes | None]:
        """A 16-byte fingerprint of each set; none for a text without words."""
        full = np.flatnonzero(self.sizes)
        found: list[bytes | None] = [None] * len(self.sizes)
        if len(full):
            one = mix(self.hashes.view(np.uint64) + np.uint64(1))
            two = mix(one + np.uint64(0x9E3779B97F4A7C15))
            sums = [np.add.reduceat(x, self.starts[full]) for x in (one, two)]
            for t, pair in zip(full.tolist(), np.stack(sums, axis=1).astype(">u8")):
                found[t] = pair.tobytes()
        return found

    def bands(self, bands: int, rows: int) -> np.ndarray:
        """One hash per band of each set that is not empty."""
        starts = self.starts[self.sizes > 0]
        low = mix(self.hashes.view(np.uint64)).astype(np.uint32)
        random = np.random.default_rng(1)
        found = np.zeros((len(starts), bands), np.uint64)
        for band in range(bands):
            value = np.full(len(starts), np.uint64(band + 1))
            for _ in range(rows):
                factor = np.uint32(random.integers(1 << 31) * 2 + 1)
                shift = np.uint32(random.integers(1 << 32))
                least = np.minimum.reduceat(low * factor ^ shift, starts)
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + least)
            found[:, band] = value
        return found


def signatures(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per document: doc_id, key of its set, number of n-grams, band hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = Sets(piece.column("text"), n)
            keys = sets.keys()
            hashes = np.zeros((0, bands), np.uint64)
            if sets.sizes.any():
                hashes = sets.bands(bands, rows)
            counts = np.where(sets.sizes > 0, bands, 0)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(keys, pa.binary()),
                    pa.array(sets.sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(offsets), pa.array(hashes.reshape(-1).view(np.int64))
                    ),
                ],
                names=["doc_id", "set", "size", "bands"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, set binary, size long, bands array<long>"
    )


def distinct_sets(signed: DataFrame) -> DataFrame:
    """One row per different set of n-grams, with its smallest document."""
    return (
        signed.where(F.col("set").isNotNull())
        .groupBy("set")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.count("*").alias("members"),
            F.first("size").alias("size"),
            F.first("bands").alias("bands"),
        )
    )


def _full_sets(documents: DataFrame, n: int) -> DataFrame:
    """The n-grams of some documents, which carry set, members, bands and rooms along."""
    carried = ["set", "members", "bands", "rooms"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = Sets(piece.column("text"), n)
            offsets = np.concatenate([sets.starts, [len(sets.hashes)]]).astype(np.int32)
            ngrams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(sets.hashes))
            same = np.array(
                [a == b for a, b in zip(sets.keys(), piece.column("set").to_pylist())], bool
            )
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in carried), ngrams], names=[*carried, "ngrams"]
            ).filter(pa.array(same))

    kinds = [f"{c} {documents.schema[c].dataType.simpleString()}" for c in carried]
    return documents.mapInArrow(run, ", ".join([*kinds, "ngrams array<long>"]))


def _compare(similarity: float):
    """The function that verifies one pair of blocks, or one block with itself."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = table.column("set").to_pylist()
        members = table.column("members").to_numpy()
        side = table.column("part").to_numpy() == table.column("high").to_numpy()
        crossing = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        band = table.column("band")[0].as_py()
        bands = table.column("bands").combine_chunks().flatten().to_numpy()
        bands = bands.reshape(len(sets), -1)
        lists = table.column("ngrams").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        order = np.argsort(sizes, kind="stable")
        lists = lists.take(pa.array(order))
        sizes, members, side, bands = sizes[order], members[order], side[order], bands[order]
        sets = [sets[k] for k in order]
        starts = np.cumsum(sizes) - sizes
        distinct, numbers = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        marked = np.zeros(len(distinct), np.int32)
        links = np.zeros(len(sets), np.int64)
        group = np.arange(len(sets))
        # Sets are in order of size, so those similar in size follow at once.
        reach = np.searchsorted(sizes, np.floor(sizes / similarity + 1e-9), "right")
        for k in range(len(sets)):
            later = slice(k + 1, int(reach[k]))
            agree = bands[later] == bands[k]
            if band == ALL_BANDS:
                possible = agree.any(axis=1)
            else:
                possible = ~agree[:, :band].any(axis=1)
            if crossing:
                possible &= side[later] != side[k]
            others = k + 1 + np.flatnonzero(possible)
            if not len(others):
                continue
            mine = numbers[starts[k] : starts[k] + sizes[k]]
            marked[mine] = 1
            theirs = marked[numbers[gather(starts[others], sizes[others])]]
            marked[mine] = 0
            common = np.add.reduceat(theirs, np.cumsum(sizes[others]) - sizes[others])
            near = others[common >= similarity * (sizes[k] + sizes[others] - common) - 1e-9]
            if len(near):
                links[k] += members[near].sum()
                links[near] += members[k]
                merged = np.unique(group[np.append(near, k)])
                if len(merged) > 1:
                    group[np.isin(group, merged)] = merged[0]
        return pa.table(
            {
                "a": pa.array(sets, pa.binary()),
                "b": pa.array([sets[g] for g in group], pa.binary()),
                "links": pa.array(links),
            }
        )

    return run


def groups(classes: DataFrame) -> DataFrame:
    """The classes that agree with another in some band, each with its group's label."""
    in_bands = classes.select("set", F.explode("bands").alias("band"))
    hubs = (
        in_bands.groupBy("band")
        .agg(F.min("set").alias("hub"), F.count("*").alias("sets"))
        .where("sets > 1")
    )
    # A set is tied to the smallest of its bands' hubs, and that hub to the others. Sets of
    # one group share their hubs, so few links are left beside one per set.
    tied = (
        in_bands.join(hubs, "band")
        .groupBy("set")
        .agg(F.min("hub").alias("nearest"), F.collect_set("hub").alias("hubs"))
    )
    between_hubs = tied.select("nearest", F.explode("hubs").alias("other")).distinct()
    labels = components(
        tied.select(F.col("set").alias("a"), F.col("nearest").alias("b")).union(between_hubs)
    )
    return labels.join(classes, F.col("node") == F.col("set")).select(
        "set", "label", "size", "bands"
    )


def rooms(grouped: DataFrame, bands: int, block_ngrams: int) -> DataFrame:
    """Where each class meets those it is compared with: (set, room, band, part, parts).

    A group that fits one block has a room of its own. In a larger group each band hash
    has one, unless all classes with that hash also agree in one earlier band: every pair
    of them is then verified there.
    """
    blocks = F.ceil(F.sum("size") / block_ngrams)
    sized = grouped.join(
        grouped.groupBy("label").agg(blocks.alias("blocks"), F.count("*").alias("sets")), "label"
    ).where("sets > 1")
    whole = sized.where("blocks <= 1").select(
        "set",
        F.col("label").alias("room"),
        F.lit(ALL_BANDS).alias("band"),
        F.lit(1).cast("long").alias("parts"),
    )
    by_band = sized.where("blocks > 1").select(
        "set", "size", "bands", F.posexplode("bands").alias("band", "hash")
    )
    earlier = [
        (F.col("band") > k) & (F.min(F.col("bands")[k]) == F.max(F.col("bands")[k]))
        for k in range(bands - 1)
    ]
    met = by_band.groupBy("band", "hash").agg(
        F.count("*").alias("sets"),
        blocks.alias("parts"),
        reduce(or_, earlier, F.lit(False)).alias("met_before"),
    )
    split = by_band.select("set", "band", "hash").join(
        met.where("sets > 1 AND NOT met_before"), ["band", "hash"]
    )
    return whole.union(
        split.select("set", F.unhex(F.hex("hash")).alias("room"), "band", "parts")
    ).withColumn("part", F.pmod(F.xxhash64("set"), "parts"))


def near_duplicates(
    documents: DataFrame,
    n: int = NGRAM_WORDS,
    similarity: float = MIN_SIMILARITY,
    recall: float = RECALL,
    max_hashes: int = MAX_HASHES,
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    n_links counts the other documents whose similarity reaches the limit, exact copies
    included; class_id is the smallest doc_id that a document reaches over such links.
    documents needs doc_id and text; other columns are ignored. Words are compared
    without regard to case or punctuation, and a text of fewer than n words is one run.
    NULL texts and texts without words have no links and a class of their own. Repeated
    rows count as copies; an empty table gives an empty result.
    """
    checkpoint_dir(documents.sparkSession)
    bands, rows = bands_for(similarity, recall, max_hashes)
    signed = signatures(documents, n, bands, rows).checkpoint()
    classes = distinct_sets(signed).checkpoint()
    met = (
        rooms(groups(classes), bands, block_ngrams)
        .groupBy("set")
        .agg(F.collect_list(F.struct("room", "band", "part", "parts")).alias("rooms"))
    )
    wanted = met.join(classes, "set").select("set", "members", "bands", "rooms", "first_doc")
    texts = (
        documents.select("doc_id", "text")
        .join(wanted, F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .select("text", "set", "members", "bands", "rooms")
    )
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    verified = (
        _full_sets(texts, n)
        .dropDuplicates(["set"])
        .select("set", "members", "bands", "ngrams", F.inline("rooms"))
        .withColumn("other", others)
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .groupBy("room", "low", "high")
        .applyInArrow(_compare(similarity), "a binary, b binary, links long")
        .checkpoint()
    )
    links = verified.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("links"))
    joined = components(verified.where("a != b"))
    found = (
        classes.select("set", "first_doc", "members")
        .join(joined, F.col("set") == F.col("node"), "left")
        .join(links, "set", "left")
        .select(
            "set",
            F.coalesce("label", "set").alias("label"),
            "first_doc",
            (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    smallest = found.groupBy("label").agg(F.min("first_doc").alias("class_id"))
    result = found.join(smallest, "label").select("set", "class_id", "n_links")
    return signed.select("doc_id", "set").join(result, "set", "left").select(
        "doc_id",
        F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_first_of_each_class(documents: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each class, the smallest doc_id stays.

    Takes the options of near_duplicates. All columns are kept, whatever their names. Of
    repeated rows with one doc_id and text, one stays.
    """
    # As structs, ids that are NULL are equal too. Rows lie by id after the join, so that
    # removing repeated ones doesn't shuffle the texts again.
    kept = (
        near_duplicates(documents, **options)
        .where(F.col("doc_id").eqNullSafe(F.col("class_id")))
        .select(F.struct("doc_id").alias("id"))
        .distinct()
    )
    return (
        documents.select(F.struct("*").alias("row"))
        .select("row", F.struct("row.doc_id").alias("id"), F.xxhash64("row.text").alias("text_hash"))
        .join(kept, "id", "left_semi")
        .dropDuplicates(["id", "text_hash"])
        .select("row.*")
    )
