"""Linking documents that share three quarters of their word sequences, exactly.

A document is the set of hashes of its five-word shingles.  Two sets link when
their Jaccard similarity is at least THRESHOLD, so they differ in few members.
The universe of hashes is cut into segments, as many as a set of that size band
has members or half of them.  If every segment of a set that no other set has
alike is counted as a difference, and counted twice if no other set comes
within one deletion of it, then a set with more such differences than a link
allows has no partner.  A segment of one member is never counted twice, since a
partner may have nothing there.  Two passes of this sieve leave few sets.  Their rarest
segments, just enough of them that no partner can avoid all, then bring
candidates together, and these are compared member by member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fletera.llm.components import connected
from fletera.llm.tables import blocks, id_and_text, keep_written
from fletera.llm.words import Words, mixed, ragged, sequence_hashes, sums

SHINGLE = 5
# Similarity of 3/4: sets of sizes s and t that link differ in (s + t) / 7 members at most,
# and the larger has at most 4/3 of the smaller's members.
_U = np.uint64
# Members whose keys one task of a sieve matches; the number of tasks follows the data.
BUCKET_MEMBERS = 1_500_000
# 64-bit words of a set's parities.
PARITIES = 16
_PARITY = [f"odd{i}" for i in range(PARITIES)]
_DELETION = np.uint32(1 << 31)
_NOBODY = np.uint32((1 << 31) - 1)


class Sets:
    """Sets of 64-bit hashes: ``members`` holds them one after the other, each in ascending order."""

    def __init__(self, members: np.ndarray, bounds: np.ndarray):
        self.members, self.bounds = members, bounds
        self.sizes = np.diff(bounds)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Sets:
        words = Words(pc.ascii_lower(texts))
        hashes = words.hashes()[words.codes]
        rolled = sequence_hashes(hashes, SHINGLE)
        found = []
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if b - a >= SHINGLE:
                found.append(np.unique(rolled[a : b - SHINGLE + 1]))
            elif b > a:
                found.append(sequence_hashes(hashes[a:b], b - a))
            else:
                found.append(hashes[:0])
        return cls(np.concatenate([hashes[:0], *found]), np.concatenate([[0], np.cumsum(list(map(len, found)))]).astype(np.int64))

    def names(self) -> np.ndarray:
        """A 64-bit hash of each whole set; equal sets have equal names."""
        total = np.zeros(len(self.sizes), _U)
        full = np.flatnonzero(self.sizes)
        if len(full):
            total[full] = np.add.reduceat(mixed(self.members ^ _U(0x5851F42D4C957F2D)), self.bounds[full])
        return mixed(total + self.sizes.astype(_U)).view(np.int64)


class Segments:
    """The filled segments of sets, each set cut as its size band demands.

    Band b has 2**b segments and compares sets of which the larger has 2**b to
    2**(b + 1) - 1 members.  A set that may have a partner in the next band is
    cut for that one too.  A ``row`` is one set in one band.
    """

    def __init__(self, sets: Sets):
        band = np.frexp(sets.sizes)[1] - 1
        top = 2 << np.maximum(band, 0)
        up = (sets.sizes > 0) & (4 * sets.sizes // 3 >= top)
        self.set = np.concatenate([np.flatnonzero(sets.sizes), np.flatnonzero(up)])
        self.band = np.concatenate([band[sets.sizes > 0], band[up] + 1])
        size = sets.sizes[self.set]
        # The most members in which a partner within the band can differ.
        self.allowed = (size + np.minimum(4 * size // 3, (2 << self.band) - 1)) // 7
        self.members = sets.members[ragged(sets.bounds[self.set], size)]
        row = np.repeat(np.arange(len(size)), size)
        part = self.members >> (63 - self.band[row]).astype(_U) >> _U(1)
        begins = np.ones(len(part), bool)
        begins[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(begins)
        self.of = np.cumsum(begins) - 1  # segment of each member
        self.row, self.part = row[first], part[first]
        self.values = mixed(self.members)
        self.content = np.add.reduceat(self.values, first) if len(first) else self.values
        self.counts = np.bincount(self.row, minlength=len(size))

    def key(self, segment: np.ndarray | slice, content: np.ndarray) -> np.ndarray:
        place = self.part[segment] * _U(0x9E3779B97F4A7C15) + self.band[self.row[segment]].astype(_U)
        return mixed(content ^ mixed(place))

    def whole(self) -> np.ndarray:
        """A key for each segment; equal segments of one band have equal keys."""
        return self.key(slice(None), self.content)

    def single(self) -> np.ndarray:
        """Whether each segment has one member only."""
        return np.bincount(self.of, minlength=len(self.row)) == 1

    def less_one(self) -> tuple[np.ndarray, np.ndarray]:
        """A key for each segment without one member, for every member of segments with several, and the segments."""
        several = np.flatnonzero(~self.single()[self.of])
        of = self.of[several]
        return self.key(of, self.content[of] - self.values[several]), of

    def empty(self, row: int) -> np.ndarray:
        """Keys of a row's empty segments."""
        free = np.setdiff1d(np.arange(1 << int(self.band[row]), dtype=_U), self.part[self.row == row])
        return mixed(mixed(free * _U(0x9E3779B97F4A7C15) + _U(self.band[row])))


_SIFTED = (
    "bucket int, block long, keys binary, refs binary, ids array<long>, names array<long>, sizes array<int>, "
    "sets array<int>, allowed array<int>, counts array<int>"
)
_ARROW = pa.schema(
    [("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("refs", pa.binary()), ("ids", pa.list_(pa.int64()))]
    + [("names", pa.list_(pa.int64()))]
    + [(c, pa.list_(pa.int32())) for c in ("sizes", "sets", "allowed", "counts")]
)


def _deal(read: Callable, deletions: bool, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send the segments' keys of each block to buckets by key, and a list of its sets along.

    A key that a block has twice is settled here and sent once for all, so a
    segment shared by any number of sets costs a bucket one entry a block.
    """
    for i, (ids, sets) in enumerate(read(batches)):
        block = (TaskContext.get().partitionId() << 32) + i
        cut = Segments(sets)
        refs = np.arange(len(cut.row), dtype=np.uint32)
        keys = cut.whole()
        if deletions:
            less, of = cut.less_one()
            keys = np.concatenate([keys, less])
            refs = np.concatenate([refs, of.astype(np.uint32) | _DELETION])
        order = np.argsort(keys)
        keys, refs = keys[order], refs[order]
        again = np.zeros(len(keys) + 1, bool)
        again[1:-1] = keys[1:] == keys[:-1]
        shared = again[1:] | again[:-1]
        settled = refs[shared]
        if deletions:
            # One deletion leads from a single member to an empty segment, for which no set sends a key.
            settled = np.concatenate([settled, np.flatnonzero(cut.single()).astype(np.uint32) | _DELETION])
        refs[shared] = _NOBODY
        keys, refs = keys[~again[:-1]], refs[~again[:-1]]
        which = (keys >> _U(32)) * _U(buckets) >> _U(32)
        edges = np.searchsorted(which, np.arange(buckets + 1, dtype=_U))
        low = keys.astype(np.uint32)
        rows = [
            {"bucket": b, "block": block, "keys": low[a:z].tobytes(), "refs": refs[a:z].tobytes()}
            for b, (a, z) in enumerate(zip(edges[:-1], edges[1:]))
            if z > a
        ]
        rows.append(
            {
                "bucket": buckets + block % buckets,
                "block": block,
                "refs": settled.tobytes(),
                "ids": ids,
                "names": sets.names(),
                "sizes": sets.sizes,
                "sets": cut.set,
                "allowed": cut.allowed,
                "counts": cut.counts,
            }
        )
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def _match(table: pa.Table) -> pa.Table:
    """Of one bucket's keys, keep those that another block has too."""
    if table.column("keys")[0].as_py() is None:
        return table
    blobs = table.column("refs").to_pylist()
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
    refs = np.frombuffer(b"".join(blobs), np.uint32)
    order = np.argsort(keys, kind="stable")
    begins = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(begins) - 1
    deletion = refs >= _DELETION
    wholes = np.bincount(group[~deletion], minlength=begins.sum())[group]
    every = np.bincount(group)[group]
    # A whole segment meets an equal one, or one less a member; the latter meets whole ones only.
    near = np.where(deletion, wholes > 0, every > 1) & (refs != _NOBODY)
    exact = ~deletion & (wholes > 1)
    ends = np.cumsum([len(x) // 4 for x in blobs])
    rows = []
    for block, a, z in zip(table.column("block").to_pylist(), [0, *ends[:-1]], ends):
        found = np.where(exact[a:z], refs[a:z], refs[a:z] | _DELETION)[near[a:z]]
        if len(found):
            rows.append({"block": block, "refs": found.tobytes()})
    return pa.Table.from_pylist(rows, schema=_ARROW)


def _settle(deletions: bool, table: pa.Table) -> pa.Table:
    """Count each set's certain differences from all others."""
    about = table.filter(pc.is_valid(table.column("ids"))).to_pylist()[0]
    refs = np.frombuffer(b"".join(table.column("refs").to_pylist()), np.uint32)
    counts = np.array(about["counts"], np.int64)
    alike, near = np.zeros((2, counts.sum()), bool)
    alike[refs[refs < _DELETION]] = True
    near[refs & ~_DELETION] = True
    bounds = np.concatenate([[0], np.cumsum(counts)])
    differing = sums((~alike).astype(np.int64) + (~near if deletions else 0), bounds)
    left = np.zeros(len(about["sizes"]), bool)
    left[np.array(about["sets"], np.int64)[differing <= np.array(about["allowed"])]] = True
    columns = [pa.array(about["ids"], pa.int64()), pa.array(about["names"], pa.int64()), pa.array(about["sizes"], pa.int32()), pa.array(left)]
    return pa.Table.from_arrays(columns, ["doc_id", "name", "size", "left"])


def sifted(rows: DataFrame, read: Callable, members: Column, deletions: bool) -> DataFrame:
    """doc_id, name and size of every set, and whether it is ``left``: it may have a partner.

    ``read`` turns Arrow batches of ``rows`` into ids and Sets; ``members`` is about
    as many as a row's set has.
    """
    buckets = int((rows.agg(F.sum(members)).first()[0] or 0) // BUCKET_MEMBERS) + 1
    dealt = rows.mapInArrow(lambda batches: _deal(read, deletions, buckets, batches), _SIFTED)
    matched = dealt.groupBy("bucket").applyInArrow(_match, _SIFTED)
    settle = lambda table: _settle(deletions, table)
    return matched.groupBy("block").applyInArrow(settle, "doc_id long, name long, size int, left boolean")


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Sets]]:
    for block in blocks(batches):
        yield block.column("doc_id").to_pylist(), Sets.of_texts(block.column("text"))


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Sets]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            members = part.column("members")
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(members).to_numpy())]).astype(np.int64)
            yield part.column("name").to_pylist(), Sets(members.flatten().to_numpy().view(_U), bounds)


def _write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = Sets.of_texts(block.column("text"))
        members = pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()), pa.array(sets.members.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(sets.names()), members], ["name", "members"])


def _probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All keys of each set and band; empty segments only where the filled ones may not suffice."""
    for names, sets in _read_sets(batches):
        cut = Segments(sets)
        names = np.array(names, np.int64)
        short = np.flatnonzero(cut.counts <= cut.allowed)
        empty = [cut.empty(r) for r in short]
        row = np.concatenate([cut.row, np.repeat(short, [len(x) for x in empty])]).astype(np.int64)
        keys = np.concatenate([cut.whole(), *empty]).view(np.int64)
        filled = np.arange(len(keys)) < len(cut.row)
        columns = [names[cut.set[row]], cut.band[row].astype(np.int32), cut.allowed[row].astype(np.int32), keys, ~filled]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["name", "band", "allowed", "key", "empty"])


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set, whether each of 64 * PARITIES cells of the universe holds an odd number of members."""
    for names, sets in _read_sets(batches):
        cells = (sets.members % _U(64 * PARITIES)).astype(np.int64) + np.repeat(np.arange(len(names)) * 64 * PARITIES, sets.sizes)
        odd = np.bincount(cells, minlength=len(names) * 64 * PARITIES) & 1
        words = np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, PARITIES)
        columns = [pa.array(names, pa.int64()), pa.array(sets.sizes, pa.int32()), *map(pa.array, words.T)]
        yield pa.RecordBatch.from_arrays(columns, ["name", "size", *_PARITY])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of names whose sets link, compared member by member."""
    side = lambda c: sets.select(F.col("name").alias(c), F.col("members").alias(f"of_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return both.where(100 * shared >= 75 * union).select("a", "b")


def _pair(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are runs of characters other than space and tab to carriage return,
    with A to Z in lower case.  A text of one to four words is one shingle; an
    empty or null text has none and links with nothing.  component_id is the
    smallest doc_id that links lead to.  Rows that repeat an id each get a row;
    those without an id aren't compared and have no component.  An empty table
    gives no rows.
    """
    docs = id_and_text(docs)
    all_sets = keep_written(sifted(docs, _read_texts, F.octet_length("text") / 6, deletions=False), "shingle-sets")
    named = all_sets.where("doc_id is not null and size > 0")
    # One document for each different set that may have a partner.
    chosen = named.where("left").groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.join(chosen.select("doc_id"), "doc_id", "left_semi")
    sets = keep_written(texts.mapInArrow(_write_sets, "name long, members array<long>"), "shingles")
    left = sifted(sets, _read_sets, 2 * F.size("members"), deletions=True).where("left").select("name").distinct()
    sets = keep_written(sets.join(left, "name", "left_semi").dropDuplicates(["name"]), "shingles-left")
    components = connected(_links(sets))
    known = named.join(components, named["name"] == components["node"], "left")
    known = known.select("doc_id", "size", F.coalesce("component", "name").alias("class"))
    smallest = known.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    found = known.join(smallest, "class").select("doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id")
    alone = all_sets.where("doc_id is null or size = 0")
    return found.union(alone.select("doc_id", F.col("size").cast("long"), F.col("doc_id").alias("component_id")))


def _links(sets: DataFrame) -> DataFrame:
    """Enough links (a, b) between sets to connect all that are connected.

    Sets that share a rare segment are first compared with the least and the
    greatest of them only.  Pairs that these leave unconnected are then all
    compared unless their parities rule them out, so a large group of copies costs a comparison or two for each of
    its members, and no link that matters is missed.
    """
    schema = "name long, band int, allowed int, key long, empty boolean"
    probes = keep_written(sets.mapInArrow(_probes, schema), "segment-keys")
    shared = probes.groupBy("key").agg(F.count("*").alias("times"))
    ranked = probes.join(shared, "key")
    # In one order for all sets, two that link can't both lack what they share among the first allowed + 1.
    cheapest = Window.partitionBy("name", "band").orderBy("empty", F.when(~F.col("empty"), F.col("times")), "key")
    kept = ranked.withColumn("nth", F.row_number().over(cheapest)).where("nth <= allowed + 1 and times > 1")
    kept = keep_written(kept.select("key", "name"), "segments-chosen")
    ends = kept.groupBy("key").agg(F.min("name").alias("low"), F.max("name").alias("high"))
    stars = kept.join(ends, "key").select("name", F.explode(F.array("low", "high")).alias("end"))
    tested = keep_written(stars.where("name != end").select(*_pair("name", "end")).distinct(), "pairs-tested")
    links = keep_written(_linked(tested, sets), "links")
    reached = connected(links).select(F.col("node").alias("name"), "component")
    where = kept.join(reached, "name", "left").select("key", "name", F.coalesce("component", "name").alias("component"))
    open_keys = where.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    where = where.join(open_keys.select("key"), "key", "left_semi")
    # Each cell that only one of two sets fills oddly is a difference, which rules out most pairs before they form.
    parities = "name long, size int, " + ", ".join(f"{c} long" for c in _PARITY)
    where = where.join(sets.mapInArrow(_parities, parities), "name")
    other = where.select("key", *[F.col(c).alias(f"other_{c}") for c in where.columns if c != "key"])
    differing = " + ".join(f"bit_count({c} ^ other_{c})" for c in _PARITY)
    able = f"name < other_name and component != other_component and 7 * ({differing}) <= size + other_size"
    rest = where.join(other, "key").where(able).select(*_pair("name", "other_name")).distinct()
    rest = rest.join(tested, ["a", "b"], "left_anti")
    return links.union(_linked(rest, sets))
