"""Near-copies: all texts whose sets of word shingles have a Jaccard similarity of at least 0.75.

The search is exact. Texts with equal sets form one class, and only classes are
compared:

1.  Inverted lists. Each class posts the smaller half (by hash) of its shingles.
    Two similar classes share at least a quarter of the larger one's shingles in
    these halves, so classes with fewer shared postings drop out.
2.  Rare shingles first. Of its shared postings a class needs only as many, from
    the rarest on, as make sure that one is common to any partner. The classes in
    such a list form a group around the smallest of them.
3.  T-occurrence search in each group (DivideSkip): the shorter inverted lists are
    merged, the longest are probed by binary search, and classes reaching the
    required overlap are linked. A large group is searched in chunks.

Groups of similar texts are linked through their centre, never pair by pair.
Texts that only have a passage in common, such as a footer, can form a large
group without being similar. Those that aren't like their centre are grouped anew,
now by all their shingles, so that the passage no longer brings them together.

The list of a shingle that very many texts share would not fit one task. A
sample of the texts tells which shingles are frequent; their postings are dealt
out by class instead, and only the centre of such a list is agreed on. The
sample decides where postings go, not what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.batches import in_slices
from touchline.operators.components import connected_components
from touchline.llm.shingles import set_hash, shingle_sets
from touchline.llm.tables import cut_lineage, read_table

POSTINGS_PER_BUCKET = 2_000_000
CHUNK = 2_000                 # classes of a group that are searched at once
CLASSES_PER_TASK = 1_000
BROADCAST_ROWS = 2_000_000    # 16 bytes each
SAMPLE = 20_000               # classes that tell which shingles are frequent
FREQUENT = 40                 # classes of the sample that share a frequent shingle, at least
_SHARED = np.dtype([("set", "i8"), ("key", "u8"), ("df", "u4"), ("n", "u4")])
_POSTED = np.dtype([("key", "u8"), ("set", "i8")])
_LOW = np.uint64(24)          # a posting has 40 bits of the hash and 24 for the place of its class
_PLACES = np.uint64((1 << 24) - 1)   # as the low bits of a key: a frequent shingle
_COUNTED = np.dtype([("key", "u8"), ("df", "u4")])


def _dealt(buckets: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``rows`` by bucket; nothing without rows."""
    if not len(rows):
        return
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    for bucket, part in zip(found.tolist(), np.split(rows[order], starts[1:]), strict=True):
        yield int(bucket), part


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.r_[starts, len(keys)])


def _packed(parts: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"bucket": pa.array([b for b, _ in parts], pa.int32()),
                                       "rows": pa.array([r for _, r in parts], pa.binary())})


def measure_sets(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_shingles`` and ``set``, a hash of its set of shingles."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                sets = shingle_sets(part["_text"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set": pa.array([set_hash(s) for s in sets], pa.int64())})

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, set long")


def _lower_half(shingles: np.ndarray) -> np.ndarray:
    return shingles[:(len(shingles) + 1) // 2]


def frequent_shingles(docs: DataFrame, measured: DataFrame) -> np.ndarray:
    """Shingles that many classes of a sample post, in order, and how many do; at most a few per sampled text."""
    every = max(1, measured.count() // SAMPLE)
    sample = (measured.where((F.col("n_shingles") > 0) & (F.pmod(F.xxhash64("set"), F.lit(every)) == 0))
                      .groupBy("set").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                keys = np.concatenate([_lower_half(s) for s in shingle_sets(part["_text"])])
                yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64))})

    counted = (docs.join(F.broadcast(sample), "doc_id").select("_text").mapInArrow(post, "key long")   # about SAMPLE rows
                   .groupBy("key").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= FREQUENT).toArrow())
    found = np.empty(counted.num_rows, _COUNTED)
    found["key"], found["df"] = counted["key"].to_numpy().view(np.uint64), counted["df"].to_numpy()
    return np.sort(found, order="key")


def _places_in(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` stand among ``sorted_keys``, and which of them do."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _post(buckets: int, frequent: np.ndarray) -> Callable:
    """Postings of the smaller half of each set; a set is posted once per task.

    They are dealt out by shingle, and those of frequent shingles by class, to buckets of their own.
    """

    def flush(sets: list[np.ndarray], names: list[int], sizes: list[int]) -> pa.RecordBatch:
        hashes = np.concatenate(sets)
        place = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(s) for s in sets])
        header = np.array(list(zip(names, sizes, strict=True)), np.int64)
        parts = []
        by_class = buckets + header[place.astype(np.int64), 0] % buckets
        dealt = np.where(_places_in(frequent["key"], hashes)[1], by_class, ((hashes & _PLACES) % np.uint64(buckets)).astype(np.int64))
        for bucket, rows in _dealt(dealt, (hashes >> _LOW << _LOW) | place):
            starts, lengths = _runs(rows & _PLACES)
            own = header[(rows[starts] & _PLACES).astype(np.int64)]
            rows = (rows >> _LOW << _LOW) | np.repeat(np.arange(len(starts), dtype=np.uint64), lengths)
            parts.append((bucket, np.int64(len(own)).tobytes() + own.tobytes() + rows.tobytes()))
        return _packed(parts)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sets, names, sizes, waiting = set(), [], [], [], 0
        for batch in batches:
            for part in in_slices(batch):
                for shingles in shingle_sets(part["_text"]):
                    name = set_hash(shingles)
                    if not len(shingles) or name in seen:
                        continue
                    seen.add(name)
                    sets.append(_lower_half(shingles).copy())
                    names.append(name)
                    sizes.append(len(shingles))
                    waiting += len(sets[-1])
                if waiting > POSTINGS_PER_BUCKET:
                    yield flush(sets, names, sizes)
                    sets, names, sizes, waiting = [], [], [], 0
        if sets:
            yield flush(sets, names, sizes)

    return post


def _shared_postings(buckets: int, frequent: np.ndarray) -> Callable:
    """From the inverted lists of a bucket, those with two classes or more, dealt out by class.

    Frequent shingles count as more common than all others, in the order of the sample.
    """

    def share(group: pa.Table) -> pa.Table:
        number, headers, postings, first = group["bucket"][0].as_py(), [], [], 0
        for chunk in group["rows"]:
            content = chunk.as_py()
            n = int(np.frombuffer(content, np.int64, 1)[0])
            headers.append(np.frombuffer(content, np.int64, 2 * n, 8).reshape(-1, 2))
            postings.append((np.frombuffer(content, np.uint64, offset=8 + 16 * n), first))
            first += n
        header = np.concatenate(headers)
        _, once, again = np.unique(header[:, 0], return_index=True, return_inverse=True)
        rows = np.concatenate([(p >> _LOW << _LOW) | again[(p & _PLACES).astype(np.int64) + at].astype(np.uint64)
                               for p, at in postings])
        rows = np.unique(rows)
        starts, lengths = _runs(rows >> _LOW)
        df = np.repeat(lengths, lengths)
        if number >= buckets:
            number, df = int(_PLACES), (1 << 31) + frequent["df"][_places_in(frequent["key"] >> _LOW, rows >> _LOW)[0]].astype(np.int64)
        rows, df = rows[df > 1], df[df > 1]
        own = header[once[(rows & _PLACES).astype(np.int64)]]
        shared = np.empty(len(rows), _SHARED)
        shared["set"], shared["n"], shared["df"] = own[:, 0], own[:, 1], df
        shared["key"] = (rows >> _LOW << _LOW) | np.uint64(number)
        return pa.Table.from_batches([_packed([(b, r.tobytes()) for b, r in _dealt(shared["set"] % buckets, shared)])])

    return share


def _rare_postings(buckets: int) -> Callable:
    """The rarest shared postings of each class that shares enough, dealt out like the first ones."""

    def rare(group: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(c.as_py(), _SHARED) for c in group["rows"]])
        rows = rows[np.lexsort((rows["key"], rows["df"], rows["set"]))]
        starts, lengths = _runs(rows["set"])
        needed = -(-rows["n"][starts].astype(np.int64) // 4)
        rank = np.arange(len(rows)) - np.repeat(starts, lengths)
        rows = rows[rank <= np.repeat(lengths - needed, lengths)]
        posted = np.empty(len(rows), _POSTED)
        posted["key"], posted["set"] = rows["key"], rows["set"]
        mixed = (posted["key"] >> np.uint64(26)) ^ posted["key"]
        dealt = np.where(posted["key"] & _PLACES == _PLACES, buckets + posted["set"] % buckets,
                         (mixed % np.uint64(buckets)).astype(np.int64))
        return pa.Table.from_batches([_packed([(b, r.tobytes()) for b, r in _dealt(dealt, posted)])])

    return rare


def _least_posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest class of each shingle, per batch."""
    for batch in batches:
        for content in batch["rows"]:
            rows = np.frombuffer(content.as_py(), _POSTED)
            rows = rows[np.lexsort((rows["set"], rows["key"]))]
            rows = rows[_runs(rows["key"])[0]]
            yield pa.RecordBatch.from_pydict({"key": pa.array(rows["key"].view(np.int64)), "set": pa.array(rows["set"])})


def _groups(buckets: int, centres: np.ndarray) -> Callable:
    """The classes of each list of two or more, with the smallest of them as their centre.

    ``centres`` holds those of frequent shingles, whose lists are spread over many buckets.
    """

    def group_lists(group: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(c.as_py(), _POSTED) for c in group["rows"]])
        if group["bucket"][0].as_py() >= buckets:
            pairs = np.stack([centres["set"][_places_in(centres["key"], rows["key"])[0]], rows["set"]], axis=1)
        else:
            rows = rows[np.lexsort((rows["set"], rows["key"]))]
            starts, lengths = _runs(rows["key"])
            pairs = np.stack([np.repeat(rows["set"][starts], lengths), rows["set"]], axis=1)[np.repeat(lengths, lengths) > 1]
        pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
        return pa.table({"centre": pa.array(pairs[:, 0], pa.int64()), "set": pa.array(pairs[:, 1], pa.int64())})

    return group_lists


def candidate_groups(docs: DataFrame, shingles: int, frequent: np.ndarray) -> DataFrame:
    """``centre, set``: groups of classes such that two similar classes share a group."""
    buckets = max(1, -(-shingles // (2 * POSTINGS_PER_BUCKET)))
    packed = "bucket int, rows binary"
    lists = docs.mapInArrow(_post(buckets, frequent), packed)
    shared = lists.groupBy("bucket").applyInArrow(_shared_postings(buckets, frequent), packed)
    rare = cut_lineage(shared.groupBy("bucket").applyInArrow(_rare_postings(buckets), packed))
    least = (rare.where(F.col("bucket") >= buckets).mapInArrow(_least_posted, "key long, set long")
                 .groupBy("key").agg(F.min("set").alias("set")).toArrow())   # a row per frequent shingle
    centres = np.empty(least.num_rows, _POSTED)
    centres["key"], centres["set"] = least["key"].to_numpy().view(np.uint64), least["set"].to_numpy()
    centres = np.sort(centres, order="key")
    return rare.groupBy("bucket").applyInArrow(_groups(buckets, centres), "centre long, set long").distinct()


def divide_skip(query: np.ndarray, keys: np.ndarray, starts: np.ndarray, owners: np.ndarray,
                sizes: np.ndarray) -> np.ndarray:
    """Sets of an index whose Jaccard similarity to ``query`` is at least 0.75.

    ``keys`` are the index's shingles in order; the list of ``keys[i]`` is
    ``owners[starts[i]:starts[i + 1]]``, in order. ``sizes`` holds the sets' sizes.
    """
    at = np.searchsorted(keys, query)
    at = at[(at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == query)]
    least = -(-3 * (len(query) + int(sizes.min())) // 7)   # |A & B| >= 3/7 (|A| + |B|)
    if len(at) < least:
        return np.zeros(0, np.int64)
    lengths = starts[at + 1] - starts[at]
    at = at[np.argsort(lengths, kind="stable")]
    # skip the longest lists, but fewer than the overlap needs
    longest = min(least - 1, int(least / (1 + 0.01 * np.log2(1 + lengths.max()) * len(at) ** 0.5)))
    longest = longest if lengths.max() > 64 else 0
    short, long = at[:len(at) - longest], at[len(at) - longest:]
    merged = np.sort(np.concatenate([owners[starts[i]:starts[i + 1]] for i in short]))
    first, seen = _runs(merged)
    found, seen = merged[first][seen >= least - longest], seen[seen >= least - longest]
    for i in long:
        part = owners[starts[i]:starts[i + 1]]
        place = np.minimum(np.searchsorted(part, found), len(part) - 1)
        seen = seen + (part[place] == found)
    return found[100 * seen >= 75 * (len(query) + sizes[found] - seen)]


def _may_have_partners(shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which sets can be similar to another one, given how many of their shingles occur in any other.

    Sets of ``n`` and ``m`` shingles are similar if ``3 (n + m) <= 7 overlap``, and both must share that many. So a
    partner is no larger than ``7/3 shared - n``, and the same holds the other way round.
    """
    room = 7 * shared - 3 * sizes   # three times the size of the largest partner
    order = np.argsort(sizes, kind="stable")
    most = np.maximum.accumulate(room[order])
    upto = np.searchsorted(3 * sizes[order], room, side="right")
    return (upto > 0) & (most[np.maximum(upto, 1) - 1] >= 3 * sizes)


def _search(group: pa.Table) -> pa.Table:
    """Links that connect similar classes in each chunk of ``centre, chunk, set, shingles, asks``.

    There is at most one link per class. ``b`` is null where a class isn't similar to its centre.
    The centre asks first. Whatever is not linked to it asks for itself, as do
    the classes sent from other chunks of the group.
    """
    links: list[tuple[int, int, int | None]] = []
    centres, chunks = group["centre"].to_numpy(), group["chunk"].to_numpy()
    names, guests, contents = group["set"].to_numpy(), group["asks"].to_numpy(), group["shingles"]
    order = np.lexsort((names, chunks, centres))
    changes = np.flatnonzero((np.diff(centres[order]) != 0) | (np.diff(chunks[order]) != 0)) + 1
    for part in np.split(order, changes):
        centre = int(centres[part[0]])
        sets = [np.frombuffer(contents[int(i)].as_py(), np.uint64) for i in part]
        own, guest, sizes = names[part], guests[part], np.array([len(s) for s in sets])
        every, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        ranked = np.argsort(every, kind="stable")
        every, owners = every[ranked], owners[ranked]
        starts, _ = _runs(every)
        index = every[starts], np.r_[starts, len(every)], owners, sizes
        near, root = np.zeros(len(sets), bool), np.arange(len(sets))
        hopeful = _may_have_partners(np.bincount(owners, np.repeat(np.diff(index[1]) > 1, np.diff(index[1])), len(sets)), sizes)

        def ask(i: int) -> np.ndarray:
            """Join the trees of everything similar to class ``i``."""
            similar = divide_skip(sets[i], *index)
            if len(similar):
                trees = np.zeros(len(sets), bool)
                trees[root[similar]] = True
                root[trees[root]] = np.flatnonzero(trees)[0]
            return similar

        hub = np.flatnonzero((own == centre) & ~guest)
        if len(hub):
            near[ask(hub[0])] = True
        for i in np.flatnonzero(~near & hopeful):
            ask(i)
        links += [(centre, int(a), int(b)) for a, b in zip(own, own[root], strict=True) if a != b]
        links += [(centre, int(a), None) for a in own[~near & ~guest]]
    columns = list(zip(*links, strict=True)) if links else [[], [], []]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("centre", "a", "b"), columns, strict=True)})


def similar_classes(docs: DataFrame, measured: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar classes; ``measured`` comes from :func:`measure_sets`."""
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    groups = cut_lineage(candidate_groups(docs, total, frequent_shingles(docs, measured)))
    wanted = groups.select("set").distinct()
    shown = cut_lineage(measured.where("n_shingles > 0").join(wanted, "set", "left_semi")
                        .groupBy("set").agg(F.min("doc_id").alias("doc_id")))
    few = shown.count() <= BROADCAST_ROWS   # rows of two integers, so this bounds the bytes too
    chosen = docs.join(F.broadcast(shown) if few else shown, "doc_id").select("set", "_text")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                sets = shingle_sets(part["_text"])
                right = np.array([set_hash(s) for s in sets], np.int64) == part["set"].to_numpy()  # identifiers may repeat
                yield pa.RecordBatch.from_pydict({"set": part["set"], "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}
                                                 ).filter(pa.array(right))

    sets = cut_lineage(chosen.mapInArrow(contents, "set long, shingles binary").dropDuplicates(["set"]))
    links, apart = _search_groups(groups, sets)
    if not apart.isEmpty():
        again = cut_lineage(_grouped_anew(groups.join(apart.select("centre").distinct(), "centre", "left_semi").select("set").distinct(), sets))
        more, apart = _search_groups(again, sets)
        links = links.unionByName(more)
        if not apart.isEmpty():
            links = links.unionByName(_ask_everywhere(again, apart, sets))
    return links


def _grouped_anew(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """``centre, set`` as in :func:`candidate_groups`, by all shingles of the given classes.

    A class shares at least three quarters of its shingles with any partner. If it shares
    fewer with all others together, it has none. Else one of its rarest shared ones is also the partner's.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["set"].to_pylist(), batch["shingles"], strict=True):
                keys = np.frombuffer(content.as_py(), np.int64)
                yield pa.RecordBatch.from_pydict({"set": pa.array(np.full(len(keys), name)), "key": pa.array(keys),
                                                  "n": pa.array(np.full(len(keys), len(keys)))})

    postings = sets.join(classes, "set", "left_semi").mapInArrow(post, "set long, key long, n long")
    lists = postings.groupBy("key").agg(F.count(F.lit(1)).alias("df"), F.min("set").alias("centre")).where("df > 1")
    own, needed = Window.partitionBy("set"), F.ceil(F.col("n") * 3 / 4)
    rare = (postings.join(lists, "key").withColumn("shared", F.count(F.lit(1)).over(own))
                    .withColumn("rank", F.row_number().over(own.orderBy("df", "key"))).where(F.col("rank") <= F.col("shared") - needed + 1))
    return rare.select("centre", "set").distinct()


def _large_groups(groups: DataFrame) -> DataFrame:
    """``centre, chunks`` of the groups that are searched in several chunks; at most one for every ``CHUNK`` rows of ``groups``."""
    return groups.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks")).where("chunks > 1")


def _in_chunks(groups: DataFrame, large: DataFrame) -> DataFrame:
    """The members of each group with their chunk. The centre of a group is in all of its chunks."""
    sized = groups.where("set <> centre").join(F.broadcast(large), "centre", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    members = sized.select("centre", "set", F.pmod(F.xxhash64("set"), F.col("chunks")).cast("int").alias("chunk"))
    return members.unionByName(members.select("centre", F.col("centre").alias("set"), "chunk").distinct())


def _searched(rows: DataFrame, sets: DataFrame, at_once: int) -> DataFrame:
    """What :func:`_search` finds in ``centre, set, chunk, asks``."""
    return cut_lineage(rows.join(sets, "set").select("centre", "chunk", "set", "shingles", "asks")
                           .groupBy(F.pmod(F.xxhash64("centre", "chunk"), F.lit(at_once)).alias("_task"))
                           .applyInArrow(_search, "centre long, a long, b long"))


def _search_groups(groups: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links within the chunks of each group, and ``centre, set`` of what may have partners in other chunks."""
    large = cut_lineage(_large_groups(groups))
    found = _searched(_in_chunks(groups, large).withColumn("asks", F.lit(False)), sets, max(1, groups.count() // CLASSES_PER_TASK))
    apart = found.where("b is null").join(F.broadcast(large), "centre").select("centre", F.col("a").alias("set"))
    return found.where("b is not null").select("a", "b"), apart


def _ask_everywhere(groups: DataFrame, apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of the classes in ``apart`` to the other chunks of their groups."""
    large = cut_lineage(_large_groups(groups))
    placed = _in_chunks(groups.join(F.broadcast(large), "centre", "left_semi"), large).withColumn("asks", F.lit(False))
    sent = apart.join(F.broadcast(large), "centre").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    guests = sent.where(F.col("chunk") != F.pmod(F.xxhash64("set"), F.col("chunks"))).select("centre", "set", "chunk", F.lit(True).alias("asks"))
    found = _searched(placed.unionByName(guests), sets, max(1, groups.count() // CLASSES_PER_TASK))
    return found.where("b is not null").select("a", "b")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``: the smallest identifier reachable over similar texts.

    A text without words has no shingles and is linked with nothing. A row
    without an identifier is linked with nothing either and has no component.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("_text"))
    measured = cut_lineage(measure_sets(rows))
    named = measured.where("doc_id is not null")
    roots = connected_components(similar_classes(rows.where("doc_id is not null"), named))
    rooted = (named.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("_first"))
                   .join(roots, F.col("set") == F.col("node"), "left")
                   .select("set", "_first", F.coalesce("root", "set").alias("root")))
    least = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    classes = rooted.join(least, "root").select("set", "component_id")
    return (measured.join(classes, "set", "left")
                    .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
                            .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-copies, the one with the smallest identifier; columns stay as they are.

    Rows that repeat this identifier stay too.
    """
    stays = group_near_copies(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"))
    return rows.join(stays, F.col("_id").eqNullSafe(F.col("_kept")), "left_semi").select("_row.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all texts of ``documents``."""
    return group_near_copies(read_table(spark, folder, "documents"))
