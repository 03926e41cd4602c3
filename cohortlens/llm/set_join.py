"""Groups of near-duplicate documents: an exact similarity join of their word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import BLOCK_BYTES, expand, id_and_text, save, squeeze
from cohortlens.llm.components import components, small_components
from cohortlens.llm.textops import (arrow_text, free_memory, group_bounds, lower_ascii, mix, ranges, slices,
                                    span_hashes, text_slices, word_bounds)

#: Documents of a candidate group that are compared in one task; larger groups are compared in pairs of parts.
GROUP_DOCS = 4000
#: Bytes of text of a candidate group that are compared in one task, likewise.
GROUP_BYTES = 16 << 20
#: Signatures that meet in one task, on average.
SHARD_SIGNATURES = 3 << 20
#: Signatures that are worth a task of their own.
TASK_SIGNATURES = 3 << 18
#: Slices in which those of a task are sorted, one at a time, to save memory.
MEET_SLICES = 8
#: Parts that the differing shingles of two barely linked sets would fill, per part dealt, in selective signatures.
CROWDING = 2
#: Chance of missing such a link by selective signatures: -ln of it. Hashes that collide are about as rare.
CERTAINTY = 28
#: 64-bit words at most in the bitmap of ids that tells which texts needn't be shuffled; this bounds its size to 8 MB.
MASK_WORDS = 1 << 19
#: Sets in one block of the inverted index.
INDEX_SETS = 256


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, joined, and the bounds of each text."""
    data = lower_ascii(data)
    starts, ends, bounds = word_bounds(data, offsets)
    hashes = span_hashes(data, starts, ends)
    count = np.diff(bounds)
    n = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    text, first = np.repeat(np.arange(len(count)), n), ranges(bounds[:-1], n)
    shingle = span_hashes(hashes, first, np.minimum(first + words, bounds[text + 1]))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    heads = group_bounds(text, shingle)[:-1]
    return shingle[heads], np.searchsorted(text[heads], np.arange(len(count) + 1))


def _set_hashes(shingle: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each whole set."""
    def total(x):
        return np.diff(np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[bounds])
    return mix(total(shingle)), mix(total(mix(shingle + np.uint64(1))))


def _parts(size: np.ndarray, group: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of parts, and of empty parts allowed for, in a group of set sizes.

    Group g holds sizes from (100/percent)^g to (100/percent)^(g+2). Linked sets of a
    group differ in at most ``differ`` shingles, so with more parts than that one is equal.
    """
    ratio = 100 / percent
    differ = np.floor((100 - percent) / (100 + percent) * (ratio ** (group + 1) + ratio ** (group + 2)) + 1e-6)
    # the smallest sets of a group leave this share of the parts empty, by chance
    empty = np.exp(-(100 + percent) / (100 - percent) / (ratio + ratio ** 2))
    spare = np.ceil((0.01 + 1.4 * empty) * differ) + 3
    return (differ + 1 + spare).astype(np.int64), spare.astype(np.int64)


def signature_counts(size: np.ndarray, percent: int) -> np.ndarray:
    """About how many signatures a set of each size has, rather too many than too few."""
    own = np.floor(np.log(np.maximum(size, 1)) / np.log(100 / percent) + 1e-9).astype(np.int64)
    return sum(np.minimum(_parts(size, group, percent)[0], size) for group in (own, own - 1))


def signatures(shingle: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature): any two linked sets have an equal signature, and unlike sets hardly ever.

    The shingles are dealt into parts by hash; a signature is the content of one part.
    A set is dealt once for its own size group and once for the one below. Should both
    sets have more empty parts than allowed for, they meet by a shingle of their prefixes.
    """
    size = np.diff(bounds)
    some = np.flatnonzero(size)
    own = np.floor(np.log(size[some]) / np.log(100 / percent) + 1e-9).astype(np.int64)
    texts, found = [], []
    for group in (own, own - 1):
        parts, spare = _parts(size[some], group, percent)
        base = np.cumsum(parts) - parts
        member = np.repeat(np.arange(len(some)), size[some])
        values = shingle[ranges(bounds[some], size[some])]
        place = base[member] + (mix(values ^ np.uint64(0x5851F42D4C957F2D)) % parts[member].astype(np.uint64)).astype(np.int64)
        content = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(content, place, mix(values))
        full = np.bincount(place, minlength=len(content)) > 0
        owner = np.repeat(np.arange(len(some)), parts)
        label = mix(((group[owner] + 2) << 40).astype(np.uint64) + (np.arange(len(owner)) - base[owner]).astype(np.uint64))
        texts.append(some[owner[full]])
        found.append(mix(content[full] + label[full]))
        sparse = np.flatnonzero(parts - np.bincount(owner[full], minlength=len(some)) > spare)
        prefix = size[some[sparse]] - -(-percent * size[some[sparse]] // 100) + 1
        texts.append(np.repeat(some[sparse], prefix))  # shingles are sorted: a prefix holds the smallest hashes
        found.append(mix(shingle[ranges(bounds[some[sparse]], prefix)] ^ np.repeat(mix((group[sparse] + 2).astype(np.uint64)), prefix)))
    return np.concatenate(texts), np.concatenate(found)


def _deals(group: int, percent: int) -> tuple[int, int]:
    """Parts to deal the sets of a size group into, and how many parts to sign over all deals."""
    ratio = 100 / percent
    differ = np.floor((100 - percent) / (100 + percent) * (ratio ** (group + 1) + ratio ** (group + 2)) + 1e-6)
    parts = max(2, int(np.ceil((differ + 1) / CROWDING)))
    missed = 1 - 1 / parts
    common = max(1.0, percent / 100 * ratio ** group)
    untouched = missed ** differ * (1 - missed ** common)
    return parts, int(np.ceil(-CERTAINTY / np.log1p(-untouched)))


def selective_signatures(shingle: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature), as ``signatures``, but sets that share only half their shingles hardly ever meet.

    Parts are fewer and larger, so one that no difference falls into is not certain. The sets
    are therefore dealt anew, by other hashes, until a link is missed with a chance of
    exp(-CERTAINTY) at most. Sets of any size have about the same number of signatures.
    """
    size = np.diff(bounds)
    own = np.floor(np.log(np.maximum(size, 1)) / np.log(100 / percent) + 1e-9).astype(np.int64)
    texts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for group in np.unique(np.concatenate([own[size > 0], own[size > 0] - 1])):
        some = np.flatnonzero((size > 0) & ((own == group) | (own == group + 1)))
        parts, wanted = _deals(int(group), percent)
        values = shingle[ranges(bounds[some], size[some])]
        content, base = mix(values), np.repeat(np.arange(len(some)), size[some])
        for deal, first in enumerate(range(0, wanted, parts)):
            used = min(parts, wanted - first)
            salt = mix(np.array([deal + 1], np.uint64))
            part = (mix(values ^ salt) % np.uint64(parts)).astype(np.int64)
            mine = part < used
            sums = np.zeros(len(some) * used, np.uint64)
            np.add.at(sums, base[mine] * used + part[mine], content[mine])
            full = np.flatnonzero(sums)
            label = mix(((int(group) + 2) << 40) + first + (full % used).astype(np.uint64))
            texts.append(some[full // used])
            found.append(mix(sums[full] + label))
    return np.concatenate(texts), np.concatenate(found)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set, by links of 100 * |intersection| >= percent * |union|.

    Sets are ordered by size and indexed in blocks. A block is skipped if its sizes are
    out of reach or all its sets are already in the component of the set asked about. The
    overlaps with a block follow from those of the set asked about before, by the shingles
    in which the two differ, where that is less work than counting anew.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    at = np.concatenate([[0], np.cumsum(size)])
    label = np.arange(len(sets))
    blocks = []
    for a in range(0, len(sets), INDEX_SETS):
        b = min(len(sets), a + INDEX_SETS)
        part = token[at[a]:at[b]]
        by = np.argsort(part, kind="stable")
        lists = np.searchsorted(part[by], np.arange(int(token.max()) + 2))
        blocks.append([a, b, lists, np.repeat(np.arange(b - a), size[a:b])[by], None, None])

    def hits(block, tokens):
        low = block[2][tokens]
        return np.bincount(block[3][ranges(low, block[2][tokens + 1] - low)], minlength=block[1] - block[0])

    seen = np.zeros(int(token.max()) + 1, bool)
    for i in range(len(sets) - 1):
        own = token[at[i]:at[i + 1]]
        for block in blocks[i // INDEX_SETS:]:
            a, b = block[:2]
            if percent * size[a] > 100 * size[i]:
                break
            if (label[a:b] == label[i]).all():
                continue
            overlap = None
            if block[4] is not None:
                seen[own] = True
                lost = block[4][~seen[block[4]]]
                seen[own] = False
                seen[block[4]] = True
                gained = own[~seen[own]]
                seen[block[4]] = False
                if len(lost) + len(gained) < len(own):
                    overlap = block[5] + hits(block, gained) - hits(block, lost)
            if overlap is None:
                overlap = hits(block, own)
            block[4], block[5] = own, overlap
            similar = 100 * overlap >= percent * (size[i] + size[a:b] - overlap)
            for old in np.unique(label[a:b][similar]):
                if old != label[i]:
                    label[label == old] = label[i]
    out = np.empty(len(sets), np.int64)
    out[order] = label
    return out


def _merged_in_block(text: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) with each signature once, so that texts which meet here leave together.

    They go under the smallest id they are connected with. Each of the others shares one more
    signature with it, of its own.
    """
    order = np.argsort(found)
    heads = group_bounds(found[order])
    count = np.diff(heads)
    one = order[heads[:-1]]
    several = np.repeat(count > 1, count)
    node, least = small_components(np.repeat(text[one], count)[several], text[order][several])
    text, found = text[one], found[one]
    if len(node):
        at = np.minimum(np.searchsorted(node, text), len(node) - 1)
        text = np.where(node[at] == text, least[at], text)
    # in the order of the texts, ids compress better
    by = np.argsort(one)
    text, found = text[by], found[by]
    node, least = node[node != least], least[node != least]
    own = mix(node.view(np.uint64) ^ np.uint64(0x2545F4914F6CDD1D))
    return np.concatenate([text, node, least]), np.concatenate([found, own, own])


def _excess() -> Column:
    """How many times a group of (id, n_bytes) exceeds what one task compares."""
    return F.greatest(F.count("*") / GROUP_DOCS, F.sum("n_bytes") / GROUP_BYTES)


def comparison_tasks(groups: DataFrame, lengths: DataFrame, tasks: int) -> DataFrame:
    """(id, component, team, task): the documents whose texts meet, from (id, component) and (id, n_bytes).

    The small groups share ``tasks`` tasks. A group of many documents or bytes is dealt into
    parts, and every two parts meet in a task of their own.
    """
    groups = groups.join(lengths.groupBy("id").agg(F.sum("n_bytes").alias("n_bytes")), "id")
    sizes = groups.groupBy("component").agg(
        F.when(_excess() > 1, F.least(F.ceil(2 * _excess()), F.count("*"))).otherwise(1).cast("int").alias("parts"))
    own, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.col("other")
    return (groups.join(sizes, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
            .withColumn("pair", F.struct(F.least("own", other), F.greatest("own", other)))
            .select("id", "component", F.xxhash64("component", "pair").alias("team"),
                    F.when(F.col("parts") > 1, F.xxhash64("component", "pair"))
                    .otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("task")))


def candidate_links(texts: DataFrame, signer: Callable, words: int, percent: int, shards: int) -> DataFrame:
    """Links (a, b) that connect all documents of (id, text) with an equal signature, directly or not."""
    def sign(batches):
        kept: list = []

        def rows():
            text, found = _merged_in_block(*(np.concatenate(c) for c in zip(*kept)))
            shard = (mix(found) % np.uint64(shards)).astype(np.int64)
            by = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[by], np.arange(shards + 1))
            used = np.flatnonzero(np.diff(cuts))
            return pa.record_batch({
                "shard": pa.array(used, pa.int32()),
                "found": pa.array([squeeze(found[by[cuts[s]:cuts[s + 1]]]) for s in used], pa.binary()),
                "ids": pa.array([squeeze(text[by[cuts[s]:cuts[s + 1]]]) for s in used], pa.binary())})

        size, seen = 0, set()
        for ids, data, offsets in text_slices(batches):
            shingle, bounds = shingle_sets(data, offsets, words)
            x, y = _set_hashes(shingle, bounds)
            text, found = signer(shingle, bounds, percent)
            new = np.array([not (k in seen or seen.add(k)) for k in zip(x.tolist(), y.tolist())], bool)
            kept.append((ids[text[new[text]]], found[new[text]]))
            size += len(data)
            if size > BLOCK_BYTES:
                yield rows()
                kept, size, seen = [], 0, set()
                free_memory()
        if kept:
            yield rows()
        kept = []
        free_memory()

    def meet(table: pa.Table) -> pa.Table:
        left, right = [], []
        for k in range(MEET_SLICES):  # equal signatures share a slice
            found, ids = [], []
            for x, y in zip(table.column("found"), table.column("ids")):
                part = expand(memoryview(x.as_buffer()), "u8")
                mine = part % np.uint64(MEET_SLICES) == k
                found.append(part[mine])
                ids.append(expand(memoryview(y.as_buffer()), "i8")[mine])
            found, ids = np.concatenate(found), np.concatenate(ids)
            order = np.argsort(found)
            heads = group_bounds(found[order])
            count = np.diff(heads)
            several = np.repeat(count > 1, count)
            first = np.repeat(ids[order[heads[:-1]]], count)[several]
            node, least = small_components(first, ids[order][several])
            left.append(node)
            right.append(least)
        node, least = small_components(np.concatenate(left), np.concatenate(right))
        del found, ids, order, heads, count, several, first
        free_memory()
        return pa.table({"a": pa.array(node[node != least]), "b": pa.array(least[node != least])})

    return (texts.mapInArrow(sign, "shard int, found binary, ids binary").groupBy("shard")
            .applyInArrow(meet, "a long, b long"))


def likely_members(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of (id, text) whose id is in ``ids``, and a few others.

    A bitmap of hashed ids is broadcast, so that a join by id afterwards shuffles few texts
    in vain. With far more ids than it has bits, it lets more of the others pass.
    """
    words = min(MASK_WORDS, ids.count() // 8 + 1)
    slot = F.xxhash64("id")
    word, bit = F.pmod(slot, F.lit(words)), F.pmod(F.shiftright(slot, 40), F.lit(64)).cast("int")
    masks = (ids.select(word.alias("word"), bit.alias("bit")).groupBy("word")
             .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask")))
    return (texts.withColumn("word", word).withColumn("bit", bit).join(F.broadcast(masks), "word")
            .where("getbit(mask, bit) = 1").select(texts.columns))


def divide_large_groups(groups: DataFrame, source: DataFrame, lengths: DataFrame, words: int, percent: int,
                        shards: int) -> DataFrame:
    """Candidate groups (id, component), those too large for one task being searched again.

    Chains of half-similar documents can join most of a corpus into one group. Its members
    are signed again by selective signatures, which leaves them in groups of truly similar ones.
    """
    large = (groups.join(lengths, "id").groupBy("component").agg(_excess().alias("excess"))
             .where("excess > 1").select("component"))
    members = save(groups.join(large, "component", "left_semi").select("id").distinct(), "members")
    n = members.count()
    if not n:
        return groups
    # not a semi join, which Spark would move ahead of the bitmap, so that all texts were shuffled
    texts = likely_members(source, members).join(members.hint("merge"), "id")
    per_set = 2 * max(_deals(group, percent)[1] for group in range(-1, 60))
    links = candidate_links(texts, selective_signatures, words, percent,
                            max(shards, -(-n * per_set // SHARD_SIGNATURES)))
    return groups.join(large, "component", "left_anti").select("id", "component").union(components(links))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) of every document.

    A document's set holds its distinct shingles of ``words`` words, lower-cased in ASCII;
    a shorter text is one shingle, and a text without words (or null) has none and is
    linked with nothing. Documents link if 100 * |intersection| >= percent * |union|; the
    component is the smallest id reachable by links. Shingles count as equal if their 64-bit
    hashes are. No link is missed but by chance, about as rarely as such hashes collide. Rows without an id are left out; rows that repeat an
    id are one document if their texts are alike.

    Documents with equal sets are joined first and only one of them is compared. Equal
    signatures give groups of candidates, whose texts then meet in one task each; see
    ``divide_large_groups`` for those that are too large.
    """
    source = id_and_text(docs, id_col, text_col)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in text_slices(batches):
            shingle, bounds = shingle_sets(data, offsets, words)
            x, y = _set_hashes(shingle, bounds)
            yield pa.record_batch({"id": pa.array(ids), "n_shingles": pa.array(np.diff(bounds)),
                                   "n_bytes": pa.array(np.diff(offsets)),
                                   "n_signatures": pa.array(signature_counts(np.diff(bounds), percent)),
                                   "x": pa.array(x.view(np.int64)), "y": pa.array(y.view(np.int64))})
        free_memory()

    measured = save(source.mapInArrow(measure, "id long, n_shingles long, n_bytes long, n_signatures long, x long, y long"), "sets")
    classes = measured.where("n_shingles > 0").groupBy("n_shingles", "x", "y").agg(F.min("id").alias("same"))
    measured = save(measured.join(classes, ["n_shingles", "x", "y"], "left")
                    .select("id", "n_shingles", "n_bytes", "n_signatures", F.coalesce("same", "id").alias("same")), "sets")
    # few shards, as a document meets its candidates once in each, but enough for the signatures there are
    total = measured.agg(F.sum("n_signatures")).first()[0] or 0
    cores = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4
    shards = max(1, min(cores, -(-total // TASK_SIGNATURES)), -(-total // SHARD_SIGNATURES))

    edges = candidate_links(source, signatures, words, percent, shards)
    same = measured.select("id", "same").distinct()
    for end in ("a", "b"):
        edges = edges.join(same.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("same", end)
    groups = divide_large_groups(components(edges), source, measured.select("id", "n_bytes"), words, percent, shards)

    placed = save(comparison_tasks(groups, measured.select("id", "n_bytes"), 16 * shards), "placed")

    def compare(table: pa.Table) -> pa.Table:
        ids, team = np.asarray(table.column("id")), np.asarray(table.column("team"))
        sets: list[np.ndarray] = []
        data, offsets = arrow_text(table.column("text"))
        for a, b in slices(data, offsets):
            shingle, bounds = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)
            sets += [shingle[i:j] for i, j in zip(bounds, bounds[1:])]
        order = np.lexsort((ids, team))
        heads = group_bounds(team[order])
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(heads, heads[1:]):
            rows = order[a:b]
            label = linked_sets([sets[i] for i in rows], percent)
            _, first, inverse = np.unique(label, return_index=True, return_inverse=True)
            left.append(ids[rows])
            right.append(ids[rows[first[inverse]]])
        del sets, data
        free_memory()
        return pa.table({"a": pa.array(np.concatenate(left)), "b": pa.array(np.concatenate(right))})

    links = (likely_members(source, placed).join(placed.hint("merge"), "id").select("task", "team", "id", "text").groupBy("task")
             .applyInArrow(compare, "a long, b long").where("a <> b"))
    found = components(links).withColumnRenamed("id", "same")
    return (measured.join(found, "same", "left")
            .select("id", "n_shingles", F.coalesce("component", "same").alias("component")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group: four-word shingles, similarity of 0.85 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, words=4, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
